"""Read and write report files for consumers outside Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# CSV uses spreadsheet-compatible quoting. Whitespace is preserved, and null is written as \N to distinguish it from "".
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": False},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_report(df: DataFrame, folder: str, file_format: str = "parquet") -> None:
    """Write a report to a new folder. Sort order is preserved when the files are read in name order."""
    df.write.options(
        timestampNTZFormat=_TIME_FORMAT, **_FORMAT_OPTIONS[file_format]
    ).save(folder, file_format)


def read_report(
    spark: SparkSession, folder: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a report with an explicit schema, so that identifiers keep their leading zeros."""
    reader = spark.read.options(
        timestampNTZFormat=_TIME_FORMAT, **_FORMAT_OPTIONS[file_format]
    )
    return reader.load(folder, file_format, schema)
