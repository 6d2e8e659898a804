"""Look up the last used ids, after which new ids are allocated, without scanning the tables.

Parquet footers store each column's maximum, so Spark can compute ``max`` from metadata alone, unless a row group
contains only nulls. Nullable foreign keys are therefore scanned for values above the maximum of the other columns, which
skips row groups using the same statistics. Streams and imports additionally cache the last ids as watermarks.
"""

from collections.abc import Iterable, Sequence
from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from deedbook.functions.sql import quoted
from deedbook.model.tables import (
    FOREIGN_KEYS,
    NESTED_TABLES,
    NULLABLE_FOREIGN_KEYS,
    QUARANTINE_TABLE_NAMES,
    ForeignKey,
    id_column,
)
from deedbook.operators.lineage import union_all
from deedbook.session import clone_session
from deedbook.sources.warehouse import SetWatermark, Tables, Warehouse, declared_schema

# Aggregate pushdown requires the DataSource V2 Parquet reader, and both are disabled by default.
_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def greatest_ids(tables: Tables, *names: str) -> dict[str, int]:
    """Return the maximum id in each named table's files, or 0 for an empty table."""
    return _compute_max_ids(
        tables, names, [ForeignKey(name, id_column(name), name) for name in names]
    )


def get_last_used_ids(tables: Tables, *names: str) -> dict[str, int]:
    """Return each named table's maximum id across stored rows, quarantined rows and foreign key references.

    Exports contain a few dangling foreign keys. Reusing such an id would link the orphaned rows to the new row.
    """
    return _compute_max_ids(
        tables, names, [key for name in names for key in _get_id_columns(name)]
    )


def marked_last_ids(tables: Tables, *names: str) -> dict[str, int]:
    """Like ``get_last_used_ids``, but use a table's watermark unless it or a referencing table has changed since."""
    cached_ids = {}
    for name in names:
        last_id, version = tables.marks.get(f"last_id:{name}", (None, -1))
        if all(
            tables.changed_in(key.table) <= version for key in _get_id_columns(name)
        ):
            cached_ids[name] = last_id
    return cached_ids | get_last_used_ids(
        tables, *(name for name in names if name not in cached_ids)
    )


def last_id_watermark(warehouse: Warehouse, name: str, last_id: int) -> SetWatermark:
    """Return the watermark for the commit that appends rows up to ``last_id``."""
    return SetWatermark(f"last_id:{name}", [last_id, warehouse.version + 1])


def build_footer_max_queries(tables: Tables, key: ForeignKey) -> list[DataFrame]:
    """Build queries that return a key column's ``target`` and maximum ``id``, reading only Parquet footers."""
    reader = _get_pushdown_session(tables.spark).read.schema(declared_schema(key.table))
    folders = tables.folders(key.table)
    # The first folder may be a partitioned export, which Spark must read separately.
    return [
        _build_max_id_query(reader.parquet(*paths), key)
        for paths in (folders[:1], folders[1:])
        if paths
    ]


def _get_id_columns(name: str) -> list[ForeignKey]:
    """Return all columns that contain ids of the given table."""
    primary_keys = [
        ForeignKey(table, id_column(name), name)
        for table in (name, QUARANTINE_TABLE_NAMES.get(name))
        if table
    ]
    return primary_keys + [key for key in FOREIGN_KEYS if key.target == name]


def _compute_max_ids(
    tables: Tables, names: Sequence[str], keys: Sequence[ForeignKey]
) -> dict[str, int]:
    keys = [key for key in keys if key.table in tables]
    keys_to_scan = [
        key
        for key in keys
        if key.table in NESTED_TABLES or key.column in NULLABLE_FOREIGN_KEYS
    ]
    try:
        max_ids = _collect_max_ids(
            query
            for key in keys
            if key not in keys_to_scan
            for query in build_footer_max_queries(tables, key)
        )
    except (Py4JJavaError, PySparkException):
        # A file lacks statistics, so fall back to scanning. Any other error will be raised again by the scan.
        max_ids, keys_to_scan = {}, keys
    predicates = {
        key: (
            f"{key.column} > {max_ids[key.target]}" if key.target in max_ids else "true"
        )
        for key in keys_to_scan
    }
    max_ids |= _collect_max_ids(
        _build_max_id_query(tables[key.table].filter(predicate), key)
        for key, predicate in predicates.items()
    )
    return {name: max_ids.get(name, 0) for name in names}


def _build_max_id_query(df: DataFrame, key: ForeignKey) -> DataFrame:
    return df.selectExpr(f"{quoted(key.target)} AS target", f"max({key.column}) AS id")


def _collect_max_ids(queries: Iterable[DataFrame]) -> dict[str, int]:
    rows = union_all(queries).collect() if (queries := list(queries)) else []
    return dict(sorted(row for row in rows if row.id is not None))


@lru_cache(maxsize=16)
def _get_pushdown_session(spark: SparkSession) -> SparkSession:
    return clone_session(spark, _PUSHDOWN_CONF)
