"""Helpers for reading and writing export folders as lists of dicts and for comparing job results."""

import inspect
import math
import tomllib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from deedbook.model.tables import EXPORTED_TABLES
from deedbook.sources.warehouse import Tables, declared_schema
from deedbook.statements import load_statement

RESULT_SCHEMAS = tomllib.loads(
    Path(__file__).with_name("result_shapes.toml").read_text(encoding="utf-8")
)


class Export:
    """An export folder and the Spark session that reads it. Job results are cached and shared across tests."""

    def __init__(self, spark, folder, output_root, non_unique_keys=()):
        self._repeated_keys = non_unique_keys
        self.spark = spark
        self.folder = str(folder)
        self._outputs = output_root
        self._pool, self._runs = ThreadPoolExecutor(3), {}

    @cached_property
    def tables(self):
        return read_export(self.folder)

    def start(self, *jobs):
        """Submit jobs to run concurrently, skipping any already submitted."""
        for job in jobs:
            if job not in self._runs:
                self._runs[job] = self._pool.submit(self.run_again, job)

    def result(self, job):
        self.start(job)
        return self._runs[job].result()

    def run_again(self, job):
        writes_output = "output" in inspect.signature(job).parameters
        result = job(
            self.spark,
            self.folder,
            **({"output": str(self.output(job))} if writes_output else {}),
        )
        return collect_validated_rows(job, result, self._repeated_keys)

    def output(self, job):
        return self._outputs / job.__name__

    def written(self, job):
        """Wait for the job to finish and return its output tables."""
        self.result(job)
        return Tables(self.spark, str(self.output(job)))

    def close(self):
        self._pool.shutdown(cancel_futures=True)


def write_table(path, table, rows):
    """Write rows with the table's declared schema, filling missing columns with null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(declared_schema(table))), path
    )


def write_export(folder, **tables):
    """Write an export folder. Omitted tables are written empty, and tables passed as None are skipped."""
    for table in EXPORTED_TABLES:
        if tables.get(table, []) is not None:
            write_table(Path(folder) / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def read_export(folder):
    return {
        table: pq.read_table(f"{folder}/{table}.parquet").to_pylist()
        for table in EXPORTED_TABLES
    }


def run_sql(folder, text):
    """Run a DuckDB query against an export folder and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.execute(text)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def run_statement(folder, name):
    """Run one of the library's named SQL statements and return its rows."""
    return run_sql(folder, load_statement(name))


def collect_rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def collect_validated_rows(job, result, non_unique_keys=()):
    """Collect a job's result, asserting that it matches the declared schema and that its key is unique."""
    schema = RESULT_SCHEMAS[job.__name__]
    rows = collect_rows(result)
    assert result.dtypes == [
        tuple(column.split()) for column in schema["columns"].split(",")
    ]
    if schema["key"] and schema["key"] not in non_unique_keys:
        assert len({tuple(map(row.get, schema["key"])) for row in rows}) == len(rows)
    return rows


def collect_column(result, column):
    return [row[column] for row in collect_rows(result)]


def by(result, key, *columns):
    """Map each row's key to its value in the given column, or to a tuple of values for multiple columns."""
    return {
        row[key]: row[columns[0]] if len(columns) == 1 else tuple(map(row.get, columns))
        for row in collect_rows(result)
    }


def assert_same_rows(actual, expected, ignoring=()):
    """Assert that both results have the same columns and rows, ignoring order and comparing floats approximately."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    assert_matches_reference(actual, expected, ignoring)
    assert actual[0].keys() - set(ignoring) == expected[0].keys() - set(ignoring)


def assert_matches_reference(actual, expected, ignoring=(), may_be_empty=False):
    """Assert that rows match the expected rows, which may have extra columns. Empty results fail by default."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    if may_be_empty and actual == expected == []:
        return
    assert len(actual) == len(expected) > 0
    columns = [name for name in actual[0] if name not in ignoring]
    float_columns = [
        name for name in columns if any(isinstance(row[name], float) for row in actual)
    ]

    def comparison_key(row):
        return repr(
            [
                (name, row[name] is None if name in float_columns else row[name])
                for name in columns
            ]
        )

    actual_counts = Counter(map(comparison_key, actual))
    expected_counts = Counter(map(comparison_key, expected))
    assert (
        sorted(actual_counts - expected_counts)[:2]
        == sorted(expected_counts - actual_counts)[:2]
    )
    for row, other in zip(
        sorted(actual, key=comparison_key), sorted(expected, key=comparison_key)
    ):
        for name in float_columns:
            assert row[name] is None or math.isclose(
                row[name], other[name], rel_tol=1e-9, abs_tol=1e-12
            ), (row, other)
