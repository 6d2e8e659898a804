"""Plain Spark SQL views that always reflect a warehouse's latest commit.

A view reads the commit log and the tables by path. Spark lists these paths again for every query, so there is no cache
to refresh and jobs do not need to update the catalog after a commit. Each write is a partition of its table's folder.
Partitions missing from the latest manifest, whether superseded or uncommitted, are pruned.
"""

from collections.abc import Mapping

from pyspark.sql.types import StructType

from deedbook.functions.sql import quoted
from deedbook.model.tables import TABLES
from deedbook.operators.marts import render_sql, get_referenced_tables
from deedbook.sources.warehouse import (
    CHANGE_FIELDS,
    Warehouse,
    declared_schema,
    create_empty_df,
)

_MANIFEST_SCHEMA = (
    "tables map<string, struct<parts array<string>, changes array<string>>>"
)


def prepare_for_views(
    warehouse: Warehouse, table: str, index: str | None = None
) -> None:
    """Write an empty file to a table's parts, changes and index folders, so Spark can infer schemas before any data exists."""
    extra_fields_by_path = {f"{table}/parts": [], f"{table}/changes": CHANGE_FIELDS} | (
        {f"{index}/parts": []} if index else {}
    )
    for path, extra_fields in extra_fields_by_path.items():
        empty_df = create_empty_df(
            warehouse.spark, StructType(declared_schema(table).fields + extra_fields)
        )
        empty_df.write.mode("ignore").parquet(f"{warehouse.folder}/{path}/write=none")


def build_live_query(
    warehouse: Warehouse, definition: str, indexes: Mapping[str, str] | None = None
) -> str:
    """Render a definition as SQL over the committed rows of its tables, which must already be loaded into the warehouse.

    The commit log comes first in the query, so it is listed before the tables. All tables are then read from one
    consistent snapshot, even while a job publishes the next commit.

    ``indexes`` optionally maps a table to an index table, loaded in the same commit, that holds only the rows that can
    affect the definition regardless of later appends. The index is read instead of the initial load until the table is
    replaced or any row is overwritten.
    """
    manifests = _path("binaryFile", f"{warehouse.folder}/_commits/*.json")
    last_commit_sql = f"SELECT from_json(string(max_by(content, path)), '{_MANIFEST_SCHEMA}').tables FROM {manifests}"
    table_ctes = ", ".join(
        _committed_rows_sql(warehouse, table, (indexes or {}).get(table))
        for table in get_referenced_tables(definition)
    )
    query = render_sql(definition, {table: table for table in TABLES})
    return f"WITH last_commit (tables) AS ({last_commit_sql}), {table_ctes} {query}"


def _committed_rows_sql(warehouse: Warehouse, table: str, index: str | None) -> str:
    columns = ", ".join(declared_schema(table).names)
    key_columns = ", ".join(TABLES[table].key)
    parts_sql = (
        _indexed_parts_sql(warehouse, table, index)
        if index
        else _manifest_scan_sql(warehouse, table, "parts")
    )
    return f"""
        {table}_changes AS ({_manifest_scan_sql(warehouse, table, "changes")}),
        {table} AS (
            SELECT {columns} FROM ({parts_sql}) ANTI JOIN {table}_changes USING ({key_columns})
            UNION ALL
            SELECT {columns} FROM (
                SELECT *, row_number() OVER (PARTITION BY {key_columns} ORDER BY _version DESC) AS _place FROM {table}_changes)
            WHERE _place = 1 AND NOT _removed)"""


def _indexed_parts_sql(warehouse: Warehouse, table: str, index: str) -> str:
    """Build SQL that reads the index plus later appends, or all parts if the table was replaced or any row overwritten."""
    parts = f"tables['{table}'].parts"
    index_parts = f"tables['{index}'].parts"
    versions = (
        f"regexp_extract({folders}[0], '/write=([0-9]+)-[^/]*$')"
        for folders in (parts, index_parts)
    )
    is_index_valid = f"{' = '.join(versions)} AND size(tables['{table}'].changes) = 0"
    index_folders = (
        f"(SELECT IF({is_index_valid}, {index_parts}, array()) FROM last_commit)"
    )
    table_folders = f"(SELECT slice({parts}, IF({is_index_valid}, 2, 1), size({parts})) FROM last_commit)"
    return f"{_folder_scan_sql(warehouse, index, 'parts', index_folders)} UNION ALL {_folder_scan_sql(warehouse, table, 'parts', table_folders)}"


def _manifest_scan_sql(warehouse: Warehouse, table: str, kind: str) -> str:
    return _folder_scan_sql(
        warehouse, table, kind, f"(SELECT tables FROM last_commit)['{table}'].{kind}"
    )


def _folder_scan_sql(
    warehouse: Warehouse, table: str, kind: str, folders_expr: str
) -> str:
    root = f"{warehouse.folder}/{table}/{kind}"
    partition_path_expr = f"concat({quoted(root)}, '/write=', write)"
    return f"SELECT * FROM {_path('parquet', root)} WHERE array_contains({folders_expr}, {partition_path_expr})"


def _path(file_format: str, path: str) -> str:
    return f"{file_format}.`{path.replace('`', '``')}`"
