"""Incremental change detection that reads only the folders written to a table since an earlier commit."""

from posixpath import dirname

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from deedbook.model.tables import TABLES
from deedbook.sources.warehouse import Tables, declared_schema, create_empty_df


def read_changes_since(
    tables: Tables, name: str, column: str, previous_layout: dict
) -> DataFrame | None:
    """Return ``column`` for every row inserted, updated or deleted since ``previous_layout``.

    The result may include unchanged rows whose folder was compacted into a new one. Returns ``None`` if the changes cannot
    be derived from the new folders: the table was rewritten, or rows were overwritten and ``column`` is not the table's key.
    """
    current_layout = tables.layout(name)
    previous_folders, current_folders = (
        set(layout["parts"] + layout["changes"])
        for layout in (previous_layout, current_layout)
    )
    has_same_base = previous_layout["parts"][:1] == current_layout["parts"][
        :1
    ] and previous_layout.get("stamp") == current_layout.get("stamp")
    removed_folders_compacted = set(
        map(dirname, previous_folders - current_folders)
    ) <= set(map(dirname, current_folders - previous_folders))
    old_values_available = previous_layout["changes"] == current_layout[
        "changes"
    ] or TABLES[name].key == (column,)
    if not (has_same_base and removed_folders_compacted and old_values_available):
        return None
    schema = StructType([declared_schema(name)[column]])
    new_folders = sorted(current_folders - previous_folders)
    return (
        tables.spark.read.schema(schema).parquet(*new_folders)
        if new_folders
        else create_empty_df(tables.spark, schema)
    )
