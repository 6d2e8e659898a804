"""Clean a raw export so that the core tables satisfy all database constraints."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from deedbook.functions.sql import to_columns, quoted
from deedbook.model.tables import QUARANTINE_TABLE_NAMES, id_column
from deedbook.operators.consistency import find_rows_to_quarantine
from deedbook.operators.integrity import count_table_rows
from deedbook.operators.lineage import materialize_and_measure, union_all
from deedbook.sources.warehouse import Append, Replace, Warehouse


def load_consistent_core(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the core rows that pass constraint, code, key and reference checks, and list the quarantined rows.

    Each invalid row is moved in full to ``quarantined_<table>`` with its ``reason``. This cascades to every row that
    references it, at any depth (``distance``). Legal entities and users are loaded as is. The valid rows, quarantine
    tables and row counts in ``core_reconciliation`` are committed atomically. A rerun on the same ``output``
    quarantines only rows that have become invalid since the previous run.
    """
    warehouse = Warehouse(spark, folder, output)
    valid_dfs = {}
    invalid_dfs = {}
    for table, violations in find_rows_to_quarantine(warehouse).items():
        violations = violations.withColumnRenamed("row_id", key := id_column(table))
        valid_dfs[table], invalid_dfs[table] = (
            warehouse[table].join(violations, key, how)
            for how in ("left_anti", "inner")
        )
    warehouse.commit(
        Replace(
            "core_reconciliation",
            _reconcile_row_counts(
                {table: warehouse[table] for table in valid_dfs}, valid_dfs, invalid_dfs
            ),
        ),
        *(Replace(table, df) for table, df in valid_dfs.items()),
        *(
            Append(QUARANTINE_TABLE_NAMES[table], df)
            for table, df in invalid_dfs.items()
        ),
    )
    return union_all(
        warehouse[quarantine_table].selectExpr(
            f"{quoted(table)} AS table_name",
            f"{id_column(table)} AS row_id",
            "reason",
            "distance",
        )
        for table, quarantine_table in QUARANTINE_TABLE_NAMES.items()
    )


def _reconcile_row_counts(*table_sets: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's input, kept and quarantined rows independently. A mismatch raises and prevents the commit."""
    count_columns = ("input_rows", "kept_rows", "quarantined_rows")
    counts = union_all(
        count_table_rows(tables).withColumnRenamed("row_count", name)
        for name, tables in zip(count_columns, table_sets)
    )
    totals = counts.groupBy("table_name").agg(
        *to_columns(*(f"sum({name}) AS {name}" for name in count_columns))
    )
    totals, mismatch_count = materialize_and_measure(
        totals, "count_if(input_rows <> kept_rows + quarantined_rows)"
    )
    if mismatch_count:
        raise RuntimeError(
            f"The kept and quarantined rows do not add up to the input: {totals.collect()}"
        )
    return totals
