"""Find the core rows to quarantine so that the remaining rows satisfy all constraints, unique keys and foreign keys.

A row is either invalid itself or references an invalid row, directly or transitively. Tables are checked in foreign key
dependency order, so each needs only the results of earlier tables. The only self-reference is a document's parent,
and those chains are traversed by pointer doubling.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from deedbook.functions.sql import is_in
from deedbook.model.codes import DICTIONARIES
from deedbook.model.tables import (
    CODE_COLUMNS,
    FOREIGN_KEYS,
    QUARANTINE_TABLE_NAMES,
    UNIQUE_KEYS,
    ForeignKey,
    id_column,
)
from deedbook.operators.graphs import propagate_distances
from deedbook.operators.groups import first_per_group, skew_join
from deedbook.operators.integrity import (
    CONSTRAINTS,
    orphans,
    find_constraint_violations,
)
from deedbook.operators.lineage import materialize, union_all

# In order of precedence: a row with several violations gets the first matching reason.
QUARANTINE_REASONS = ("CONSTRAINT", "UNKNOWN_CODE", "DUPLICATE", "ORPHAN", "DEPENDENT")


def find_rows_to_quarantine(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the ``row_id``, ``reason`` and ``distance`` of the rows to quarantine, for each table with a quarantine.

    The distance is the minimum number of foreign key hops to a row that is itself invalid. Null foreign keys and
    parent cycles are not violations. Among rows with the same business key, the one with the lowest id is never
    flagged as a duplicate, even if it is quarantined for another reason.
    """
    quarantined = {}
    for table in QUARANTINE_TABLE_NAMES:
        violations_df = union_all(
            df.selectExpr(
                "row_id",
                f"'{reason}' AS reason",
                "distance",
                f"{QUARANTINE_REASONS.index(reason)} AS precedence",
            )
            for reason, df in _find_table_violations(tables, table, quarantined)
        )
        quarantined[table] = materialize(
            first_per_group(violations_df, ["row_id"], "precedence, distance").drop(
                "precedence"
            )
        )
        for foreign_key in (
            fk for fk in FOREIGN_KEYS if fk.table == fk.target == table
        ):
            quarantined[table] = materialize(
                _propagate_to_descendants(
                    tables[table], foreign_key, quarantined[table]
                )
            )
    return quarantined


def _find_table_violations(
    tables: Mapping[str, DataFrame], table: str, quarantined: Mapping[str, DataFrame]
) -> Iterator[tuple[str, DataFrame]]:
    foreign_keys = [fk for fk in FOREIGN_KEYS if fk.table == table]
    for reason, invalid_df in _find_local_violations(tables[table], table):
        yield reason, invalid_df.selectExpr(
            f"{id_column(table)} AS row_id", "0L AS distance"
        )
    for foreign_key in foreign_keys:
        yield "ORPHAN", orphans(tables, foreign_key).selectExpr(
            "row_id", "0L AS distance"
        )
        if foreign_key.target in quarantined:
            referencing_df = tables[table].selectExpr(
                f"{id_column(table)} AS row_id", f"{foreign_key.column} AS target_id"
            )
            targets_df = quarantined[foreign_key.target].selectExpr(
                "row_id AS target_id", "distance + 1 AS distance"
            )
            yield "DEPENDENT", skew_join(
                referencing_df, targets_df, "target_id", "inner"
            )


def _find_local_violations(
    df: DataFrame, table: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the reason and the violating rows for each check that needs no other table."""
    id_col = id_column(table)
    if table in CONSTRAINTS:
        yield "CONSTRAINT", find_constraint_violations(df, table).withColumnRenamed(
            "row_id", id_col
        )
    if "bank_accounts" in df.columns:
        yield "CONSTRAINT", df.filter(
            "size(array_distinct(bank_accounts.account_order)) < size(bank_accounts)"
        )
    for dictionary, (code_table, column) in CODE_COLUMNS.items():
        if code_table == table:
            yield "UNKNOWN_CODE", df.filter(
                f"NOT {is_in(column, DICTIONARIES[dictionary])}"
            )
    if unique_key := UNIQUE_KEYS.get(table):
        duplicate_keys_df = (
            df.groupBy(*unique_key)
            .agg(F.min(id_col).alias("first_id"), count("*").alias("rows"))
            .filter("rows > 1")
        )
        yield "DUPLICATE", skew_join(df, duplicate_keys_df, unique_key, "inner").filter(
            f"{id_col} > first_id"
        )


def _propagate_to_descendants(
    df: DataFrame, foreign_key: ForeignKey, quarantined_df: DataFrame
) -> DataFrame:
    hierarchy_df = df.selectExpr(
        f"{id_column(foreign_key.table)} AS row_id", f"{foreign_key.column} AS parent"
    )
    nodes_df = (
        hierarchy_df.filter("parent IS NOT NULL")
        .join(quarantined_df, "row_id", "full")
        .withColumnRenamed("row_id", "node")
    )
    distances_df = propagate_distances(nodes_df).withColumnRenamed("node", "row_id")
    return distances_df.join(quarantined_df.drop("distance"), "row_id", "left").fillna(
        {"reason": "DEPENDENT"}
    )
