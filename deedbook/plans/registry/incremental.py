"""Incrementally refresh the stored registry from log rows above a high-water mark."""

from collections import ChainMap
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import md5, struct, to_json, unhex

from deedbook.functions.sql import to_columns, timestamp_literal
from deedbook.model.tables import id_column
from deedbook.operators import marts
from deedbook.operators.groups import build_range_filter, skew_join
from deedbook.operators.lineage import materialize, materialize_and_measure, union_all
from deedbook.session import DEFAULT_AS_OF
from deedbook.sources.warehouse import Merge, Replace, Tables, Warehouse

REGISTRY_TABLE = "incremental_registry"

# Log table -> (query for the registry columns it feeds, registry columns that order its rows).
_LOG_SOURCES = {
    "document_status_history": (
        marts.REGISTRY_STATUSES,
        ("last_status_date", "status_history_id"),
    ),
    "document_generation_log": (
        marts.REGISTRY_ATTEMPTS,
        ("generated_at", "generation_id"),
    ),
}


def refresh_registry(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Refresh the registry stored under ``output`` from ``folder``, building it first if it does not exist.

    Returns the documents that have new log rows, with their previous and current states.
    """
    warehouse = Warehouse(spark, folder, output)
    tables = Tables(spark, folder)
    if REGISTRY_TABLE not in warehouse:
        build_registry(warehouse, tables, as_of)
    return merge_increments(warehouse, tables, as_of)


def build_registry(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], as_of: datetime
) -> None:
    """Build the full registry and commit it with each log's high-water mark (its maximum id)."""
    registry = marts.evaluate_definition(marts.REGISTRY_WITH_LOG_IDS, tables, as_of)
    warehouse.commit(
        Replace(REGISTRY_TABLE, registry),
        marks={REGISTRY_TABLE: _get_high_water_marks(tables)},
    )


def merge_increments(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], as_of: datetime
) -> DataFrame:
    """Merge log rows above the high-water marks and all document changes into the stored registry in one commit.

    The id filter is pushed down to the Parquet scan, so older log rows are read only for documents newly added to the
    registry. Each stored row keeps the timestamp and id of its latest log rows, so a backdated row in the increment
    does not overwrite newer state. Documents and their parties have no high-water mark, so their changes are detected
    with a single join that compares checksums by id. Full rows are rebuilt only for changed documents, and the wide
    party columns are joined last, so even a large increment never shuffles full registry rows.
    """
    high_water_marks = warehouse.marks[REGISTRY_TABLE]
    increments = {
        log: tables[log].filter(f"{id_column(log)} > {high_water_marks[log]}")
        for log in _LOG_SOURCES
    }
    new_log_ids = union_all(
        df.select("document_id", id_column(log)) for log, df in increments.items()
    )
    counts = new_log_ids.groupBy("document_id").agg(
        *to_columns(
            "count(status_history_id) AS new_events",
            "count(generation_id) AS new_attempts",
        )
    )
    merge_exprs = {}
    for query, (time_col, id_col) in _LOG_SOURCES.values():
        is_outdated = f"{id_col} IS NULL OR (stored.{time_col}, stored.{id_col}) > ({time_col}, {id_col})"
        for column in (
            marts.evaluate_definition(query, tables).drop("document_id").columns
        ):
            merge_exprs[column] = F.expr(
                f"IF({is_outdated}, stored.{column}, {column})"
            )
    stored_documents = warehouse[REGISTRY_TABLE].drop(
        *merge_exprs, *marts.REGISTRY_FLAGS, "mart_updated_at"
    )
    changed, changed_count = materialize_and_measure(
        _find_changed_documents(
            marts.get_documents_with_parties(tables), stored_documents, counts
        ),
        "count(*)",
    )

    registry = warehouse[REGISTRY_TABLE]
    range_filter = build_range_filter(changed, "document_id")
    # Each side has one row per document, so these joins have no key skew and can share one partitioning.
    stored = registry.filter(range_filter).join(changed, "document_id", "left_semi")
    states = (
        tables["contract_documents"].filter(range_filter).join(changed, "document_id")
    )
    states = states.join(
        stored.select("document_id", struct(*merge_exprs).alias("stored")),
        "document_id",
        "left",
    )
    for log, (query, _) in _LOG_SOURCES.items():
        history = tables[log].filter(f"{id_column(log)} <= {high_water_marks[log]}")
        unmerged = increments[log].unionByName(
            _filter_by_documents(history, changed.filter("NOT was_listed"))
        )
        states = states.join(
            marts.evaluate_definition(query, ChainMap({log: unmerged}, tables)),
            "document_id",
            "left",
        )
    merged = marts.get_documents_with_parties(
        ChainMap({"contract_documents": states.withColumns(merge_exprs)}, tables)
    )
    derived_exprs = marts.REGISTRY_FLAGS | {"mart_updated_at": timestamp_literal(as_of)}
    merged = materialize(
        merged.withColumns(
            {column: F.expr(expr) for column, expr in derived_exprs.items()}
        ).selectExpr(
            *registry.columns,
            "new_events",
            "new_attempts",
            "stored.current_status_code AS previous_status_code",
            "stored.generation_status_code AS previous_generation_status_code",
        )
    )
    new_marks = {
        log: max(high_water_marks[log], max_id)
        for log, max_id in _get_high_water_marks(increments).items()
    }
    if changed_count or new_marks != high_water_marks:
        deleted = changed.filter("NOT is_listed")
        warehouse.commit(
            Merge(REGISTRY_TABLE, merged.select(registry.columns), removed=deleted),
            marks={REGISTRY_TABLE: new_marks},
        )
    return merged.filter("new_events IS NOT NULL").selectExpr(
        "document_id",
        "new_events",
        "new_attempts",
        "previous_status_code",
        "previous_generation_status_code",
        "current_status_code",
        "last_status_date",
        "generation_status_code",
    )


def _find_changed_documents(
    source: DataFrame, stored: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return documents that were added, removed or modified relative to the stored registry, or have new log rows."""
    checksum = unhex(md5(to_json(struct(stored.columns))))
    current = source.select("document_id", checksum.alias("now")).join(
        counts, "document_id", "left"
    )
    compared = current.join(
        stored.select("document_id", checksum.alias("old")), "document_id", "full"
    )
    return compared.filter("new_events IS NOT NULL OR NOT now <=> old").selectExpr(
        *counts.columns, "now IS NOT NULL AS is_listed", "old IS NOT NULL AS was_listed"
    )


def _filter_by_documents(rows: DataFrame, documents: DataFrame) -> DataFrame:
    rows_in_range = rows.filter(build_range_filter(documents, "document_id"))
    return skew_join(
        rows_in_range, documents.select("document_id"), "document_id", "left_semi"
    )


def _get_high_water_marks(logs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the maximum id of each log, or the minimum bigint value if the log is empty."""
    max_id_dfs = (
        logs[log].selectExpr(f"'{log}' AS log", f"max({id_column(log)}) AS mark")
        for log in _LOG_SOURCES
    )
    return {
        log: -(2**63) if max_id is None else max_id
        for log, max_id in union_all(max_id_dfs).collect()
    }
