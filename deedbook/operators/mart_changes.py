"""Incremental mart refresh: find the mart rows affected by changes to core tables and recompute only those."""

from collections import ChainMap, defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from deedbook.operators import marts
from deedbook.operators.groups import build_range_filter, skew_join
from deedbook.operators.lineage import union_all

# The id column through which each table's changes propagate to the marts.
CHANGE_KEY_COLUMNS = {
    "legal_entities": "legal_entity_id",
    "counterparties": "counterparty_id",
    "counterparty_signatories": "counterparty_id",
    "contract_links": "contract_id",
    "contract_documents": "document_id",
    "document_status_history": "document_id",
    "document_generation_log": "document_id",
}

# For each id column, the next table on the join path to the documents. Ids furthest from the documents come first.
_BRIDGE_TABLES = {
    "legal_entity_id": "contract_links",
    "counterparty_id": "contract_links",
    "contract_id": "contract_documents",
}


def find_affected_ids(
    tables: Mapping[str, DataFrame], changed_dfs: Iterable[DataFrame], key_column: str
) -> DataFrame:
    """Return the distinct ``key_column`` values of the mart rows that the changed rows may affect.

    Each of ``changed_dfs`` holds the ``CHANGE_KEY_COLUMNS`` column of one table's inserted, updated and deleted rows.
    Following current foreign keys is sufficient, because a row whose foreign key changed is itself a changed row.
    """
    ids_by_column = defaultdict(list)
    for df in changed_dfs:
        ids_by_column[df.columns[0]].append(df)
    for column, table in _BRIDGE_TABLES.items():
        if column != key_column and ids_by_column[column]:
            affected_df = skew_join(
                tables[table],
                union_all(ids_by_column[column]).distinct(),
                column,
                "left_semi",
            )
            ids_by_column[CHANGE_KEY_COLUMNS[table]].append(
                affected_df.select(CHANGE_KEY_COLUMNS[table])
            )
    return union_all(ids_by_column[key_column]).distinct()


def evaluate_for_ids(
    definition: str, tables: Mapping[str, DataFrame], ids_df: DataFrame
) -> DataFrame:
    """Compute the mart rows for the given ids, filtering the sources before any aggregation. Reads ``ids_df`` eagerly."""
    (key_column,) = ids_df.columns
    range_filter = build_range_filter(ids_df, key_column)
    source_names = (
        name
        for name in marts.get_referenced_tables(definition)
        if CHANGE_KEY_COLUMNS.get(name) == key_column
    )
    filtered_tables = {
        name: skew_join(
            tables[name].filter(range_filter), ids_df, key_column, "left_semi"
        )
        for name in source_names
    }
    return marts.evaluate_definition(definition, ChainMap(filtered_tables, tables))
