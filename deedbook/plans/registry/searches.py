"""Free-text searches over the marts. Each accepts multiple query strings and defaults to a set of saved searches.

Without an index, a search builds and scans its full mart. Once ``index_searches`` has stored an index, it rebuilds only
the rows that jobs have changed since indexing. The results are the same either way.
"""

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from deedbook.functions.sql import to_columns
from deedbook.operators import marts
from deedbook.operators.lineage import union_all
from deedbook.operators.search import ranked_search
from deedbook.operators.sequences import descending, nulls_last
from deedbook.session import run_concurrently
from deedbook.sources.search_indexes import SearchIndex
from deedbook.sources.warehouse import Tables, Warehouse


class _SearchSpec(NamedTuple):
    """A search's SQL query (id column first), sort order, and string columns that are returned but not searched."""

    definition: str
    order: Sequence[str] = (descending("document_id"),)
    only_shown: Sequence[str] = ()

    def columns_of(self, rows: DataFrame) -> list[str]:
        return [
            name
            for name, dtype in rows.dtypes
            if dtype == "string" and name not in self.only_shown
        ]


_DOCUMENT_COLUMNS = "document_id, document_number, document_type_code, legal_entity_short_name, counterparty_short_name"
_SEARCH_SPECS = {
    "search_registry": _SearchSpec(
        f"""SELECT {_DOCUMENT_COLUMNS}, counterparty_full_name, inn, current_status_code, delivery_channel_code,
            last_status_date, generation_status_code, generated_file_name, generated_file_path, is_generated,
            requires_action
        FROM ({marts.DOCUMENT_STATES})"""
    ),
    "search_generation_queue": _SearchSpec(
        f"""SELECT {_DOCUMENT_COLUMNS}, template_name, has_active_template, last_generation_status_code, queue_reason,
            last_generation_error
        FROM ({marts.GENERATION_QUEUE})"""
    ),
    "search_documents": _SearchSpec(
        f"""SELECT {_DOCUMENT_COLUMNS}, inn, current_status_code, generation_status_code, generated_file_name
        FROM ({marts.DOCUMENT_STATES})""",
        only_shown=["legal_entity_short_name"],
    ),
    "search_ready_counterparties": _SearchSpec(
        f"""SELECT counterparty_id, counterparty_type, short_name, full_name, inn
        FROM ({marts.COUNTERPARTY_COMPLETENESS}) WHERE is_ready_for_contract""",
        order=[*nulls_last("short_name"), "full_name", "counterparty_id"],
    ),
}


def search_registry(
    spark: SparkSession,
    folder: str,
    texts: Sequence[str] = ("УЧЕТ signed", "тёс -дс- .pdf", "100%"),
) -> DataFrame:
    """Search the registry by number, type, parties, status and file, newest documents first."""
    return _run_search(Tables(spark, folder), "search_registry", texts)


def search_generation_queue(
    spark: SparkSession,
    folder: str,
    texts: Sequence[str] = ("retry ПОВРЕЖДЕН", "влн not_generated"),
) -> DataFrame:
    """Search the generation queue, including error messages, newest documents first."""
    return _run_search(Tables(spark, folder), "search_generation_queue", texts)


def search_documents(
    spark: SparkSession,
    folder: str,
    texts: Sequence[str] = ("ВЛН-25 contract", "-ред success"),
) -> DataFrame:
    """Find documents to render or update, including archived ones. The legal entity is returned but not searched."""
    return _run_search(Tables(spark, folder), "search_documents", texts)


def search_ready_counterparties(
    spark: SparkSession, folder: str, texts: Sequence[str] = ("учёт LEGAL", "ИП 96", "")
) -> DataFrame:
    """Search contract-ready counterparties by name, tax number and type, sorted by name."""
    return _run_search(Tables(spark, folder), "search_ready_counterparties", texts)


def index_searches(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build or refresh a trigram index for each search under ``output`` and return the index sizes.

    Searches in that warehouse then read only the postings for the query's trigrams and the rows containing all of them.
    """
    warehouse = Warehouse(spark, folder, output)
    warehouse.commit(
        *chain(
            *run_concurrently(
                spark,
                *(_get_search_index(warehouse, name).changes for name in _SEARCH_SPECS),
            )
        )
    )
    size_aggs = to_columns(
        "count(DISTINCT trigram) AS trigram_count",
        "count(*) AS posting_count",
        "coalesce(sum(bit_count(bits)), 0) AS occurrence_count",
    )
    index_stats = {
        name: _get_search_index(warehouse, name).postings().agg(*size_aggs)
        for name in _SEARCH_SPECS
    }
    return union_all(
        stats.selectExpr(f"'{name}' AS search_name", "*")
        for name, stats in index_stats.items()
    )


def get_search_candidates(tables: Tables, name: str, texts: Sequence[str]) -> DataFrame:
    """Return the candidate rows for the named search: pruned by its index if one exists, otherwise all rows."""
    return _get_search_index(tables, name).rows_for(texts)


def _run_search(tables: Tables, name: str, texts: Sequence[str]) -> DataFrame:
    candidates = get_search_candidates(tables, name, texts)
    return ranked_search(
        candidates,
        texts,
        _SEARCH_SPECS[name].columns_of(candidates),
        _SEARCH_SPECS[name].order,
    )


def _get_search_index(tables: Tables, name: str) -> SearchIndex:
    return SearchIndex(
        tables, name, _SEARCH_SPECS[name].definition, _SEARCH_SPECS[name].columns_of
    )
