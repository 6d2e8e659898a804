"""Streaming assignment of document numbers to creation requests.

The number registry is built from the stored documents on the first run, and rebuilt only if they have changed since.
Each micro-batch reads only the registry rows for its own series, days and parents, and commits the updated rows
together with the assigned numbers, which are appended to ``numbered_documents``.

Files must arrive in ascending ranges of ``request_seq``. Duplicate requests may arrive at any time and are processed
only once.
"""

from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from deedbook.functions.sql import null_unless
from deedbook.operators import creation, number_book, numbering
from deedbook.operators.lineage import materialize, materialize_and_measure
from deedbook.operators.number_book import IS_CONTRACT, PARTY_KEY, NumberingState
from deedbook.plans.documents.requests import get_requests_by_kind
from deedbook.session import DEFAULT_AS_OF, run_concurrently
from deedbook.sources.keyed_tables import KeyedTable
from deedbook.sources.warehouse import Append, Change, Warehouse
from deedbook.streaming.runner import Pace, read_stream, run_stream

_LEDGER_TABLE = "numbered_documents"


def stream_number_contracts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    pace: Pace = Pace(),
) -> DataFrame:
    """Assign contract numbers. Each number is immutable and is never assigned twice."""
    numbered_df = _run_numbering_stream(
        "number_contracts",
        Warehouse(spark, folder, output),
        folder,
        IS_CONTRACT,
        as_of,
        pace,
    )
    return numbered_df.select(
        "request_seq", "legal_entity_id", "document_date", "document_number"
    )


def stream_number_documents(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    pace: Pace = Pace(),
) -> DataFrame:
    """Assign numbers to contracts, addenda, editions and protocols.

    Each request with known parties and a known user gets either a number or an ``outcome`` with the rejection reason.
    Its parent may be a stored document or one numbered at any earlier point in the stream.
    """
    numbered_df = _run_numbering_stream(
        "number_documents",
        Warehouse(spark, folder, output),
        folder,
        "true",
        as_of,
        pace,
    )
    return numbered_df.drop("document_date", "parent_document_number")


class WarehouseNumberRegistry:
    """Numbering state (serial ranges and counters) persisted in a warehouse's keyed tables."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._serials, self._days, self._parents = (
            KeyedTable(warehouse, name)
            for name in ("serial_ranges", "contract_counters", "addendum_counters")
        )

    def opening_changes(self) -> list[Change]:
        """Return the changes that rebuild the registry from stored and numbered documents, or none if it is up to date."""
        tables = self._warehouse
        source_tables = ["contract_documents", "contract_links"]

        @cache
        def build_state() -> NumberingState:
            stored_df = tables["contract_documents"]
            numbered_df = tables[_LEDGER_TABLE].filter("outcome = 'CREATED'")
            ledger_only_df = numbered_df.join(stored_df, "document_number", "left_anti")
            return number_book.update_numbering_state(
                number_book.build_numbering_state(tables),
                ledger_only_df,
                stored_df.count() + numbered_df.count(),
            )

        return [
            *self._serials.fill(lambda: build_state().serials, source_tables),
            *self._days.fill(lambda: build_state().days, source_tables),
            *self._parents.fill(lambda: build_state().parents, source_tables),
        ]

    def pages_for(self, requests_df: DataFrame) -> NumberingState:
        """Look up the registry rows needed by the requests, which must already include their series."""
        lookups = (
            partial(table.lookup, requests_df)
            for table in (self._serials, self._days, self._parents)
        )
        return NumberingState(*run_concurrently(self._warehouse.spark, *lookups))

    def draw(self, resolved_df: DataFrame) -> list[Change]:
        """Return the changes that assign each resolved request an ``outcome`` and number and update the registry."""
        requests_df, request_count = materialize_and_measure(
            number_book.with_series(resolved_df).drop("outcome"), "count(*)"
        )
        materialize_tasks = (
            partial(materialize_and_measure, df, "count(*)")
            for df in self.pages_for(requests_df)
        )
        state_dfs, (range_count, _, _) = zip(
            *run_concurrently(self._warehouse.spark, *materialize_tasks)
        )
        state = NumberingState(*state_dfs)
        numbered_df = numbering.number_documents(
            requests_df, request_count, state, range_count
        ).drop(*PARTY_KEY)
        outcomes_df = materialize(
            requests_df.join(numbered_df, "request_seq", "left").selectExpr(
                *requests_df.columns,
                "coalesce(outcome, 'PARENT_NOT_FOUND') AS outcome",
                *null_unless("outcome = 'CREATED'", "document_number"),
            )
        )
        updated_state = number_book.update_numbering_state(
            state,
            outcomes_df.filter("outcome = 'CREATED'"),
            request_count + range_count,
        )
        serials_df = materialize(updated_state.serials)
        return [
            Append(_LEDGER_TABLE, outcomes_df),
            self._serials.merge(
                serials_df.subtract(state.serials),
                removed=state.serials.subtract(serials_df),
            ),
            self._days.merge(updated_state.days.filter("is_changed")),
            self._parents.merge(updated_state.parents.filter("is_changed")),
        ]


def _run_numbering_stream(
    name: str,
    warehouse: Warehouse,
    folder: str,
    filter_condition: str,
    as_of: datetime,
    pace: Pace,
) -> DataFrame:
    registry = WarehouseNumberRegistry(warehouse)
    parties_table = KeyedTable(warehouse, "signing_counterparties")
    party_sources = ["counterparties", "counterparty_signatories"]
    warehouse.commit(
        *registry.opening_changes(),
        *parties_table.fill(
            lambda: creation.signing_counterparties(warehouse), party_sources
        ),
    )

    def build_changes(batch_df: DataFrame) -> list[Change]:
        requests_df = get_requests_by_kind(
            warehouse.unseen(batch_df, _LEDGER_TABLE), "CREATE"
        )
        resolved_df = creation.resolve_requests(
            warehouse, requests_df, as_of, parties_table.lookup(batch_df)
        )
        return registry.draw(resolved_df.filter("outcome = 'RESOLVED'"))

    stream_df = read_stream(warehouse.spark, "document_requests", folder, pace)
    run_stream(
        name,
        stream_df.filter(f"request_kind = 'CREATE' AND {filter_condition}"),
        warehouse,
        build_changes,
        pace,
    )
    return warehouse[_LEDGER_TABLE].filter(filter_condition)
