"""Process document requests of all kinds and commit the resulting changes to the warehouse.

Results are equivalent to applying requests sequentially in ``request_seq`` order. The only dependency between kinds
is on creation: a status change, registration or render cannot affect the outcome of another kind. Creations are
therefore processed first and the other kinds run concurrently, with each new document visible only from its
creation request onward.
"""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from deedbook.functions.sql import is_in, quoted
from deedbook.model.tables import REQUEST_ARGUMENTS
from deedbook.operators import creation, rendering, statuses
from deedbook.operators.groups import skew_join
from deedbook.operators.lineage import materialize, materialize_and_measure, union_all
from deedbook.operators.parties import lookup_requested_rows
from deedbook.plans.documents import effects
from deedbook.plans.documents.effects import AUDIT_LOG, HISTORY, LOG, TableEffect
from deedbook.session import submit_in_background, run_concurrently
from deedbook.sources.last_ids import get_last_used_ids
from deedbook.sources.warehouse import Append, Warehouse, declared_schema

# The tables in which each request kind allocates new ids. OTHER covers all unrecognized kinds.
_TARGET_TABLES_BY_KIND = {
    "CREATE": ("contract_links", "contract_documents", HISTORY),
    "STATUS": (HISTORY,),
    "REGISTER": (LOG,),
    "RENDER": (LOG,),
    "OTHER": (),
}
ALL_KINDS = tuple(_TARGET_TABLES_BY_KIND)


class Ledger(NamedTuple):
    """Names of the tables that record request outcomes and rejections. A request is processed once per ledger."""

    outcomes: str = "request_outcomes"
    rejections: str = "rejected_requests"


class _ProcessedRequests(NamedTuple):
    """The outcomes, row count and render attempts (if any) for the requests of one kind."""

    outcomes: DataFrame
    count: int
    attempts: DataFrame | None = None


def get_requests_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Return the deduplicated requests of one kind, with that kind's argument columns."""
    if kind == "OTHER":
        filtered = requests.filter(f"NOT {is_in('request_kind', REQUEST_ARGUMENTS)}")
    else:
        filtered = requests.filter(f"request_kind = {quoted(kind)}")
        filtered = filtered.selectExpr(
            "request_seq",
            "requested_at",
            "request_kind",
            "username",
            *REQUEST_ARGUMENTS[kind],
        )
    return filtered.distinct()


def apply_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    as_of: datetime,
    kinds: Sequence[str] = ALL_KINDS,
    formats: Sequence[str] = ("DOCX",),
    ledger: Ledger = Ledger(),
    after_stored: bool = False,
) -> None:
    """Process the requests of the given kinds and write all their effects in a single commit.

    Requests already in the ledger are skipped, so restarts are idempotent. Unused argument columns may be omitted.
    New events and attempts are timestamped ``as_of``; ``after_stored`` moves them after any stored ones with a later
    timestamp. The same commit records every inserted or updated row in ``audit_log``.
    """
    requests = requests.to(declared_schema("document_requests"))
    if ledger.outcomes in warehouse:
        requests, count = materialize_and_measure(
            warehouse.unseen(requests, ledger.outcomes), "count(*)"
        )
        if not count:
            return
    target_tables = sorted(
        {table for kind in kinds for table in _TARGET_TABLES_BY_KIND[kind]}
    )
    last_ids = submit_in_background(
        warehouse.spark, lambda: get_last_used_ids(warehouse, *target_tables, AUDIT_LOG)
    )
    non_create_kinds = [kind for kind in kinds if kind != "CREATE"]

    tables, results, table_effects = warehouse, [], []
    if "CREATE" in kinds:
        creations, count = creation.process_creation_requests(
            warehouse, get_requests_by_kind(requests, "CREATE"), as_of
        )
        creations = _with_first_event(
            creation.with_new_ids(creations, last_ids.result())
        )
        created = creations.filter("outcome = 'CREATED'")
        links = creation.build_link_upserts(created, as_of)
        documents = creation.build_new_documents(created)
        if non_create_kinds:
            documents = materialize(documents)
            tables = _with_created_documents(warehouse, documents, links)
        results = [_ProcessedRequests(creations, count)]
        table_effects = [
            TableEffect(
                "contract_documents",
                documents.withColumnRenamed("created_seq", "request_seq"),
            ),
            TableEffect("contract_links", links.filter("change = 'INSERTED'")),
            TableEffect(
                "contract_links", links.filter("change = 'REACTIVATED'"), "is_active"
            ),
        ]

    process_kind = partial(
        _process_requests,
        tables,
        requests,
        warehouse.folder,
        formats,
        None if after_stored else as_of,
    )
    results += run_concurrently(
        warehouse.spark, *(partial(process_kind, kind) for kind in non_create_kinds)
    )
    outcomes = union_all(result.outcomes for result in results)
    count = sum(result.count for result in results)
    if non_create_kinds:
        # Materialize the ids so that both logs, their audit entries and the ledger do not each recompute them.
        numbered = materialize(
            effects.with_log_ids(
                _select_persisted_columns(outcomes, ledger), count, last_ids.result()
            )
        )
    else:
        event_id_sql = f"IF(outcome = 'CREATED', {last_ids.result()[HISTORY]} + creation_rank, NULL)"
        numbered = outcomes.selectExpr("*", f"{event_id_sql} AS status_history_id")
    table_effects += effects.build_log_effects(tables, numbered, as_of, after_stored)
    if "STATUS" in kinds:
        table_effects.append(effects.archivings(tables, outcomes))

    changes = [
        Append(ledger.rejections, effects.rejections(outcomes, as_of)),
        *(effect.change for effect in table_effects),
    ]
    for attempts in (
        result.attempts for result in results if result.attempts is not None
    ):
        numbered = skew_join(
            numbered,
            attempts.select(*rendering.ATTEMPT_KEY, "body_text"),
            rendering.ATTEMPT_KEY,
        )
        changes.append(
            Append(
                "file_clashes", rendering.file_clashes(attempts, warehouse[LOG], as_of)
            )
        )
    audit_trail = effects.build_audit_trail(
        table_effects, outcomes, count, last_ids.result()[AUDIT_LOG], as_of
    )
    warehouse.commit(Append(ledger.outcomes, numbered), audit_trail, *changes)


def get_requested_document_states(
    tables: Mapping[str, DataFrame], requests: DataFrame
) -> DataFrame:
    """Return the current state of the requested documents. Only their events are ranked, not the full history."""
    documents = tables["contract_documents"]
    projected = documents.select(
        documents.colRegex("`document_id|document_number|is_archived|created_seq`")
    )
    requested_documents = materialize(
        lookup_requested_rows(projected, requests, "document_number", "document_id")
    )
    events = skew_join(
        tables[HISTORY],
        requested_documents.select("document_id"),
        "document_id",
        "left_semi",
    )
    return statuses.document_standings(requested_documents, events)


def _with_first_event(creations: DataFrame) -> DataFrame:
    return creations.selectExpr(
        "*",
        "IF(outcome = 'CREATED', 'GENERATED', NULL) AS new_status_code",
        "IF(outcome = 'CREATED', 'INTERNAL', NULL) AS delivery_channel_code",
    )


def _select_persisted_columns(outcomes: DataFrame, ledger: Ledger) -> DataFrame:
    """Select only the outcome columns needed to build the ledger and log rows."""
    persisted_columns = {
        name
        for table in (ledger.outcomes, HISTORY, LOG)
        for name in declared_schema(table).names
    }
    return outcomes.select(
        [
            name
            for name in outcomes.columns
            if name in {*persisted_columns, *rendering.ATTEMPT_KEY, "user_id"}
        ]
    )


def _with_created_documents(
    tables: Mapping[str, DataFrame], documents: DataFrame, links: DataFrame
) -> Mapping[str, DataFrame]:
    """Return a view of the tables that includes the new documents, links and initial events, for later requests."""
    new_rows = {
        "contract_documents": documents,
        "contract_links": links.filter("change = 'INSERTED'").select(
            tables["contract_links"].columns
        ),
        HISTORY: documents.selectExpr("document_id", "'GENERATED' AS status_code"),
    }
    return ChainMap(
        {name: union_all([tables[name], rows]) for name, rows in new_rows.items()},
        tables,
    )


def _process_requests(
    tables: Mapping[str, DataFrame],
    all_requests: DataFrame,
    folder: str,
    formats: Sequence[str],
    event_time: datetime | None,
    kind: str,
) -> _ProcessedRequests:
    requests = get_requests_by_kind(all_requests, kind)
    attempts = None
    match kind:
        case "STATUS":
            document_states = get_requested_document_states(tables, requests)
            outcomes = statuses.process_status_requests(
                requests, document_states, tables["app_users"], event_time
            )
        case "REGISTER":
            outcomes = rendering.process_registration_requests(tables, requests)
        case "RENDER":
            outcomes, attempts = rendering.process_render_requests(
                tables, requests, folder, formats
            )
        case _:
            outcomes = requests.selectExpr("*", "'UNKNOWN_KIND' AS outcome")
    return _ProcessedRequests(*materialize_and_measure(outcomes, "count(*)"), attempts)
