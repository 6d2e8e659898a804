"""In-memory reference implementation of the workflow that processes one upload, batch or request at a time."""

import copy
import re
from collections import defaultdict
from datetime import datetime
from itertools import count

from tests.support.literals import (
    BANK_FIELDS,
    DELIVERY_CHANNELS,
    DOCUMENT_STATUSES,
    FILING,
    GENERATION_STATUSES,
    LABELS,
    MAX_LENGTHS,
    MISSING_VALUE_MARKERS,
    NUMBER_SUFFIXES,
    OTHER_FILING,
    SIGNATORY_FIELDS,
)
from tests.support.office import read_docx, read_xlsx

NOW = datetime(2026, 1, 1)


class RejectedError(Exception):
    """Raised when an operation is rejected. The message is the outcome code."""


def require(value, outcome):
    if not value:
        raise RejectedError(outcome)
    return value


def make_result_row(**values):
    """Build a result row whose missing columns default to null."""
    return defaultdict(lambda: None, values)


def find(rows, **filters):
    """Return the first row that matches all filters, or None. Null never matches."""
    if None in filters.values():
        return None
    return next(
        (
            row
            for row in rows
            if row and all(row[name] == value for name, value in filters.items())
        ),
        None,
    )


def get_latest_active(rows, id_column):
    active = [row for row in rows or [] if row and row["is_active"]]
    return max(
        active,
        key=lambda row: (row[id_column] is not None, row[id_column] or 0),
        default=None,
    )


def deduplicate(rows, key):
    return [row for _, row in sorted({row[key]: row for row in rows}.items())]


def extract_labelled_rows(cells):
    """Return (row number, normalized label, cleaned value) tuples for a sheet from ``read_xlsx``."""

    def clean(text):
        return None if text is None or text in MISSING_VALUE_MARKERS else text.strip()

    labels = {
        row: clean(text) or ""
        for (row, column), text in sorted(cells.items())
        if column == "A"
    }
    labels = {
        row: " ".join(text.lower().replace("ё", "е").split()).rstrip(":")
        for row, text in labels.items()
    }
    return [
        (row, label, clean(cells.get((row, "B"))))
        for row, label in labels.items()
        if label
    ]


def select_sheet(upload):
    sheets = read_xlsx(upload["content"])
    require(sheets is not None, "UNREADABLE")
    name = (
        next(iter(sheets), None)
        if upload["sheet_name"] is None
        else upload["sheet_name"]
    )
    require(name in sheets, "SHEET_NOT_FOUND")
    require(any(column != "A" for _, column in sheets[name]), "TOO_FEW_COLUMNS")
    return name, extract_labelled_rows(sheets[name])


def parse_form(upload):
    sheet_name, rows = select_sheet(upload)
    values = {label: value for _, label, value in rows}
    form = {
        field: next((values[label] for label in labels if label in values), None)
        for field, labels in LABELS.items()
    }
    is_entrepreneur = (
        "ип" in (form["legal_form"] or "").lower() or "ип" in sheet_name.lower()
    )
    party_type = "INDIVIDUAL_ENTREPRENEUR" if is_entrepreneur else "LEGAL_ENTITY"
    return {
        "upload_id": upload["upload_id"],
        "source_sheet_name": sheet_name,
        "counterparty_type": party_type,
        **form,
    }


def stage_upload(upload, users):
    """Return the staging outcome of an upload, including its parsed form if it is staged."""
    try:
        form = parse_form(upload)
        user = require(
            find(deduplicate(users, "user_id"), username=upload["username"]),
            "UNKNOWN_USER",
        )
        length_checks = [
            (upload["source_file_name"], 255),
            (form["source_sheet_name"], 255),
        ]
        length_checks += [
            (form[field] or "", limit) for field, limit in MAX_LENGTHS.items()
        ]
        require(
            all(len(text) <= limit for text, limit in length_checks), "VALUE_TOO_LONG"
        )
    except RejectedError as error:
        return make_result_row(upload_id=upload["upload_id"], outcome=str(error))
    filled_count = sum(form[field] is not None for field in LABELS)
    return make_result_row(
        **form,
        outcome="STAGED",
        filled_fields=filled_count,
        uploaded_by=user["user_id"],
    )


def import_in_order(statuses, raw_rows, counterparties):
    """Return the import outcome for each batch id, given the batch statuses after validation."""
    existing_inns = {counterparty["inn"] for counterparty in counterparties}
    outcomes = {}
    for batch_id, status in sorted(statuses.items()):
        rows = [row for row in raw_rows if row["load_batch_id"] == batch_id]
        try:
            require(status != "IMPORTED", "IMP-ALREADY-IMPORTED")
            require(status == "VALIDATED", "IMP-NOT-VALIDATED")
            require(
                not any(row["inn"] in existing_inns for row in rows),
                "IMP-EXISTS-IN-CORE",
            )
            require(rows, "IMP-NO-VALID-ROWS")
            require(
                all(row["legal_form"] is not None for row in rows), "IMP-CONSTRAINT"
            )
            existing_inns.update(row["inn"] for row in rows)
            outcomes[batch_id] = "IMPORTED"
        except RejectedError as error:
            outcomes[batch_id] = str(error)
    return outcomes


def safe(text):
    return (
        " ".join(re.sub(r'[<>:"/\\|?*]', "_", text).split()).strip(" .")
        or "Без названия"
    )


class ReferenceRequestProcessor:
    """Process document requests sequentially, updating a private copy of the tables.

    New events are timestamped ``NOW``. With ``after_stored``, they follow all stored events regardless of timestamp.
    """

    def __init__(self, tables, after_stored=False):
        tables = copy.deepcopy(tables)
        self.entities = deduplicate(tables["legal_entities"], "legal_entity_id")
        self.firms = deduplicate(tables["counterparties"], "counterparty_id")
        self.signatories = tables["counterparty_signatories"]
        self.users = deduplicate(tables["app_users"], "user_id")
        self.requests = deduplicate(tables["document_requests"], "request_seq")
        self.documents = []
        self.by_number = defaultdict(list)
        links = {link["contract_id"]: link for link in tables["contract_links"]}
        history = sorted(
            tables["document_status_history"],
            key=lambda e: (e["status_date"], e["status_history_id"]),
        )
        log = sorted(
            tables["document_generation_log"],
            key=lambda a: (a["generated_at"], a["generation_id"]),
        )
        events = {event["document_id"]: event for event in history}
        attempts = {
            attempt["document_id"]: attempt["generation_status_code"] for attempt in log
        }
        for stored in deduplicate(tables["contract_documents"], "document_id"):
            link, event = links.get(
                stored["contract_id"], make_result_row()
            ), events.get(stored["document_id"], make_result_row())
            self._file(
                **stored,
                legal_entity_id=link["legal_entity_id"],
                counterparty_id=link["counterparty_id"],
                current_status_code=event["status_code"],
                delivery_channel_code=event["delivery_channel_code"],
                is_ahead=not after_stored and (event["status_date"] or NOW) > NOW,
                generation_status_code=attempts.get(stored["document_id"]),
            )
        used_ids = [
            *events,
            *attempts,
            *(
                d[n] or 0
                for d in self.documents
                for n in ("document_id", "parent_document_id")
            ),
        ]
        self.new_ids = count(max(used_ids, default=0) + 1)

    def answer(self, *kinds):
        """Process requests of the given kinds (all by default) and return their outcomes."""
        handlers = {
            "CREATE": self.create,
            "STATUS": self.change,
            "REGISTER": self.register,
            "RENDER": self.render,
        }
        outcomes = []
        for request in self.requests:
            kind = request["request_kind"]
            if kinds and kind not in kinds:
                continue
            outcome = make_result_row(
                request_seq=request["request_seq"], request_kind=kind
            )
            if kind != "CREATE":
                outcome.update(
                    document_number=request["document_number"],
                    new_status_code=request["new_status_code"],
                )
            try:
                outcome.update(require(handlers.get(kind), "UNKNOWN_KIND")(request))
            except RejectedError as error:
                outcome["outcome"] = str(error)
            outcomes.append(outcome)
        return outcomes

    def create(self, request):
        doc_type = request["document_type_code"]
        parent_number = request["parent_document_number"]
        entity = require(
            find(self.entities, short_name=request["legal_entity_short_name"]),
            "UNKNOWN_ENTITY",
        )
        counterparty = require(
            find(self.firms, inn=request["counterparty_inn"]), "UNKNOWN_COUNTERPARTY"
        )
        require(doc_type in FILING, "UNKNOWN_TYPE")
        self._user(request)
        entity_signatory = require(
            get_latest_active(entity["signatories"], "signatory_id"),
            "NO_ENTITY_SIGNATORY",
        )
        counterparty_signatory = [
            row
            for row in self.signatories
            if row["counterparty_id"] == counterparty["counterparty_id"]
        ]
        counterparty_signatory = require(
            get_latest_active(counterparty_signatory, "signatory_id"),
            "NO_COUNTERPARTY_SIGNATORY",
        )
        party_ids = {
            "legal_entity_id": entity["legal_entity_id"],
            "counterparty_id": counterparty["counterparty_id"],
        }
        document_date = request["document_date"] or NOW.date()
        serial = None
        if doc_type == "CONTRACT":
            require(not (parent_number or "").strip(" "), "PARENT_NOT_ALLOWED")
            parent = make_result_row()
            prefix = f"{entity['short_name']}-{document_date:%y%m%d}-"
            serial = self._next(
                prefix,
                doc_type,
                legal_entity_id=entity["legal_entity_id"],
                document_date=document_date,
            )
        else:
            require((parent_number or "").strip(" "), "PARENT_REQUIRED")
            parent = require(
                find(self.by_number[parent_number], **party_ids), "PARENT_NOT_FOUND"
            )
            prefix = parent_number + NUMBER_SUFFIXES[doc_type]
            if doc_type == "ADDITIONAL_AGREEMENT":
                serial = self._next(
                    prefix, doc_type, parent_document_id=parent["document_id"]
                )
        number = f"{prefix}{serial or ''}"
        require(not self.by_number[number], "NUMBER_IN_USE")
        require(doc_type == "CONTRACT" or len(number) <= 100, "NUMBER_TOO_LONG")
        document = self._file(
            **party_ids,
            document_id=next(self.new_ids),
            document_number=number,
            document_type_code=doc_type,
            document_date=document_date,
            parent_document_id=parent["document_id"],
            legal_entity_signatory_id=entity_signatory["signatory_id"],
            counterparty_signatory_id=counterparty_signatory["signatory_id"],
            is_actual=True,
            is_archived=False,
            is_new=True,
            current_status_code="GENERATED",
            delivery_channel_code="INTERNAL",
        )
        name = self._title(document, str) + ".pdf"
        return dict(
            document,
            outcome="CREATED",
            serial=serial,
            parent_is_new=parent["is_new"],
            planned_file_name=name,
        )

    def change(self, request):
        status = request["new_status_code"]
        channel = request["delivery_channel_code"]
        document = require(
            self.by_number[request["document_number"]], "UNKNOWN_DOCUMENT"
        )[0]
        require(
            not document["is_archived"] or status in (None, "ARCHIVED"),
            "DOCUMENT_ARCHIVED",
        )
        require(status in DOCUMENT_STATUSES, "UNKNOWN_STATUS")
        require(channel in DELIVERY_CHANNELS, "UNKNOWN_CHANNEL")
        self._user(request)
        previous_status = document["current_status_code"] or "NO_STATUS"
        require(status != previous_status, "SAME_STATUS")
        if not document["is_ahead"]:
            document.update(current_status_code=status, delivery_channel_code=channel)
        document["is_archived"] |= status == "ARCHIVED"
        return {
            "outcome": "APPLIED",
            "previous_status_code": previous_status,
            "document_id": document["document_id"],
        }

    def register(self, request):
        document, template = self._renderable(request)
        status = (
            "SUCCESS"
            if request["generation_status_code"] is None
            else request["generation_status_code"]
        )
        require(status in GENERATION_STATUSES, "UNKNOWN_STATUS")
        name = self._title(document, str) + ".pdf"
        require(len(name) <= 255, "NAME_TOO_LONG")
        document["generation_status_code"] = status
        return {
            "outcome": "LOGGED",
            "document_id": document["document_id"],
            "template_id": template["template_id"],
            "generation_status_code": status,
            "error_message": request["error_message"],
            "generated_file_name": name,
            "generated_file_path": f"06_app/generated_documents/{document['entity']['short_name']}/{name}",
        }

    def render(self, request):
        require(
            (request["output_format"] or "").upper() == "DOCX", "UNSUPPORTED_FORMAT"
        )
        return self.fill(*self._renderable(request))

    def fill(self, document, template):
        name = safe(self._title(document, safe)) + ".docx"
        _, folder = FILING.get(document["document_type_code"], OTHER_FILING)
        text = read_docx(template["content"] or b"")
        fields = self._fields(document, template)
        can_render = text is not None and len(name.encode()) <= 255
        document["generation_status_code"] = "SUCCESS" if can_render else "ERROR"
        return {
            "outcome": document["generation_status_code"],
            "document_id": document["document_id"],
            "template_id": template["template_id"],
            "generated_file_name": name,
            "generated_file_path": f"generated_documents/{safe(document['entity']['short_name'])}/{folder}/{name}",
            "body_text": (
                re.sub(
                    r"\{\{ *(\w+) *\}\}", lambda m: str(fields.get(m[1]) or ""), text
                )
                if can_render
                else None
            ),
        }

    def registry(self):
        """Return the documents whose legal entity and counterparty both exist, with their registry flags."""
        entries = [
            document
            for document in self.documents
            if document["entity"] and document["firm"]
        ]
        for document in entries:
            reason = {None: "NOT_GENERATED", "ERROR": "RETRY_REQUIRED"}.get(
                document["generation_status_code"]
            )
            document["queue_reason"] = (
                reason
                if document["is_actual"] and not document["is_archived"]
                else None
            )
            document["requires_action"] = document["current_status_code"] in (
                "GENERATED",
                "NEEDS_CORRECTION",
            )
            document["inn"] = document["firm"]["inn"]
        return entries

    def template_of(self, document):
        doc_type = document["document_type_code"]
        templates = [
            t
            for t in document["entity"]["templates"] or []
            if t and t["document_type_code"] == doc_type
        ]
        return get_latest_active(templates, "template_id")

    def _file(self, is_new=False, **values):
        document = make_result_row(is_new=is_new, **values)
        document["entity"] = find(
            self.entities, legal_entity_id=document["legal_entity_id"]
        )
        document["firm"] = find(self.firms, counterparty_id=document["counterparty_id"])
        self.documents.append(document)
        self.by_number[document["document_number"]].append(document)
        return document

    def _next(self, prefix, doc_type, **filters):
        filters["document_type_code"] = doc_type
        existing = sum(
            all(document[name] == value for name, value in filters.items())
            for document in self.documents
        )
        return next(
            serial
            for serial in count(existing + 1)
            if not self.by_number[f"{prefix}{serial}"]
        )

    def _user(self, request):
        return require(find(self.users, username=request["username"]), "UNKNOWN_USER")

    def _renderable(self, request):
        documents = [
            d
            for d in self.by_number[request["document_number"]]
            if d["entity"] and d["firm"]
        ]
        document = require(documents, "UNKNOWN_DOCUMENT")[0]
        template = require(self.template_of(document), "NO_ACTIVE_TEMPLATE")
        self._user(request)
        return document, template

    def _title(self, document, sanitize):
        prefix, _ = FILING.get(document["document_type_code"], OTHER_FILING)
        name = document["firm"]["short_name"] or document["firm"]["full_name"]
        return f"{prefix} {document['document_number']} ({sanitize(name)})"

    def _fields(self, document, template):
        entity = document["entity"]
        counterparty = document["firm"]
        counterparty_signatory = (
            find(self.signatories, signatory_id=document["counterparty_signatory_id"])
            or make_result_row()
        )
        entity_signatory = (
            find(
                entity["signatories"] or [],
                signatory_id=document["legal_entity_signatory_id"],
            )
            or make_result_row()
        )
        account = (
            find(counterparty["bank_accounts"] or [], account_order=1)
            or make_result_row()
        )
        return {
            **template,
            **document,
            **dict.fromkeys(
                ["document_date", "document_date_ru"],
                f"{document['document_date']:%d.%m.%Y}",
            ),
            **{f"legal_entity_{name}": value for name, value in entity.items()},
            **{f"counterparty_{name}": value for name, value in counterparty.items()},
            **{
                f"counterparty_signatory_{name}": counterparty_signatory[name]
                for name in SIGNATORY_FIELDS
            },
            **{
                f"legal_entity_signatory_{name}": entity_signatory[name]
                for name in SIGNATORY_FIELDS
            },
            **{f"counterparty_{name}_1": account[name] for name in BANK_FIELDS},
        }
