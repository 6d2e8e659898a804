"""Generate a small edge-case export that satisfies only the unique id and not-null constraints.

It has duplicate business keys, ids beyond 32 bits, dangling foreign keys just above the stored ids, null array
elements, dates a century apart, timestamps in the future and in a daylight-saving gap, and hot keys. All data is
synthetic, and strings are corrupted on purpose.
"""

import random
from datetime import date, datetime, timedelta

from deedbook.model.codes import (
    DELIVERY_CHANNELS,
    DOCUMENT_STATUSES,
    DOCUMENT_TYPES,
    NUMBER_SUFFIXES,
)
from deedbook.model.form import FORM_FIELDS
from tests.support import rows
from tests.support.office import docx, xlsx

LARGE_ID = 5_000_000_000
NUM_COMPANIES = 24
OVERLONG_NUMBER = "Д" * 250
EDGE_CASE_DATES = [
    date(2025, 6, 2),
    date(2025, 6, 2),
    date(1925, 6, 2),
    date(2024, 12, 31),
    date(2025, 3, 30),
]
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 11, 30, 23, 59, 59, 999999),
    datetime(2025, 3, 27, 2, 30),
    datetime(2025, 3, 30, 2, 30),
    datetime(2025, 10, 26, 2, 30),
    datetime(2025, 12, 24),
    datetime(2026, 2, 1),
]


class RandomDataGenerator(random.Random):
    def mostly(self, default, *alternatives, chance=0.1):
        return self.choice(alternatives) if self.random() < chance else default

    def moment(self):
        offset = self.choice([0, 0, 1e-6, 3600, 168 * 3600, self.uniform(0, 1e6)])
        return self.mostly(
            self.choice(EDGE_CASE_TIMESTAMPS[:-1]),
            EDGE_CASE_TIMESTAMPS[-1],
            chance=0.03,
        ) + timedelta(seconds=offset)

    def spoiled(self, row, fields, chance):
        def corrupt(text):
            variants = [
                "",
                "  ",
                f" {text} ",
                f"{text}\n",
                "\t",
                "１２３４５６７８９",
                "я" * 520,
                "N/A",
                "1" * len(text),
            ]
            return self.choice([None, *variants])

        return row | {
            name: corrupt(row.get(name) or "")
            for name in fields
            if self.random() < chance
        }

    def form(self, number):
        form = (rows.entrepreneur_form if number % 4 == 0 else rows.company_form)(
            number
        )
        variations = [
            rows.bank_slot(2),
            rows.bank_slot(3),
            {"legal_form": None},
            {"legal_form": " "},
        ]
        form |= self.mostly({}, *variations, chance=0.4)
        return self.spoiled(
            form, ["counterparty_type", *FORM_FIELDS], self.choice([0, 0, 0, 0.03, 0.2])
        )


def generate_edge_case_tables(seed=0):
    rng = RandomDataGenerator(seed)
    tables = _generate_parties(rng) | _generate_intake(rng)
    tables["contract_documents"] = _generate_documents(rng, tables)
    return (
        tables
        | _generate_logs(rng, tables["contract_documents"])
        | {"document_requests": _generate_requests(rng, tables)}
    )


def _generate_parties(rng):
    counterparties = []
    for number in range(1, NUM_COMPANIES + 1):
        counterparty = rows.counterparty(number)
        if number % 4 == 0:
            counterparty |= rows.entrepreneur_form(number, ogrn=f"{number:015d}")
        names = [
            "Учёт <А&Б>",
            "учет а/б",
            "Северная Лесная Компания",
            "СЕВЕРНАЯ лесная компания-2",
        ]
        names += [" . ", "ИП 96", "щ" * 130]
        accounts = [[], None, [None, rows.account(1)], [rows.account(90, 2)]]
        accounts += [[rows.account(91, bik=" "), rows.account(92)]]
        counterparty |= {
            "short_name": rng.mostly(counterparty["short_name"], *names, chance=0.7),
            "inn": rng.mostly(counterparty["inn"], "0000000001", "12345", chance=0.08),
            "counterparty_type": rng.mostly(
                counterparty["counterparty_type"], "FOREIGN"
            ),
            "phone_number": rng.mostly(
                counterparty["phone_number"],
                f"8 000 {number + 1:07d}",
                "+7 0000000000",
                chance=0.5,
            ),
            "email_address": rng.mostly(
                counterparty["email_address"],
                " FIRM20@mail.example ",
                "нет",
                chance=0.3,
            ),
            "bank_accounts": rng.mostly(
                counterparty["bank_accounts"], *accounts, chance=0.35
            ),
        }
        counterparties.append(
            rng.spoiled(
                counterparty,
                ["short_name", "kpp", "ogrn", "legal_address", "passport_data"],
                0.08,
            )
        )
    template_docx = docx(
        [
            "{",
            "{ counterparty_short_name }} | {{counterparty_legal_address}",
            "} | {{ nobody }}",
        ],
        "{{ document_date_ru }} {{ counterparty_bik_1 }} {{ legal_entity_signatory_full_name_nom }}",
        "{{ counterparty_signatory_full_name_nom }}",
    )
    templates = [
        rows.template(1, template_path="forms/1/contract_v2.docx"),
        rows.template(2, content=template_docx, template_version="2"),
        rows.template(None, "NEW_EDITION", content=template_docx, template_name=None),
        rows.template(4, "ADDITIONAL_AGREEMENT", content=template_docx),
        rows.template(5, "PROTOCOL_OF_DISAGREEMENT", content=None),
        rows.template(6, "ANNEX", content=template_docx[:200], template_path=None),
        rows.template(7, None),
        None,
    ]
    signatories = [
        rows.signatory(1, is_active=False),
        rows.signatory(2),
        rows.signatory(3),
        rows.signatory(2),
        None,
    ]
    entities = [
        rows.entity(1, "ВЛН", templates=templates, signatories=signatories),
        rows.entity(12, "ТЁС/Юг.", signatories=[rows.signatory(None)]),
        rows.entity(13, "ВЛН", templates=None),
        rows.entity(
            14, "ГРВ", templates=[], signatories=[rows.signatory(9, is_active=None)]
        ),
    ]
    pairs = [(1, 1), (1, 2), (1, 1), (12, 1), (13, 1), (99, 1), (1, NUM_COMPANIES + 1)]
    pairs += [
        (rng.choice([1, 12, 14]), rng.randint(1, NUM_COMPANIES)) for _ in range(14)
    ]
    return {
        "app_users": [
            rows.user(1),
            rows.user(2, "Anna", role_code="GUEST"),
            rows.user(5, "manager", is_active=False),
            rows.user(7, "anna", full_name="Ада"),
        ],
        "legal_entities": entities,
        "counterparties": counterparties,
        "counterparty_signatories": [
            rows.signatory(
                n, n % (NUM_COMPANIES + 3), is_active=n < 3 or rng.random() < 0.8
            )
            for n in range(1, 45)
        ],
        "contract_links": [
            rows.link(n, *pair, is_active=rng.random() < 0.6)
            for n, pair in enumerate(pairs, 1)
        ],
    }


def _generate_intake(rng):
    statuses = ["IMPORTED", "FAILED", "VALIDATED", "LOST"]
    batches = [
        rows.batch(
            LARGE_ID + n, load_status=rng.mostly("UPLOADED", *statuses, chance=0.2)
        )
        for n in range(100)
    ]
    raw_rows = [
        rows.raw_requisites(
            3 * n,
            LARGE_ID + rng.mostly(rng.randint(0, 102), 7, chance=0.3),
            rng.form(rng.mostly(rng.randint(15, 90), 40, chance=0.25)),
            row_number=rng.randint(0, 9),
            processing_status=rng.mostly(
                "RAW", "IMPORTED", "IMPORTED", "INVALID", "?", chance=0.2
            ),
            processed_counterparty_id=rng.mostly(
                None, 1, 16, 20, NUM_COMPANIES + 2, chance=0.5
            ),
            created_at=rng.moment(),
        )
        for n in range(200)
    ]
    uploads = []
    for number in range(40):
        sheet = rows.form_sheet(rng.form(rng.randint(20, 40)))
        noise_rows = [
            ("ИНН :", "1"),
            ("Сайт", None, "см."),
            (7, 0.1),
            ("\u00a0БИК", "9"),
            (":", "x"),
            ("Банк", 1e20),
        ]
        sheet += rng.sample(noise_rows, 2)
        sheets = rng.mostly(
            {"Лист1": sheet},
            {"Тип": sheet, "Лист1": [("Заметки",)]},
            {"Лист1": []},
            chance=0.2,
        )
        uploads.append(
            rows.upload(
                LARGE_ID + 2 * number,
                rng.mostly(xlsx(sheets), b"", xlsx(sheets)[:300], docx("письмо")),
                sheet_name=rng.mostly(None, "Лист1", "Лист1", "лист1", chance=0.3),
                username=rng.mostly("anna", None, "ANNA", "manager"),
                source_file_name=rng.mostly("form.xlsx", "ф" * 256, chance=0.05),
                uploaded_at=rng.moment(),
            )
        )
    uploads += uploads[:5] + [uploads[0] | {"upload_id": 3}]
    return {
        "load_batches": batches,
        "requisites_raw": raw_rows,
        "form_uploads": uploads,
    }


def _generate_documents(rng, tables):
    names = {
        entity["legal_entity_id"]: entity["short_name"]
        for entity in tables["legal_entities"]
    }
    documents = []
    for document_id in range(LARGE_ID, LARGE_ID + 90):
        link = rng.mostly(
            rng.choice(tables["contract_links"]),
            *tables["contract_links"][:2],
            chance=0.5,
        )
        document_date = rng.choice(EDGE_CASE_DATES)
        serial = rng.mostly(rng.randint(1, 25), "07", "")
        number = f"{names.get(link['legal_entity_id'], 'ВЛН')}-{document_date:%y%m%d}-{serial}"
        document = rows.document(
            document_id,
            number,
            contract_id=link["contract_id"],
            document_date=document_date,
        )
        if documents and rng.random() < 0.55:
            parent = rng.choice(documents[-3:])
            doc_type = rng.choice([*NUMBER_SUFFIXES, "NEW_EDITION", "ANNEX"])
            document |= {
                "contract_id": rng.mostly(
                    parent["contract_id"], len(tables["contract_links"]) + 1
                ),
                "document_type_code": doc_type,
                "document_number": _generate_child_number(
                    rng, parent["document_number"], doc_type
                ),
                "parent_document_id": rng.mostly(
                    parent["document_id"], document_id, document_id + 1, LARGE_ID + 91
                ),
            }
        document |= {
            "counterparty_signatory_id": rng.mostly(
                link["counterparty_id"], None, 3, 45, chance=0.3
            ),
            "legal_entity_signatory_id": rng.choice([None, 1, 2, 9, 77]),
            "is_actual": rng.random() < 0.9,
            "is_archived": rng.random() < 0.15,
        }
        documents.append(document)
    long_numbers = ["Д" * 95, "Д" * 97, "Д" * 97 + "-ПДС"]
    overlong = rows.document(4, OVERLONG_NUMBER)
    return [
        *documents,
        overlong,
        *(rows.document(n, number) for n, number in enumerate(long_numbers, 5)),
    ]


def _generate_child_number(rng, parent_number, doc_type):
    suffix = NUMBER_SUFFIXES.get(doc_type, "/прил")
    return (
        parent_number
        + suffix
        + (str(rng.choice([1, 1, 2, 4])) if suffix.endswith("-") else "")
    )


def _generate_logs(rng, documents):
    def sample_document_id():
        return rng.mostly(
            rng.choice(documents)["document_id"],
            LARGE_ID,
            LARGE_ID,
            LARGE_ID,
            LARGE_ID,
            LARGE_ID + 90,
            chance=0.4,
        )

    history = [
        rows.status_event(
            LARGE_ID + 2 * n,
            sample_document_id(),
            rng.choice([*DOCUMENT_STATUSES, "SENT", "SENT", "SIGNED", "LOST"]),
            rng.moment(),
            delivery_channel_code=rng.choice(["EDO", "EMAIL", "FAX"]),
            changed_by=rng.choice([None, 1, 2, 8]),
        )
        for n in range(330)
    ]
    log = [
        rows.generation_attempt(
            n,
            sample_document_id(),
            rng.choice(["SUCCESS", "ERROR", "ERROR", "SKIPPED", "error"]),
            rng.moment(),
            template_id=rng.choice([1, 1, 1, 88]),
            generated_by=rng.choice([None, 1, 8]),
            generated_file_name=rng.choice([None, "100%.pdf"]),
            error_message=rng.choice([None, "Файл повреждён"]),
        )
        for n in range(150)
    ]
    return {"document_status_history": history, "document_generation_log": log}


def _generate_requests(rng, tables):
    """Generate requests that reference stored documents or numbers that earlier or later requests may create."""
    names = {
        entity["legal_entity_id"]: entity["short_name"]
        for entity in tables["legal_entities"]
    }
    inns = {
        counterparty["counterparty_id"]: counterparty["inn"]
        for counterparty in tables["counterparties"]
    }
    pairs = {
        link["contract_id"]: (
            names.get(link["legal_entity_id"]),
            inns.get(link["counterparty_id"]),
        )
        for link in tables["contract_links"]
    }
    candidates = [
        (d["document_number"], pairs.get(d["contract_id"], pairs[1]))
        for d in tables["contract_documents"]
    ]
    candidates += [(f"ВЛН-260101-{serial}", pairs[1]) for serial in range(1, 5)]
    hot_keys = [candidates[0], *candidates[-7:]]
    requests = []
    for _ in range(700):
        number, pair = rng.choice(rng.choice([candidates, candidates[-4:], hot_keys]))
        other_pairs = [
            pairs[2],
            ("ГРВ", inns[1]),
            ("влн", inns[1]),
            ("ВЛН", f"{rng.randint(3, 40):010d}"),
        ]
        pair = rng.mostly(pair, *other_pairs, chance=0.2)
        parties = {"legal_entity_short_name": pair[0], "counterparty_inn": pair[1]}
        doc_type = rng.choice(
            [
                *DOCUMENT_TYPES,
                "CONTRACT",
                "ADDITIONAL_AGREEMENT",
                "ADDITIONAL_AGREEMENT",
            ]
        )
        status = rng.choice(["SENT", "SIGNED", "GENERATED"])
        status = rng.mostly(status, "ARCHIVED", "ARCHIVED", "sent", None, chance=0.2)
        parent_number = rng.mostly(
            None if doc_type == "CONTRACT" else number, " ", number
        )
        create_request = rows.create(
            rng.mostly(doc_type, None, "ANNEX", chance=0.03), parent_number, **parties
        )
        create_request["document_date"] = rng.choice([None, None, *EDGE_CASE_DATES])
        status_request = rows.change(rng.mostly(number, None), status)
        status_request["delivery_channel_code"] = rng.choice([*DELIVERY_CHANNELS, None])
        register_request = rows.register(number, error_message="сбой")
        register_request["generation_status_code"] = rng.choice(
            [None, "ERROR", "SKIPPED", ""]
        )
        render_request = rows.render(
            number, rng.mostly("docx", "PDF", None, chance=0.2)
        )
        render_request["request_kind"] = rng.mostly("RENDER", "PRINT")
        request = rng.choice(
            [create_request] * 5
            + [status_request] * 3
            + [register_request, render_request]
        )
        requests.append(
            request
            | {"username": rng.mostly("anna", None, "ANNA", "manager", chance=0.08)}
        )
        if request["request_kind"] == "CREATE" and doc_type != "CONTRACT":
            candidates.append((_generate_child_number(rng, number, doc_type), pair))
    requests += [
        rows.register(OVERLONG_NUMBER),
        rows.register(OVERLONG_NUMBER, username="nobody"),
    ]
    requests = rows.sequence_requests(*requests, start=LARGE_ID)
    requests += rng.sample(requests, 30)
    rng.shuffle(requests)
    return requests
