"""Factories for valid rows of each table, with keyword overrides. People, companies, passports and accounts are fictitious."""

from datetime import date, datetime

from deedbook.model.form import FORM_FIELDS
from tests.support.office import docx, xlsx

NOON = datetime(2025, 6, 2, 12)


def company_form(number=1, **changes):
    return {
        "counterparty_type": "LEGAL_ENTITY",
        "legal_form": "ООО",
        "full_name": f"Общество «Ёлка {number}»",
        "short_name": f"Ёлка {number}",
        "inn": f"{number:010d}",
        "kpp": "000101001",
        "ogrn": f"{number:013d}",
        "position_nom": "Директор",
        "position_gen": "Директора",
        "full_name_nom": "Примеров Пётр",
        "full_name_gen": "Примерова Петра",
        "initials_lastname": "П. Примеров",
        "legal_basis_gen": "Устава",
        "legal_address": "г. Нигдеевск, д. 1",
        "mailing_address": "г. Нигдеевск, а/я 1",
        "phone_number": f"+7 (000) {number:07d}",
        "email_address": f"firm{number}@mail.example",
        **bank_slot(1, number),
    } | changes


def entrepreneur_form(number=1, **changes):
    entrepreneur_fields = {
        "counterparty_type": "INDIVIDUAL_ENTREPRENEUR",
        "legal_form": "ИП",
        "inn": f"{number:012d}",
        "kpp": None,
        "ogrn": None,
        "ogrnip": f"{number:015d}",
        "passport_data": "0000 000000",
    }
    return company_form(number) | entrepreneur_fields | changes


def bank_slot(slot, number=1):
    return {
        f"{name}_{slot}": value
        for name, value in _bank_details(number * 10 + slot).items()
    }


def _bank_details(number):
    return {
        "account_number": f"{number:020d}",
        "corr_account": "0" * 20,
        "bik": "000000001",
        "bank_name": "Банк",
    }


def form_sheet(form):
    return [
        (spec.labels[0].capitalize() + ":", form[name])
        for name, spec in FORM_FIELDS.items()
        if name in form
    ]


def upload(upload_id, content, **changes):
    """Build an upload row from file bytes, or from a form dict serialized as a workbook."""
    content = (
        content if isinstance(content, bytes) else xlsx({"Лист1": form_sheet(content)})
    )
    row = {
        "upload_id": upload_id,
        "source_file_name": "form.xlsx",
        "username": "anna",
        "uploaded_at": NOON,
    }
    return row | {"content": content, "sheet_name": None} | changes


def user(user_id=1, username="anna", **changes):
    row = {
        "user_id": user_id,
        "username": username,
        "full_name": "Анна Тестова",
        "role_code": "MANAGER",
    }
    return row | {"is_active": True, "created_at": NOON} | changes


def batch(load_batch_id, **changes):
    row = {
        "load_batch_id": load_batch_id,
        "source_file_name": "form.xlsx",
        "uploaded_by": 1,
        "uploaded_at": NOON,
    }
    return row | {"load_status": "UPLOADED"} | changes


def raw_requisites(raw_id, load_batch_id, form, **changes):
    row = {
        "raw_id": raw_id,
        "load_batch_id": load_batch_id,
        "row_number": 1,
        "processing_status": "RAW",
    }
    return row | {"created_at": NOON} | form | changes


def account(bank_account_id, account_order=1, **changes):
    row = {"bank_account_id": bank_account_id, "account_order": account_order}
    return row | _bank_details(bank_account_id) | changes


def counterparty(counterparty_id=1, **changes):
    row = {
        "counterparty_id": counterparty_id,
        "bank_accounts": [account(counterparty_id)],
    }
    return company_form(counterparty_id) | row | changes


def signatory(signatory_id=1, counterparty_id=1, **changes):
    row = {
        "signatory_id": signatory_id,
        "counterparty_id": counterparty_id,
        "is_active": True,
    }
    return company_form(full_name_nom=f"Подписант {signatory_id}") | row | changes


def template(template_id=1, document_type_code="CONTRACT", **changes):
    content = docx(
        ["№ {{ document_", "number }} с {{counterparty_full_name}}"],
        header="{{ legal_entity_short_name }}",
    )
    row = {
        "template_id": template_id,
        "document_type_code": document_type_code,
        "template_name": "Бланк",
    }
    return (
        row
        | {
            "template_path": f"forms/{template_id}.docx",
            "is_active": True,
            "content": content,
        }
        | changes
    )


def entity(legal_entity_id=1, short_name="АБВ", **changes):
    row = {
        "legal_entity_id": legal_entity_id,
        "short_name": short_name,
        "full_name": f"АО {short_name}",
    }
    return (
        row
        | {
            "signatories": [signatory(legal_entity_id)],
            "templates": [template(legal_entity_id)],
        }
        | changes
    )


def link(contract_id=1, legal_entity_id=1, counterparty_id=1, **changes):
    row = {
        "contract_id": contract_id,
        "legal_entity_id": legal_entity_id,
        "counterparty_id": counterparty_id,
    }
    return row | {"created_at": NOON, "is_active": True} | changes


def document(document_id, document_number=None, **changes):
    row = {
        "document_id": document_id,
        "document_number": document_number or f"АБВ-250602-{document_id}",
    }
    row |= {
        "contract_id": 1,
        "document_type_code": "CONTRACT",
        "document_date": date(2025, 6, 2),
    }
    return (
        row
        | {"counterparty_signatory_id": 1, "is_actual": True, "is_archived": False}
        | changes
    )


def status_event(
    status_history_id, document_id, status_code, status_date=NOON, **changes
):
    row = {
        "status_history_id": status_history_id,
        "document_id": document_id,
        "status_code": status_code,
    }
    return (
        row
        | {"status_date": status_date, "delivery_channel_code": "EDO", "changed_by": 1}
        | changes
    )


def generation_attempt(
    generation_id, document_id, generation_status_code, generated_at=NOON, **changes
):
    row = {
        "generation_id": generation_id,
        "document_id": document_id,
        "template_id": 1,
        "generated_at": generated_at,
    }
    return row | {"generation_status_code": generation_status_code} | changes


def create(document_type_code="CONTRACT", parent_document_number=None, **changes):
    row = {
        "request_kind": "CREATE",
        "legal_entity_short_name": "АБВ",
        "counterparty_inn": "0000000001",
    }
    row |= {
        "document_type_code": document_type_code,
        "parent_document_number": parent_document_number,
    }
    return row | {"document_date": date(2025, 6, 2)} | changes


def change(document_number, new_status_code, **changes):
    row = {
        "request_kind": "STATUS",
        "document_number": document_number,
        "new_status_code": new_status_code,
    }
    return row | {"delivery_channel_code": "EDO"} | changes


def register(document_number, **changes):
    return {"request_kind": "REGISTER", "document_number": document_number} | changes


def render(document_number, output_format="DOCX", **changes):
    return {
        "request_kind": "RENDER",
        "document_number": document_number,
        "output_format": output_format,
    } | changes


def sequence_requests(*requests, start=1):
    return [
        {"request_seq": seq, "requested_at": NOON, "username": "anna"} | request
        for seq, request in enumerate(requests, start)
    ]


def minimal_tables(**tables):
    """Return one user, legal entity, counterparty, signatory and contract link; keywords add or override tables."""
    return {
        "app_users": [user()],
        "legal_entities": [entity()],
        "counterparties": [counterparty()],
        "counterparty_signatories": [signatory()],
        "contract_links": [link()],
    } | tables
