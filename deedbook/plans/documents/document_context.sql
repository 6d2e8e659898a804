-- uses: document_parties, own_signatories, all_accounts, templates_in_use
SELECT document_id, doc.document_number,
    strftime(doc.document_date, '%d.%m.%Y') AS document_date,
    strftime(doc.document_date, '%d.%m.%Y') AS document_date_ru,
    doc.document_type_code, doc.legal_entity_id, legal_entity_short_name, legal_entity_full_name,
    doc.counterparty_id, doc.counterparty_type, counterparty_full_name,
    coalesce(firm.short_name, '') AS counterparty_short_name,
    firm.inn AS counterparty_inn,
    coalesce(firm.kpp, '') AS counterparty_kpp,
    coalesce(firm.ogrn, '') AS counterparty_ogrn,
    coalesce(legal_address, '') AS counterparty_legal_address,
    coalesce(mailing_address, '') AS counterparty_mailing_address,
    coalesce(phone_number, '') AS counterparty_phone_number,
    coalesce(email_address, '') AS counterparty_email_address,
    coalesce(theirs.position_nom, '') AS counterparty_signatory_position_nom,
    coalesce(theirs.position_gen, '') AS counterparty_signatory_position_gen,
    coalesce(theirs.full_name_nom, '') AS counterparty_signatory_full_name_nom,
    coalesce(theirs.full_name_gen, '') AS counterparty_signatory_full_name_gen,
    coalesce(theirs.initials_lastname, '') AS counterparty_signatory_initials_lastname,
    coalesce(theirs.legal_basis_gen, '') AS counterparty_signatory_legal_basis_gen,
    coalesce(ours.position_nom, '') AS legal_entity_signatory_position_nom,
    coalesce(ours.position_gen, '') AS legal_entity_signatory_position_gen,
    coalesce(ours.full_name_nom, '') AS legal_entity_signatory_full_name_nom,
    coalesce(ours.full_name_gen, '') AS legal_entity_signatory_full_name_gen,
    coalesce(ours.initials_lastname, '') AS legal_entity_signatory_initials_lastname,
    coalesce(ours.legal_basis_gen, '') AS legal_entity_signatory_legal_basis_gen,
    coalesce(account_number, '') AS counterparty_account_number_1,
    coalesce(corr_account, '') AS counterparty_corr_account_1,
    coalesce(bik, '') AS counterparty_bik_1,
    coalesce(bank_name, '') AS counterparty_bank_name_1,
    template_id, coalesce(template_name, '') AS template_name, coalesce(template_path, '') AS template_path
FROM document_parties AS doc
JOIN templates_in_use USING (legal_entity_id, document_type_code)
JOIN contract_documents USING (document_id)
JOIN counterparties AS firm USING (counterparty_id)
LEFT JOIN counterparty_signatories AS theirs ON theirs.signatory_id = counterparty_signatory_id
LEFT JOIN own_signatories AS ours
    ON ours.legal_entity_id = doc.legal_entity_id AND ours.signatory_id = legal_entity_signatory_id
LEFT JOIN all_accounts AS account ON account.counterparty_id = doc.counterparty_id AND account_order = 1
QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY ours.list_position, account.list_position) = 1
