SELECT * EXCLUDE (needs_details),
    inn_matches AND signatory_count > 0 AND bank_account_count > 0 AND (has_details OR NOT needs_details) AS is_complete
FROM (
    SELECT raw_id, load_batch_id, source_file_name, imported_at, processed_counterparty_id AS counterparty_id,
        firm.counterparty_id IS NOT NULL AS counterparty_found,
        (firm.inn = trim(raw.inn, ' ')) IS TRUE AS inn_matches,
        (SELECT count(*) FROM counterparty_signatories AS s WHERE s.counterparty_id = firm.counterparty_id)
            AS signatory_count,
        coalesce(len(bank_accounts), 0) AS bank_account_count,
        firm.passport_data IS NOT NULL AS has_details,
        (raw.counterparty_type = 'INDIVIDUAL_ENTREPRENEUR') IS TRUE AS needs_details
    FROM requisites_raw AS raw
    LEFT JOIN load_batches USING (load_batch_id)
    LEFT JOIN counterparties AS firm ON firm.counterparty_id = processed_counterparty_id
    WHERE processing_status = 'IMPORTED'
)
