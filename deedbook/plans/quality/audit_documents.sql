-- uses: mart_contract_status, mart_counterparty_completeness
SELECT doc.document_id, issue, doc.document_number
FROM (
    SELECT *, NOT is_archived AND coalesce(current_status_code, '') NOT IN ('SIGNED', 'ARCHIVED') AS is_open
    FROM mart_contract_status
) AS doc
JOIN contract_documents AS stored USING (document_id)
JOIN mart_counterparty_completeness AS firm USING (counterparty_id)
LEFT JOIN contract_documents AS parent ON parent.document_id = stored.parent_document_id
LEFT JOIN counterparty_signatories AS signatory
    ON signatory.signatory_id = stored.counterparty_signatory_id AND signatory.counterparty_id = doc.counterparty_id,
LATERAL (VALUES
    ('NO_STATUS', current_status_code IS NULL),
    ('ARCHIVE_FLAG_MISMATCH', doc.is_archived <> (current_status_code = 'ARCHIVED')),
    ('DATED_BEFORE_PARENT', doc.document_date < parent.document_date),
    ('PARENT_ARCHIVED', NOT doc.is_archived AND parent.is_archived),
    ('COUNTERPARTY_NOT_READY', is_open AND NOT is_ready_for_contract),
    ('SIGNATORY_NOT_ACTIVE', is_open AND signatory.is_active IS NOT TRUE)
) AS checks(issue, applies)
WHERE applies
