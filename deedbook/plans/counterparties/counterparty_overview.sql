-- uses: mart_counterparty_completeness, mart_contract_status, mart_generation_queue
SELECT counterparty_id, inn, is_ready_for_contract,
    (SELECT count(*) FROM contract_links WHERE counterparty_id = firm.counterparty_id AND is_active)
        AS active_link_count,
    document_count, signed_count, action_count,
    (SELECT count(*) FROM mart_generation_queue WHERE counterparty_id = firm.counterparty_id) AS queued_count,
    last_status_date
FROM mart_counterparty_completeness AS firm, LATERAL (
    SELECT count(*) AS document_count, count(*) FILTER (current_status_code = 'SIGNED') AS signed_count,
        count(*) FILTER (requires_action) AS action_count, max(last_status_date) AS last_status_date
    FROM mart_contract_status
    WHERE counterparty_id = firm.counterparty_id
)
