-- uses: mart_counterparty_completeness
SELECT row_number() OVER (ORDER BY counterparty_id DESC) AS sort_position, counterparty_id,
    CASE counterparty_type WHEN 'LEGAL_ENTITY' THEN 'Юрлицо' WHEN 'INDIVIDUAL_ENTREPRENEUR' THEN 'ИП'
        ELSE counterparty_type END AS counterparty_type,
    legal_form, short_name, full_name, inn, active_signatory_count, bank_account_count, missing_required_fields,
    is_ready_for_contract
FROM mart_counterparty_completeness
