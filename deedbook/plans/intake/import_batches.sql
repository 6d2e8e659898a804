-- uses: validate_batches
WITH RECURSIVE gated AS (
    SELECT load_batch_id, list(inn) AS numbers, count(raw_id) AS forms,
        count(*) FILTER (counterparty_type = 'INDIVIDUAL_ENTREPRENEUR') AS entrepreneurs,
        sum(len([slot FOR slot IN [account_number_1, account_number_2, account_number_3] IF trim(slot, ' ') <> '']))
            AS accounts,
        CASE
            WHEN batch.load_status = 'IMPORTED' THEN 'IMP-ALREADY-IMPORTED'
            WHEN checked.load_status = 'INVALID' THEN 'IMP-NOT-VALIDATED'
            WHEN bool_or(inn IN (SELECT inn FROM counterparties)) THEN 'IMP-EXISTS-IN-CORE'
            WHEN count(raw_id) = 0 THEN 'IMP-NO-VALID-ROWS'
            WHEN bool_or(legal_form IS NULL) THEN 'IMP-CONSTRAINT'
            ELSE 'IMPORTED'
        END AS on_its_own
    FROM load_batches AS batch
    LEFT JOIN validate_batches AS checked USING (load_batch_id)
    LEFT JOIN requisites_raw USING (load_batch_id)
    GROUP BY load_batch_id, batch.load_status, checked.load_status
), rivals AS MATERIALIZED (
    SELECT load_batch_id, on_its_own, list(inn) AS numbers, row_number() OVER (ORDER BY load_batch_id) AS turn
    FROM (
        FROM (SELECT *, unnest(numbers) AS inn FROM gated WHERE on_its_own IN ('IMPORTED', 'IMP-CONSTRAINT'))
        QUALIFY count(*) OVER (PARTITION BY inn) > 1)
    GROUP BY load_batch_id, on_its_own
), turns(turn, load_batch_id, is_beaten, taken) AS (
    SELECT 0::BIGINT, NULL::BIGINT, false, []::VARCHAR[]
    UNION ALL
    SELECT rivals.turn, rivals.load_batch_id, list_has_any(taken, numbers),
        IF(on_its_own = 'IMPORTED' AND NOT list_has_any(taken, numbers), taken || numbers, taken)
    FROM turns JOIN rivals ON rivals.turn = turns.turn + 1
)
SELECT load_batch_id, IF(is_beaten, 'IMP-EXISTS-IN-CORE', on_its_own) AS outcome,
    IF(outcome = 'IMPORTED', forms, 0) AS imported_rows,
    IF(outcome = 'IMPORTED', entrepreneurs, 0) AS entrepreneur_details,
    IF(outcome = 'IMPORTED', accounts, 0)::BIGINT AS bank_accounts
FROM gated LEFT JOIN turns USING (load_batch_id)
