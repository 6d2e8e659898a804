SELECT counterparty_id, list_position, account.*
FROM (
    SELECT *, unnest(bank_accounts) AS account, generate_subscripts(bank_accounts, 1) AS list_position
    FROM counterparties
)
