-- uses: all_accounts
WITH RECURSIVE contacts(counterparty_id, contact) AS (
    SELECT counterparty_id, ['account', account_number, bik] FROM all_accounts
    WHERE account_number NOT SIMILAR TO ' *' AND bik NOT SIMILAR TO ' *'
    UNION SELECT counterparty_id, ['email', lower(trim(email_address, ' '))] FROM counterparties
    WHERE contains(email_address, '@')
    UNION SELECT counterparty_id, ['phone', phone]
    FROM (SELECT *, right(regexp_replace(phone_number, '[^0-9]', '', 'g'), 10) AS phone FROM counterparties)
    WHERE length(phone) = 10 AND phone <> '0000000000'
), reachable(counterparty_id, other_id) AS (
    SELECT counterparty_id, counterparty_id FROM counterparties
    UNION
    SELECT reachable.counterparty_id, theirs.counterparty_id
    FROM reachable
    JOIN contacts AS ours ON ours.counterparty_id = other_id
    JOIN contacts AS theirs ON theirs.contact = ours.contact
)
SELECT counterparty_id, min(other_id) AS group_id, count(*) AS group_size FROM reachable GROUP BY counterparty_id
