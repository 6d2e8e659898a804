WITH trigrams AS (
    SELECT counterparty_id, counterparty_type, len(parts) AS size, unnest(parts) AS trigram
    FROM (
        SELECT *, regexp_replace(replace(lower(short_name), 'ё', 'е'), '[^а-яa-z0-9]', '', 'g') AS letters,
            list_distinct([letters[i:i + 2] FOR i IN range(1, length(letters) - 1)]) AS parts
        FROM counterparties
    )
)
SELECT a.counterparty_id AS left_id, b.counterparty_id AS right_id,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM trigrams AS a JOIN trigrams AS b USING (counterparty_type, trigram)
WHERE a.counterparty_id < b.counterparty_id
GROUP BY a.counterparty_id, b.counterparty_id, a.size, b.size
HAVING similarity >= 0.8
