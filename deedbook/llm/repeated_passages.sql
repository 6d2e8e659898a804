WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT row_id, doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place, len(words) AS n_words
    FROM texts
), windows AS (
    SELECT *, IF(place + 12 <= n_words, string_agg(word, ' ') OVER ahead, NULL) AS phrase
    FROM places
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, coalesce(phrase IS NOT NULL AND min(doc_id) OVER (PARTITION BY phrase) < doc_id, false) AS is_repeat
    FROM windows
), marked AS (
    SELECT row_id, place, word,
        bool_or(is_repeat) OVER (PARTITION BY row_id ORDER BY place ROWS 12 PRECEDING) AS is_removed
    FROM judged
)
SELECT any_value(doc_id) AS doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (row_id)
GROUP BY row_id
