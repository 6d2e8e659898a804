-- uses: mart_counterparty_completeness
SELECT search_text, counterparty_id,
    row_number() OVER (PARTITION BY search_text ORDER BY short_name NULLS LAST, full_name, counterparty_id)
        AS sort_position,
    counterparty_type, short_name, full_name, inn
FROM mart_counterparty_completeness, (VALUES
    ('учёт LEGAL', ['учет', 'legal']), ('ИП 96', ['ип', '96']), ('', [''])
) AS searches(search_text, words)
WHERE is_ready_for_contract AND list_bool_and([
    contains(replace(lower(concat_ws(' ', short_name, full_name, inn, counterparty_type)), 'ё', 'е'), word)
    FOR word IN words])
