SELECT DISTINCT raw_id, 'inn' AS field_name, inn AS value
FROM (FROM requisites_raw WHERE inn SIMILAR TO '[0-9]+')
JOIN (VALUES (10, 9), (12, 10), (12, 11)) AS checks(size, k) ON size = length(inn)
WHERE list_sum([(ascii(inn[i]) - 48) * [3, 7, 2, 4, 10, 3, 5, 9, 4, 6, 8][11 - k + i] FOR i IN range(1, k + 1)])
    % 11 % 10 <> ascii(inn[k + 1]) - 48
UNION ALL
SELECT raw_id, field_name, value
FROM requisites_raw, LATERAL (VALUES ('ogrn', ogrn, 13, 11), ('ogrnip', ogrnip, 15, 13))
    AS numbers(field_name, value, size, modulus)
WHERE value SIMILAR TO '[0-9]+' AND length(value) = size
    AND TRY_CAST(value AS BIGINT) // 10 % modulus % 10 <> TRY_CAST(value AS BIGINT) % 10
UNION ALL
SELECT raw_id, field_name, value
FROM requisites_raw, LATERAL (VALUES
    ('account_number_1', account_number_1, bik_1),
    ('account_number_2', account_number_2, bik_2),
    ('account_number_3', account_number_3, bik_3)
) AS accounts(field_name, value, bik)
WHERE value SIMILAR TO '[0-9]{20}' AND bik SIMILAR TO '[0-9]{9}'
    AND list_sum([(ascii((bik[7:9] || value)[i + 1]) - 48) * [7, 1, 3][i % 3 + 1] FOR i IN range(23)]) % 10 <> 0
