SELECT upload_id, sha256(content) AS checksum, octet_length(content) AS byte_count,
    first_value(upload_id) OVER (PARTITION BY content ORDER BY uploaded_at, upload_id) AS first_upload_id,
    count(*) OVER (PARTITION BY content) AS copy_count,
    row_number() OVER (PARTITION BY content ORDER BY uploaded_at, upload_id) > 1 AS is_repeat
FROM (SELECT DISTINCT * FROM form_uploads)
