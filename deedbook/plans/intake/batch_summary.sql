-- uses: validate_batches
SELECT load_batch_id, source_file_name, coalesce(fresh.load_status, stored.load_status) AS load_status,
    (SELECT count(*) FROM requisites_raw AS raw WHERE raw.load_batch_id = stored.load_batch_id) AS total_rows,
    fresh.valid_rows, fresh.warning_rows, fresh.invalid_rows, uploaded_at, imported_at
FROM load_batches AS stored LEFT JOIN validate_batches AS fresh USING (load_batch_id)
