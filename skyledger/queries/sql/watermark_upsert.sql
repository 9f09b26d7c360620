-- uses: release_load_plan, feed_watermarks
SELECT source_name,
    if(is_pending AND file_name IS NOT NULL, latest_version, stored_version) AS version,
    TIMESTAMPTZ '2025-07-01 00:00:00+00' AS last_checked_at,
    if(is_pending AND file_name IS NOT NULL, TIMESTAMPTZ '2025-07-01 00:00:00+00', last_ingested_at)
        AS last_ingested_at
FROM release_load_plan JOIN feed_watermarks USING (source_name)
