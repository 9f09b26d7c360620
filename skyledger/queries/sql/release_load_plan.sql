-- uses: feed_watermarks, release_steps, available_releases
SELECT w.source_name, w.version AS stored_version, next_version AS latest_version,
    w.version != next_version OR last_ingested_at IS NULL AS is_pending,
    file_name
FROM feed_watermarks w
    JOIN release_steps USING (source_name, version)
    LEFT JOIN available_releases r ON r.source_name = w.source_name AND r.version = next_version
