-- uses: available_releases
WITH parsed AS (
    SELECT *, if(regexp_full_match(version, 'v?(0|[1-9]\d{0,8})\.(0|[1-9]\d{0,8})'),
        try_cast(string_split(ltrim(version, 'v'), '.') AS INT[]), NULL) AS number
    FROM (FROM ingestion_watermark UNION ALL BY NAME SELECT source_name FROM available_releases)
)
SELECT source_name,
    'v' || array_to_string(coalesce(max(number), [4, 4]), '.') AS version,
    max(last_checked_at) AS last_checked_at,
    max(last_ingested_at) AS last_ingested_at
FROM parsed
WHERE source_name IS NOT NULL
GROUP BY source_name
