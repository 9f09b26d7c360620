-- uses: available_releases, feed_watermarks
-- From every version that a feed can be at, the version that one run takes it to.
WITH starts AS (
    SELECT *, split_part(version[2:], '.', 1)::INT AS major,
        split_part(version, '.', 2)::INT AS minor
    FROM (
        SELECT source_name, version FROM feed_watermarks
        UNION
        SELECT source_name, version FROM available_releases
    )
),
ahead AS (
    SELECT s.source_name, s.version, r.version AS target, r.major, r.minor,
        if(r.major = s.major, r.minor - s.minor, r.minor + 1) AS distance
    FROM starts s JOIN available_releases r USING (source_name)
    WHERE r.major - s.major BETWEEN 0 AND 3 AND distance BETWEEN 1 AND 10
    QUALIFY distance = row_number() OVER (
        PARTITION BY s.source_name, s.version, r.major ORDER BY r.minor
    )
)
SELECT source_name, version,
    coalesce(first(target ORDER BY ahead.major, ahead.minor DESC), version) AS next_version
FROM starts LEFT JOIN ahead USING (source_name, version)
GROUP BY source_name, version
