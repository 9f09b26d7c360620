-- uses: curate_spectra, source_positions
-- Step n holds the shift after n moves, and the matches before the last of them.
WITH RECURSIVE objects AS MATERIALIZED (
    SELECT objid, root, cos(radians(dec)) * cos(radians(ra)) AS x,
        cos(radians(dec)) * sin(radians(ra)) AS y, sin(radians(dec)) AS z
    FROM curate_spectra
    WHERE root IS NOT NULL AND ra IS NOT NULL AND abs(dec) <= 90
),
sources AS MATERIALIZED (
    SELECT id_new, cos(radians(dec_parent)) * cos(radians(ra_parent)) AS x,
        cos(radians(dec_parent)) * sin(radians(ra_parent)) AS y, sin(radians(dec_parent)) AS z
    FROM source_positions
),
steps (root, step, dx, dy, dz, n_matched) AS (
    SELECT DISTINCT root, 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::BIGINT FROM objects
    UNION ALL
    SELECT root, step + 1,
        dx + if(count(arcsec) >= 5, avg(ex), 0),
        dy + if(count(arcsec) >= 5, avg(ey), 0),
        dz + if(count(arcsec) >= 5, avg(ez), 0),
        count(*) FILTER (arcsec < 0.5)
    FROM (
        SELECT root, step, dx, dy, dz, s.x - cx AS ex, s.y - cy AS ey, s.z - cz AS ez,
            3600 * degrees(2 * asin(sqrt(ex * ex + ey * ey + ez * ez) / 2)) AS arcsec
        FROM (
            SELECT *, sqrt(pow(x + dx, 2) + pow(y + dy, 2) + pow(z + dz, 2)) AS norm,
                (x + dx) / norm AS cx, (y + dy) / norm AS cy, (z + dz) / norm AS cz
            FROM objects JOIN steps USING (root)
            WHERE step < 6
        ) LEFT JOIN sources s
            ON sqrt(pow(s.x - cx, 2) + pow(s.y - cy, 2) + pow(s.z - cz, 2))
                < 2 * sin(radians(0.5 / 3600))
        QUALIFY row_number() OVER (PARTITION BY objid ORDER BY arcsec, id_new) = 1
    )
    GROUP BY root, step, dx, dy, dz
)
SELECT root,
    (SELECT count(*) FROM objects WHERE objects.root = steps.root) AS n_objects,
    max(3600 * degrees(sqrt(dx * dx + dy * dy + dz * dz))) FILTER (step = 5) AS shift_arcsec,
    max(n_matched) FILTER (step = 1) AS n_matched_before,
    max(n_matched) FILTER (step = 6) AS n_matched_after
FROM steps
GROUP BY root
