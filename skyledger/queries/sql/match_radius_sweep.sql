-- uses: curate_spectra, source_positions
WITH objects AS (
    SELECT ra, dec, dec + if(dec >= 0, -30, 30) / 3600 AS moved_dec
    FROM curate_spectra
    WHERE ra IS NOT NULL AND abs(dec) <= 90
),
nearest AS (
    SELECT
        (SELECT min(great_circle(ra, dec, ra_parent, dec_parent)) FROM source_positions)
            AS in_place,
        (SELECT min(great_circle(ra, moved_dec, ra_parent, dec_parent)) FROM source_positions)
            AS moved
    FROM objects
)
SELECT radius::INT AS radius_mas,
    (SELECT count(*) FROM nearest) AS n_objects,
    (SELECT count(*) FROM nearest WHERE in_place < radius / 1000) AS n_matched,
    (SELECT count(*) FROM nearest WHERE moved < radius / 1000) AS n_chance
FROM generate_series(100, 2000, 100) radii (radius)
