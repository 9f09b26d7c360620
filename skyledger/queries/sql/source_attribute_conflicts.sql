-- uses: typed_observations, source_positions
WITH placed AS (
    SELECT *, ra_parent IS NOT NULL AND abs(dec_parent) <= 90 AS usable FROM typed_observations
)
SELECT id_new,
    count(*) AS n_observations,
    count(DISTINCT (o.ra_parent, o.dec_parent)) FILTER (usable) AS n_positions,
    count(DISTINCT zsp_best_avail) AS n_redshifts,
    if(n_positions > 1,
        max(great_circle(o.ra_parent, o.dec_parent, s.ra_parent, s.dec_parent)) FILTER (usable),
        NULL) AS max_offset_arcsec
FROM placed o LEFT JOIN source_positions s USING (id_new)
WHERE id_new IS NOT NULL
GROUP BY id_new
HAVING n_positions > 1 OR n_redshifts > 1
