-- uses: source_positions
WITH observed AS (
    SELECT id_new, count(*) AS n FROM observations WHERE id_new IS NOT NULL GROUP BY id_new
)
SELECT coalesce(o.id_new, p.id_new) AS id_new,
    coalesce(n, 0) AS n_observations,
    CASE
        WHEN o.id_new IS NULL THEN 'unobserved'
        WHEN p.id_new IS NULL THEN 'unknown'
        WHEN s.id_new IS NULL OR (isfinite(p.ra_parent) AND abs(p.dec_parent) <= 90) IS NOT TRUE
            THEN 'unplaced'
        WHEN great_circle(p.ra_parent, p.dec_parent, s.ra_parent, s.dec_parent) >= 0.1
            THEN 'displaced'
        ELSE 'consistent'
    END AS status
FROM observed o
    FULL JOIN prior_sources p ON o.id_new = p.id_new
    LEFT JOIN source_positions s ON o.id_new = s.id_new
