-- uses: typed_observations
WITH places AS MATERIALIZED (
    SELECT id_new, ra_parent AS ra, dec_parent AS dec
    FROM prior_sources
    WHERE isfinite(ra_parent) AND abs(dec_parent) <= 90
),
strays AS (
    SELECT id_new, srcid,
        (
            SELECT if(count(*) = 1, min(p.id_new), NULL) FROM prior_sources p
            WHERE upper(trim(p.id_new, ' ')) = upper(trim(o.id_new, ' '))
        ) AS by_spelling,
        (
            SELECT p.id_new FROM places p
            WHERE ra_parent IS NOT NULL AND abs(dec_parent) <= 90
                AND great_circle(ra_parent, dec_parent, ra, dec) < 0.1
            ORDER BY great_circle(ra_parent, dec_parent, ra, dec), p.id_new
            LIMIT 1
        ) AS by_position
    FROM typed_observations o ANTI JOIN prior_sources USING (id_new)
)
SELECT id_new, srcid,
    if(by_spelling != by_position, NULL, coalesce(by_spelling, by_position)) AS proposed_id,
    CASE
        WHEN by_spelling IS NULL THEN if(by_position IS NULL, 'none', 'position')
        WHEN by_position IS NULL THEN 'spelling'
        ELSE if(by_spelling = by_position, 'both', 'conflict')
    END AS evidence
FROM strays
