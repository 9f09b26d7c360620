-- uses: curate_spectra, match_within_radius
WITH listed AS MATERIALIZED (
    SELECT * FROM prior_sources WHERE isfinite(ra_parent) AND abs(dec_parent) <= 90
),
nearest AS (
    SELECT objid, id_new, great_circle(ra, dec, ra_parent, dec_parent) AS separation_arcsec
    FROM curate_spectra, listed
    WHERE ra IS NOT NULL AND abs(dec) <= 90 AND separation_arcsec < 0.5
    QUALIFY row_number() OVER (PARTITION BY objid ORDER BY separation_arcsec, id_new) = 1
)
SELECT m.objid, n.id_new, n.separation_arcsec, m.id_new AS observed_id_new,
    n.id_new IS DISTINCT FROM m.id_new AS is_changed
FROM match_within_radius m LEFT JOIN nearest n ON m.objid IS NOT DISTINCT FROM n.objid
