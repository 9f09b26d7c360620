-- uses: ranked_by_release, source_positions
SELECT run_no, age, objid, id_new, great_circle(ra, dec, ra_parent, dec_parent) AS separation_arcsec
FROM ranked_by_release, source_positions
WHERE row_rank_within_objid = 1 AND ra IS NOT NULL AND abs(dec) <= 90
