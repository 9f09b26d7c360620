-- uses: ranked_by_release, distances_by_release
WITH nearest AS (
    SELECT run_no, objid, min({separation: separation_arcsec, id: id_new}) AS source
    FROM distances_by_release
    GROUP BY run_no, objid
)
SELECT release_label, p.run_no, age, p.objid, ra, dec, catalogue_version, root, file, zgrade,
    source.id AS id_new,
    source.separation AS separation_arcsec,
    coalesce(separation_arcsec < 0.5, false) AS is_matched
FROM ranked_by_release p
    LEFT JOIN nearest n ON p.run_no = n.run_no AND p.objid IS NOT DISTINCT FROM n.objid
WHERE row_rank_within_objid = 1
