-- uses: crossmatch_spectra
SELECT id_new,
    count(*) AS n_objects,
    list(objid ORDER BY objid) FILTER (objid IS NOT NULL) AS objids,
    min(zgrade) AS z_min,
    max(zgrade) AS z_max,
    (SELECT count(*) FROM observations o WHERE o.id_new = m.id_new) * (count(*) - 1) AS n_extra_rows
FROM crossmatch_spectra m
WHERE is_matched
GROUP BY id_new
HAVING count(*) > 1
