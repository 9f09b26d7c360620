-- uses: crossmatch_spectra, typed_observations
SELECT id_new, objid, zgrade AS zsp_new, catalogue_version AS updated_version, m.file, root,
    count(*) AS n_rows_filled
FROM crossmatch_spectra m JOIN typed_observations USING (id_new)
WHERE is_matched AND zgrade > 0 AND zsp_best_avail < 0
GROUP BY ALL
