-- uses: typed_observations, crossmatch_spectra
WITH closest AS (
    SELECT * FROM crossmatch_spectra
    WHERE is_matched
    QUALIFY row_number() OVER (PARTITION BY id_new ORDER BY separation_arcsec, objid NULLS LAST) = 1
)
SELECT id_new, srcid, zsp_best_avail, objid,
    zgrade AS zsp_new,
    coalesce(zgrade, zsp_best_avail) AS zsp_best_avail_updated,
    zgrade IS NOT NULL AND zgrade > 0 AND zsp_best_avail < 0 AS has_filled_gap,
    catalogue_version AS updated_version,
    coalesce(m.file, o.file) AS file,
    root
FROM typed_observations o LEFT JOIN closest m USING (id_new)
