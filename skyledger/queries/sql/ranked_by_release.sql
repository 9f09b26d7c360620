-- uses: spectra_by_release
SELECT *,
    count(*) OVER (PARTITION BY run_no, objid) AS n_rows_per_objid,
    n_rows_per_objid > 1 AS has_multiple_rows,
    row_number() OVER (
        PARTITION BY run_no, objid
        ORDER BY effexptm DESC NULLS LAST, file, root, ra, dec, zgrade, catalogue_version, valid
    )::INT AS row_rank_within_objid
FROM spectra_by_release
WHERE grade = 3
