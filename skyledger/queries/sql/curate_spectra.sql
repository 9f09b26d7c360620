-- uses: ranked_by_release
SELECT objid, ra, dec, file, root, valid, grade, zgrade, effexptm, catalogue_version,
    n_rows_per_objid, has_multiple_rows, row_rank_within_objid
FROM ranked_by_release
WHERE age = 0 AND row_rank_within_objid = 1
