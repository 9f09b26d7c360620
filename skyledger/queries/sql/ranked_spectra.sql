-- uses: ranked_by_release
SELECT objid, row_rank_within_objid, file, root, ra, dec, zgrade, effexptm, n_rows_per_objid,
    has_multiple_rows
FROM ranked_by_release
WHERE age = 0
