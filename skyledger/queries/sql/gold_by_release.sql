-- uses: validate_observations, release_runs, matches_by_release
SELECT r.*, o.* EXCLUDE (file),
    zgrade AS zsp_new,
    coalesce(zgrade, zsp_best_avail) AS zsp_best_avail_updated,
    zgrade IS NOT NULL AND zgrade > 0 AND zsp_best_avail < 0 AS has_filled_gap,
    catalogue_version AS updated_version,
    coalesce(m.file, o.file) AS file,
    root
FROM validate_observations o
    JOIN release_runs r ON true
    LEFT JOIN matches_by_release m ON m.is_matched AND m.run_no = r.run_no AND m.id_new = o.id_new
