-- uses: ranked_by_release
SELECT run_no, release_label, list(DISTINCT objid) AS objids
FROM ranked_by_release
WHERE objid IS NOT NULL
GROUP BY run_no, release_label
