-- uses: gold_by_release, typed_observations
SELECT id_new, srcid, zsp_best_avail_updated, has_filled_gap, file,
    count(*) FILTER (age = 1) AS n_before,
    count(*) FILTER (age = 0) AS n_after
FROM (
    SELECT age, id_new, srcid, zsp_best_avail_updated, has_filled_gap, file FROM gold_by_release
    UNION ALL
    -- With no archived release, the earlier run matched nothing.
    SELECT 1, id_new, srcid, zsp_best_avail, false, file FROM typed_observations
    WHERE NOT EXISTS (SELECT 1 FROM gold_by_release WHERE age = 1)
)
GROUP BY ALL
HAVING n_before != n_after
