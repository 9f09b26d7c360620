SELECT if(grouping(projectid) = 0, 'programme', 'total') AS level, projectid,
    count(*) AS n_rows,
    count(DISTINCT id_new) AS n_sources,
    count(DISTINCT id_new) FILTER (isfinite(zsp_best_avail) AND zsp_best_avail > 0) AS n_known
FROM observations
GROUP BY ROLLUP (projectid)
