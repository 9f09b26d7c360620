-- uses: validate_observations
SELECT CASE grouping(projectid, band) WHEN 0 THEN 'programme_band' WHEN 1 THEN 'programme'
        ELSE 'total' END AS level,
    projectid, band,
    count(*) AS n_rows,
    count(DISTINCT id_new) AS n_sources,
    count(*) FILTER (qc_all_pass) AS n_pass,
    n_pass / n_rows AS pass_rate,
    10 * n_pass < 9 * n_rows AS below_gate
FROM validate_observations
GROUP BY ROLLUP (projectid, band)
HAVING count(*) > 0
