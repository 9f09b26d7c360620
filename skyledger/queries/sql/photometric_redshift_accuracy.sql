-- uses: gold_first_run
WITH sources AS (
    SELECT max(zsp_best_avail_updated) AS z, max(z_phot) AS p, (p - z) / (1 + z) AS d
    FROM gold_first_run
    WHERE id_new IS NOT NULL
    GROUP BY id_new
    HAVING z > 0 AND p > 0
)
SELECT least(floor(z), 6)::INT AS z_bin,
    count(*) AS n_sources,
    median(d) AS bias,
    1.4826 * mad(d) AS scatter,
    count(*) FILTER (abs(d) > 0.15) AS n_outliers
FROM sources
GROUP BY z_bin
