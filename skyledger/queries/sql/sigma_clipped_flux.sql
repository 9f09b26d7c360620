-- uses: measured_fluxes
WITH RECURSIVE passes AS (
    SELECT id_new, band, count(*) AS n_input, list(flux_peak) AS kept
    FROM measured_fluxes
    GROUP BY id_new, band
    UNION ALL
    SELECT id_new, band, n_input,
        list_filter(kept, lambda flux: abs(flux - mean) <= 3 * spread) AS fewer
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS spread FROM passes)
    WHERE list_min(kept) < list_max(kept) AND len(fewer) < len(kept)
)
SELECT id_new, band, n_input,
    len(kept) AS n_kept,
    if(abs(list_avg(kept)) <= 1e-12, 0, list_avg(kept)) AS flux_mean,
    if(list_stddev_samp(kept) <= 1e-12, 0, list_stddev_samp(kept)) AS flux_stddev
FROM passes
QUALIFY row_number() OVER (PARTITION BY id_new, band ORDER BY len(kept)) = 1
