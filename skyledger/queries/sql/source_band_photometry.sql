-- uses: measured_fluxes
SELECT * REPLACE (if(abs(flux_combined) <= 1e-12, 0, flux_combined) AS flux_combined)
FROM (
    SELECT id_new, band,
        count(*) AS n_used,
        count(DISTINCT projectid) AS n_programmes,
        min(noise) AS best_noise,
        sum(flux_peak / (noise * noise)) / sum(1 / (noise * noise)) AS flux_combined,
        1 / sqrt(sum(1 / (noise * noise))) AS noise_combined
    FROM measured_fluxes
    GROUP BY id_new, band
)
