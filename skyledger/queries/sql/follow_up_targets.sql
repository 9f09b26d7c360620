-- uses: source_positions, gold_first_run, spectra_by_release
WITH targets AS (
    SELECT id_new, max(sn) FILTER (qc_all_pass) AS best_sn
    FROM gold_first_run
    GROUP BY id_new
    HAVING best_sn >= 5 AND count(*) FILTER (zsp_best_avail_updated > 0) = 0
)
SELECT id_new, ra_parent, dec_parent, best_sn,
    (
        SELECT count(*) FROM spectra_by_release
        WHERE age = 0 AND grade IS DISTINCT FROM 3 AND ra IS NOT NULL AND abs(dec) <= 90
            AND great_circle(ra, dec, ra_parent, dec_parent) < 0.5
    ) AS n_insecure_spectra
FROM source_positions JOIN targets USING (id_new)
