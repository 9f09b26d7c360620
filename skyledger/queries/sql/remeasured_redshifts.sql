-- uses: crossmatch_spectra, typed_observations
SELECT id_new, objid, max(zsp_best_avail) AS z_old, zgrade AS z_new,
    CASE
        WHEN z_new <= 0 THEN 'spoiled'
        WHEN abs(z_new - z_old) / (1 + z_old) <= 0.01 THEN 'confirmed'
        ELSE 'conflicting'
    END AS verdict
FROM crossmatch_spectra JOIN typed_observations USING (id_new)
WHERE is_matched AND zgrade IS NOT NULL AND zsp_best_avail > 0
GROUP BY id_new, objid, zgrade
