-- uses: validate_observations
SELECT id_new, band, projectid, flux_peak, noise
FROM validate_observations
WHERE qc_all_pass AND id_new IS NOT NULL AND band IS NOT NULL AND flux_peak IS NOT NULL
