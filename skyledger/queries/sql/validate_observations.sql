-- uses: typed_observations
SELECT id_new, srcid, ra_parent, dec_parent, ra_peak, dec_peak, band, frequency, projectid,
    beam_maj, separation_prior, flux_peak, noise, sn, flux_aper, eflux_aper, z_phot,
    zsp_best_avail, file, observed_at, delivered_at, remarks,
    ra_peak BETWEEN 0 AND 360 AND dec_peak BETWEEN -90 AND 90 AS qc_valid_coords,
    noise > 0 AS qc_positive_noise,
    CASE WHEN flux_peak > 0 THEN abs(flux_peak / nullif(noise, 0) - sn) < 0.5
        ELSE noise > 0 END AS qc_sn_consistent,
    CASE WHEN beam_maj > 0.25 THEN separation_prior < 0.6 * beam_maj
        ELSE separation_prior < 0.2 END AS qc_separation,
    qc_valid_coords AND qc_positive_noise AND qc_sn_consistent AND qc_separation AS qc_all_pass,
    z_phot > 0 AS qc_zphot,
    zsp_best_avail > 0 AS qc_zspec,
    count(*) OVER source AS n_observations,
    count(*) OVER source > 1 AS has_multiple_observations,
    (
        SELECT coalesce(list(DISTINCT band ORDER BY band), [])
        FROM observations other
        WHERE other.id_new IS NOT DISTINCT FROM typed_observations.id_new AND band IS NOT NULL
    ) AS bands_observed
FROM typed_observations
WINDOW source AS (PARTITION BY id_new)
