-- uses: typed_observations
SELECT id_new, srcid, separation_prior,
    great_circle(ra_parent, dec_parent, ra_peak, dec_peak) AS measured_arcsec
FROM typed_observations
WHERE ra_parent IS NOT NULL AND abs(dec_parent) <= 90
    AND ra_peak IS NOT NULL AND abs(dec_peak) <= 90
    AND abs(measured_arcsec - separation_prior) > 0.05
