-- uses: typed_observations
SELECT srcid, id_new, band, flux_peak, noise, delivered_at
FROM typed_observations
WHERE srcid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY srcid ORDER BY delivered_at DESC NULLS LAST, noise, flux_peak, id_new, band
) = 1
