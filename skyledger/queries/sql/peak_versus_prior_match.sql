-- uses: curate_spectra, typed_observations, match_within_radius
WITH pairs AS (
    SELECT objid, id_new, great_circle(ra, dec, ra_peak, dec_peak) AS separation
    FROM curate_spectra, typed_observations
    WHERE ra IS NOT NULL AND abs(dec) <= 90 AND ra_peak IS NOT NULL AND abs(dec_peak) <= 90
        AND id_new IS NOT NULL AND separation < 0.5
),
peaks AS (
    SELECT objid, first(id_new ORDER BY separation, id_new) AS peak_id_new, count(*) AS n
    FROM pairs
    GROUP BY objid
)
SELECT m.objid, id_new AS prior_id_new, peak_id_new, coalesce(n, 0) AS n_peaks,
    CASE
        WHEN prior_id_new IS NULL THEN if(peak_id_new IS NULL, 'neither', 'peak_only')
        WHEN peak_id_new IS NULL THEN 'prior_only'
        ELSE if(prior_id_new = peak_id_new, 'same', 'different')
    END AS agreement
FROM match_within_radius m LEFT JOIN peaks p ON m.objid IS NOT DISTINCT FROM p.objid
