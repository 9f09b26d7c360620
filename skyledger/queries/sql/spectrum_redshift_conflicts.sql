-- uses: ranked_spectra, curate_spectra
SELECT objid, count(*) AS n_spectra, min(s.zgrade) AS z_min, max(s.zgrade) AS z_max,
    p.zgrade AS z_primary
FROM ranked_spectra s JOIN curate_spectra p USING (objid)
WHERE s.zgrade > 0
GROUP BY objid, p.zgrade
HAVING (z_max - z_min) / (1 + z_min) > 0.01
