SELECT band, list(noise) AS noise_values
FROM observations
WHERE isfinite(noise) AND noise > 0
GROUP BY band
