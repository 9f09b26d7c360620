-- uses: typed_observations
SELECT id_new, ra_parent, dec_parent
FROM typed_observations
WHERE id_new IS NOT NULL AND ra_parent IS NOT NULL AND abs(dec_parent) <= 90
QUALIFY row_number() OVER (PARTITION BY id_new ORDER BY ra_parent, dec_parent) = 1
