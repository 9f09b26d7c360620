-- uses: source_positions, distances_by_release, crossmatch_spectra
WITH nearest AS (
    SELECT * FROM distances_by_release
    WHERE age = 0
    QUALIFY row_number() OVER (PARTITION BY id_new ORDER BY separation_arcsec, objid NULLS LAST) = 1
)
SELECT id_new, objid, separation_arcsec,
    coalesce(separation_arcsec < 0.5, false) AS is_matched,
    EXISTS (
        SELECT 1 FROM crossmatch_spectra m
        WHERE m.is_matched AND m.id_new = n.id_new AND m.objid IS NOT DISTINCT FROM n.objid
    ) AS is_mutual
FROM source_positions LEFT JOIN nearest n USING (id_new)
