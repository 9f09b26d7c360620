-- uses: distances_by_release
SELECT objid, id_new, separation_arcsec,
    count(*) OVER (PARTITION BY objid) AS n_sources_near,
    count(*) OVER (PARTITION BY id_new) AS n_objects_near
FROM distances_by_release
WHERE age = 0 AND separation_arcsec < 2
