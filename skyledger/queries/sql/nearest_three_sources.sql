-- uses: distances_by_release
SELECT objid,
    row_number() OVER (PARTITION BY objid ORDER BY separation_arcsec, id_new)::INT
        AS neighbour_rank,
    id_new, separation_arcsec
FROM distances_by_release
WHERE age = 0
QUALIFY neighbour_rank <= 3
