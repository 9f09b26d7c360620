-- uses: distances_by_release
WITH RECURSIVE candidates AS MATERIALIZED (
    SELECT objid, id_new, separation_arcsec,
        dense_rank() OVER (ORDER BY objid) AS object_no,
        row_number() OVER (ORDER BY separation_arcsec, objid NULLS LAST, id_new) AS turn
    FROM distances_by_release
    WHERE age = 0 AND separation_arcsec < 0.5
),
walk (turn, accepted, objects, sources) AS (
    SELECT 0::BIGINT, false, []::BIGINT[], []::VARCHAR[]
    UNION ALL
    SELECT c.turn,
        NOT list_contains(objects, object_no) AND NOT list_contains(sources, id_new) AS is_free,
        if(is_free, list_append(objects, object_no), objects),
        if(is_free, list_append(sources, id_new), sources)
    FROM walk JOIN candidates c ON c.turn = walk.turn + 1
)
SELECT objid, id_new, separation_arcsec FROM candidates JOIN walk USING (turn) WHERE accepted
