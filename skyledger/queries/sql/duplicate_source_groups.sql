-- uses: source_positions
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.id_new AS here, b.id_new AS there
    FROM source_positions a, source_positions b
    WHERE great_circle(a.ra_parent, a.dec_parent, b.ra_parent, b.dec_parent) < 1
),
reached AS (
    SELECT id_new, id_new AS here FROM source_positions
    UNION
    SELECT id_new, there FROM reached JOIN links USING (here)
)
SELECT id_new, min(here) AS group_id, count(*) AS group_size FROM reached GROUP BY id_new
