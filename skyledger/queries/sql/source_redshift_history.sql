-- uses: matches_by_release
WITH states AS (
    SELECT * FROM matches_by_release
    WHERE is_matched
    QUALIFY row_number() OVER (PARTITION BY run_no, id_new ORDER BY separation_arcsec, objid) = 1
),
stretches AS (
    SELECT *,
        run_no - row_number() OVER (PARTITION BY id_new, zgrade, file ORDER BY run_no) AS stretch
    FROM states
)
SELECT id_new, min(run_no) AS first_run, max(run_no) AS last_run, zgrade AS zsp_new, file,
    min(age) = 0 AS is_current
FROM stretches
GROUP BY id_new, zgrade, file, stretch
