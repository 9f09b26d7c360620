-- uses: gold_by_release
WITH filled AS (
    SELECT run_no, release_label, id_new, max(zsp_new) AS zsp_new
    FROM gold_by_release
    WHERE has_filled_gap
    GROUP BY ALL
)
SELECT * FROM filled
    ANTI JOIN filled earlier
        ON earlier.id_new = filled.id_new AND earlier.run_no = filled.run_no - 1
