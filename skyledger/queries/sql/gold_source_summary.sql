-- uses: gold_first_run
SELECT id_new, count(*) AS n_rows, count(*) FILTER (has_filled_gap) AS n_filled,
    row_number() OVER (ORDER BY id_new NULLS FIRST) AS sort_position
FROM gold_first_run
GROUP BY id_new
