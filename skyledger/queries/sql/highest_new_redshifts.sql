-- uses: gold_first_run
SELECT row_number() OVER (ORDER BY zsp_new DESC, id_new)::INT AS list_position, id_new, zsp_new
FROM (
    SELECT id_new, max(zsp_new) AS zsp_new FROM gold_first_run WHERE has_filled_gap GROUP BY id_new
)
QUALIFY list_position <= 10
