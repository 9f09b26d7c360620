-- uses: gold_first_run, gold_by_release
SELECT * REPLACE (
    if(id_new IN (SELECT id_new FROM gold_by_release WHERE age = 1 AND has_filled_gap),
        false, has_filled_gap) AS is_newly_added_specz
)
FROM gold_first_run
