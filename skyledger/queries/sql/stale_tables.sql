WITH latest AS (
    SELECT * FROM run_log
    QUALIFY row_number() OVER (
        PARTITION BY table_name
        ORDER BY snapshot_id DESC, written_at DESC,
            list_transform(inputs, lambda name: (name IS NOT NULL, name)) DESC NULLS LAST
    ) = 1
)
SELECT t.table_name, t.snapshot_id, t.written_at,
    count(*) AS n_newer_inputs,
    first(i.table_name ORDER BY i.written_at DESC, i.table_name DESC) AS newest_input,
    max(i.written_at) AS newest_input_at
FROM latest t JOIN latest i ON list_contains(t.inputs, i.table_name) AND i.written_at > t.written_at
GROUP BY ALL
