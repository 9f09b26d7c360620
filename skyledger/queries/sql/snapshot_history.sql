WITH snapshots AS (
    SELECT table_name, snapshot_id, written_at, n_rows FROM run_log
    QUALIFY row_number() OVER (
        PARTITION BY table_name, snapshot_id ORDER BY written_at DESC, n_rows DESC NULLS LAST
    ) = 1
)
SELECT *, lag(snapshot_id) OVER history AS previous_snapshot_id,
    n_rows - lag(n_rows) OVER history AS row_change
FROM snapshots
WINDOW history AS (PARTITION BY table_name ORDER BY snapshot_id)
