SELECT table_name,
    count(DISTINCT snapshot_id) AS n_snapshots,
    max(snapshot_id) AS latest_snapshot_id,
    list(DISTINCT snapshot_id ORDER BY snapshot_id DESC)[2] AS previous_snapshot_id,
    max(snapshot_id) FILTER (written_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00')
        AS as_of_snapshot_id
FROM run_log
GROUP BY table_name
