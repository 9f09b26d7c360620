WITH RECURSIVE reads AS MATERIALIZED (
    SELECT DISTINCT * FROM (SELECT table_name AS reader, unnest(inputs) AS input FROM run_log)
    WHERE input IS NOT NULL
),
paths (table_name, upstream_name, depth) USING KEY (table_name, upstream_name) AS (
    SELECT reader, input, 1 FROM reads
    UNION ALL
    SELECT DISTINCT p.table_name, input, p.depth + 1
    FROM paths p
        JOIN reads ON reader = p.upstream_name
        ANTI JOIN recurring.paths seen
            ON seen.table_name = p.table_name AND seen.upstream_name = input
)
SELECT *, upstream_name NOT IN (SELECT table_name FROM run_log) AS is_external
FROM paths
WHERE table_name != upstream_name
