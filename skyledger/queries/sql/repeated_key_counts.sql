-- uses: ranked_spectra
SELECT 'id_new' AS key_name, count(*) AS n_keys, count(*) FILTER (n > 1) AS n_repeated_keys,
    coalesce(max(n), 0) AS max_rows_per_key
FROM (SELECT count(*) AS n FROM observations GROUP BY id_new)
UNION ALL
SELECT 'objid', count(*), count(*) FILTER (n > 1), coalesce(max(n), 0)
FROM (SELECT count(*) AS n FROM ranked_spectra GROUP BY objid)
