-- uses: crossmatch_spectra
SELECT if(grouping(root) = 0, 'mask', 'total') AS level, root,
    count(*) AS n_total,
    count(*) FILTER (is_matched) AS n_matched,
    100 * n_matched / nullif(n_total, 0) AS match_pct
FROM crossmatch_spectra
GROUP BY ROLLUP (root)
