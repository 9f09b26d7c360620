-- uses: matches_by_release
SELECT n.objid,
    if(n.is_matched, n.id_new, NULL) AS id_new,
    if(n.is_matched, n.separation_arcsec, NULL) AS separation_arcsec,
    n.is_matched,
    CASE
        WHEN o.age IS NULL THEN 'inserted'
        WHEN o.ra IS DISTINCT FROM n.ra OR o.dec IS DISTINCT FROM n.dec THEN 'rematched'
        ELSE 'kept'
    END AS merge_action
FROM matches_by_release n
    LEFT JOIN matches_by_release o ON o.age = 1 AND o.objid IS NOT DISTINCT FROM n.objid
WHERE n.age = 0
