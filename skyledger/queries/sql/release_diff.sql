-- uses: ranked_by_release
WITH earlier AS (SELECT * FROM ranked_by_release WHERE row_rank_within_objid = 1 AND age = 1),
later AS (SELECT * FROM ranked_by_release WHERE row_rank_within_objid = 1 AND age = 0)
SELECT coalesce(o.objid, n.objid) AS objid,
    CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed'
        ELSE 'changed' END AS change_type,
    o.zgrade AS z_old,
    n.zgrade AS z_new,
    if(change_type = 'changed', o.zgrade IS DISTINCT FROM n.zgrade, NULL) AS redshift_changed,
    if(change_type = 'changed', o.ra IS DISTINCT FROM n.ra OR o.dec IS DISTINCT FROM n.dec, NULL)
        AS position_changed,
    if(change_type = 'changed', o.file IS DISTINCT FROM n.file, NULL) AS file_changed
FROM earlier o FULL JOIN later n ON o.objid IS NOT DISTINCT FROM n.objid
WHERE change_type != 'changed' OR redshift_changed OR position_changed OR file_changed
