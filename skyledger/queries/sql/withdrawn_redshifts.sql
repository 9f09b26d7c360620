-- uses: matches_by_release, typed_observations
WITH filling AS (
    SELECT * FROM matches_by_release
    WHERE is_matched AND zgrade > 0
        AND id_new IN (SELECT id_new FROM typed_observations WHERE zsp_best_avail < 0)
)
SELECT o.id_new, o.objid, o.zgrade AS zsp_lost, o.catalogue_version AS updated_version, o.file,
    CASE
        WHEN n.age IS NULL THEN 'no_secure_spectrum'
        WHEN NOT n.is_matched THEN 'moved_away'
        WHEN n.id_new != o.id_new THEN 'matched_elsewhere'
        ELSE 'redshift_retracted'
    END AS reason
FROM filling o LEFT JOIN matches_by_release n ON n.age = 0 AND n.objid IS NOT DISTINCT FROM o.objid
WHERE o.age = 1 AND o.id_new NOT IN (SELECT id_new FROM filling WHERE age = 0)
