-- uses: validate_observations
SELECT band, qc_all_pass IS TRUE AS passed, id_new, srcid, projectid FROM validate_observations
