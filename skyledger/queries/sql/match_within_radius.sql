-- uses: crossmatch_spectra
SELECT objid, if(is_matched, id_new, NULL) AS id_new,
    if(is_matched, separation_arcsec, NULL) AS separation_arcsec, is_matched
FROM crossmatch_spectra
