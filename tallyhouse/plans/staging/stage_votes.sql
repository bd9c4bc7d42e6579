-- needs: judged_votes
SELECT
    * EXCLUDE (reason) REPLACE (
        repeat('0', 2 - length(code_departement)) || code_departement AS code_departement,
        repeat('0', 5 - length(code_commune)) || code_commune AS code_commune,
        repeat('0', 4 - length(code_bv)) || code_bv AS code_bv,
        if(isfinite(ratio_voix_inscrits), ratio_voix_inscrits, NULL) AS ratio_voix_inscrits,
        if(isfinite(ratio_voix_exprimes), ratio_voix_exprimes, NULL) AS ratio_voix_exprimes
    ),
    array_to_string([
        lower(regexp_replace(coalesce(part, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
        FOR part IN [nom, prenom, sexe, nuance, liste, nom_tete_liste, binome]
    ], '|') AS candidate_nk
FROM judged_votes
WHERE reason IS NULL
