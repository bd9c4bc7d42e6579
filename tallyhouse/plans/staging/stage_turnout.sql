-- needs: judged_turnout
SELECT
    id_election, id_brut_miom,
    repeat('0', 2 - length(code_departement)) || code_departement AS code_departement,
    libelle_departement, code_canton, libelle_canton,
    repeat('0', 5 - length(code_commune)) || code_commune AS code_commune,
    libelle_commune, code_circonscription, libelle_circonscription,
    repeat('0', 4 - length(code_bv)) || code_bv AS code_bv,
    inscrits, abstentions, votants, blancs, nuls, exprimes,
    if(isfinite(COLUMNS('^ratio_.*')), COLUMNS('^ratio_.*'), NULL) AS "\0"
FROM judged_turnout
WHERE reason IS NULL
