-- needs: stage_turnout
SELECT
    id_brut_miom, code_departement, libelle_departement, code_commune, libelle_commune, code_bv,
    code_circonscription, libelle_circonscription, code_canton, libelle_canton
FROM stage_turnout
QUALIFY 1 = row_number() OVER (
    PARTITION BY id_brut_miom
    ORDER BY code_departement, libelle_departement, code_commune, libelle_commune, code_bv,
        code_circonscription, libelle_circonscription, code_canton, libelle_canton
)
