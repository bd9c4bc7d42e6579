-- needs: judged_jobseekers
SELECT
    periode, try_cast(stripped_period[:4] AS INT) AS annee,
    try_cast(stripped_period[-1] AS INT) AS trimestre,
    code_region, nom_region AS region, code_departement, nom_departement AS departement,
    code_commune, nom_commune AS commune, type_donnees, categorie, sexe, tranche_age,
    coalesce(try_cast(trunc(try_cast(regexp_extract(
        nombre_demandeurs,
        '^[\t-\r\x85\pZ]*([-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?)[\t-\r\x85\pZ]*$',
        1
    ) AS DOUBLE)) AS INT), 0) AS nb_demandeurs
FROM judged_jobseekers
WHERE reason IS NULL
