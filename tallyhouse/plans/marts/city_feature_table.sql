-- needs: mart_features_final
-- turnout_raw where: code_departement = '69' AND libelle_commune ILIKE 'Lyon%'
-- votes_raw where: code_departement = '69'
-- jobseekers_raw where: code_departement = '69'
SELECT * FROM mart_features_final
