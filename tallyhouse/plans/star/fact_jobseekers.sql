-- needs: stage_jobseekers
SELECT code_commune, annee, trimestre, categorie, sexe, tranche_age, max(COLUMNS('nb_demandeurs'))
FROM stage_jobseekers
GROUP BY ALL
