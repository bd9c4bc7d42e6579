-- needs: stage_jobseekers
SELECT categorie, sexe, tranche_age FROM stage_jobseekers GROUP BY ALL
