-- needs: fact_jobseekers, follow_up_fact_jobseekers
SELECT *
FROM (
    SELECT *, 1 AS delivery FROM fact_jobseekers
    UNION ALL
    SELECT *, 2 FROM follow_up_fact_jobseekers
)
QUALIFY delivery = max(delivery) OVER (
    PARTITION BY code_commune, annee, trimestre, categorie, sexe, tranche_age
)
