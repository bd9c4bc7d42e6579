-- needs: fact_crime, follow_up_fact_crime
SELECT *
FROM (
    SELECT *, 1 AS delivery FROM fact_crime
    UNION ALL
    SELECT *, 2 FROM follow_up_fact_crime
)
QUALIFY delivery = max(delivery) OVER (
    PARTITION BY indicateur, code_commune, annee
)
