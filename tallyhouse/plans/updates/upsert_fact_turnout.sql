-- needs: fact_turnout, follow_up_fact_turnout
SELECT *
FROM (
    SELECT *, 1 AS delivery FROM fact_turnout
    UNION ALL
    SELECT *, 2 FROM follow_up_fact_turnout
)
QUALIFY delivery = max(delivery) OVER (
    PARTITION BY id_election, id_brut_miom
)
