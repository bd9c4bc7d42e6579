-- needs: dim_offence, follow_up_dim_offence
SELECT *
FROM (
    SELECT *, 1 AS delivery FROM dim_offence
    UNION ALL
    SELECT *, 2 FROM follow_up_dim_offence
)
QUALIFY delivery = max(delivery) OVER (
    PARTITION BY indicateur
)
