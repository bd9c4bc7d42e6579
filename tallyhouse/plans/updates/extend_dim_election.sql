-- needs: dim_election, follow_up_dim_election
SELECT *
FROM (
    SELECT *, 1 AS delivery FROM dim_election
    UNION ALL
    SELECT *, 2 FROM follow_up_dim_election
)
QUALIFY delivery = min(delivery) OVER (
    PARTITION BY id_election
)
