-- needs: dim_candidate, follow_up_dim_candidate
SELECT *
FROM (
    SELECT *, 1 AS delivery FROM dim_candidate
    UNION ALL
    SELECT *, 2 FROM follow_up_dim_candidate
)
QUALIFY delivery = min(delivery) OVER (
    PARTITION BY candidate_nk
)
