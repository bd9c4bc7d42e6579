-- needs: dim_station, follow_up_dim_station
SELECT *
FROM (
    SELECT *, 1 AS delivery FROM dim_station
    UNION ALL
    SELECT *, 2 FROM follow_up_dim_station
)
QUALIFY delivery = min(delivery) OVER (
    PARTITION BY id_brut_miom
)
