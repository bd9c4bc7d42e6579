-- needs: mart_turnout
SELECT
    id_election, count(*) AS n, q1, median, q3,
    min(taux_participation) FILTER (inside) AS whisker_low,
    max(taux_participation) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outlier_count
FROM (
    SELECT *, taux_participation
        BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM mart_turnout
    JOIN (
        SELECT id_election,
            quantile_cont(taux_participation, 0.25) AS q1,
            quantile_cont(taux_participation, 0.5) AS median,
            quantile_cont(taux_participation, 0.75) AS q3
        FROM mart_turnout GROUP BY ALL
    ) USING (id_election)
    WHERE taux_participation IS NOT NULL
)
GROUP BY ALL
