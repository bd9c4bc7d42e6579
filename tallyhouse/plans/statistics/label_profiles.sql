-- needs: cluster_inputs
SELECT
    winner_nuance, feature, count(*) AS row_count, favg(amount) AS mean_value,
    if(
        min(min(amount)) OVER labels = max(max(amount)) OVER labels,
        0,
        (mean_value - min(mean_value) OVER labels)
            / (max(mean_value) OVER labels - min(mean_value) OVER labels + 1e-9)
    ) AS normalized_value
FROM (UNPIVOT cluster_inputs ON COLUMNS('^(delinq|chomage|taux)_') INTO NAME feature VALUE amount)
WHERE winner_nuance IS NOT NULL
GROUP BY winner_nuance, feature
WINDOW labels AS (PARTITION BY feature)
