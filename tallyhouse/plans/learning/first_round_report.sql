-- needs: mart_features
WITH pairs AS (
    SELECT later.winner_nuance AS truth, earlier.winner_nuance AS prediction
    FROM mart_features AS earlier
    JOIN mart_features AS later USING (annee, election_type, id_brut_miom)
    WHERE earlier.tour = 1 AND later.tour = 2 AND truth IS NOT NULL AND prediction IS NOT NULL
), tallies AS (
    SELECT label,
        count(*) FILTER (truth = label) AS support,
        count(*) FILTER (prediction = label) AS predicted,
        count(*) FILTER (truth = prediction) AS correct
    FROM (SELECT *, unnest(list_distinct([truth, prediction])) AS label FROM pairs)
    GROUP BY label
), scores AS (
    SELECT *,
        if(predicted = 0, 0, correct / predicted) AS p,
        if(support = 0, 0, correct / support) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM tallies
)
SELECT row_kind, label, p AS precision_score, r AS recall_score, f AS f1_score,
    support::BIGINT AS support
FROM (
    SELECT 'label' AS row_kind, label, p, r, f, support FROM scores
    UNION ALL
    SELECT 'macro', '', avg(p), avg(r), avg(f), sum(support) FROM scores
    UNION ALL
    SELECT 'weighted', '', sum(COLUMNS('^[prf]$') * support) / sum(support), sum(support)
    FROM scores
    UNION ALL
    SELECT 'accuracy', '', sum(correct) / sum(support) AS share, share, share, sum(support)
    FROM scores
)
WHERE support IS NOT NULL
