-- needs: latest_outcomes
WITH wins AS (
    SELECT * FROM latest_outcomes WHERE code_departement IS NOT NULL AND winner_nuance IS NOT NULL
), grid AS (
    SELECT code_departement, count(*) AS department_rows,
        unnest((SELECT list(DISTINCT winner_nuance) FROM wins)) AS winner_nuance
    FROM wins GROUP BY code_departement
)
SELECT code_departement, winner_nuance, count(id_election) AS row_count,
    100 * row_count / department_rows AS share_percent
FROM grid LEFT JOIN wins USING (code_departement, winner_nuance)
GROUP BY code_departement, winner_nuance, department_rows
