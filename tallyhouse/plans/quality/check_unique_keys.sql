-- needs: stage_turnout, stage_votes, stage_crime, stage_jobseekers
SELECT * FROM (
    SELECT 'turnout' AS source, id_brut_miom AS place_key, id_election AS time_key,
        '' AS item_key, count(*) AS row_count, count(DISTINCT report) AS version_count
    FROM stage_turnout AS report GROUP BY ALL
    UNION ALL
    SELECT 'votes', id_brut_miom, id_election, candidate_nk, count(*), count(DISTINCT report)
    FROM stage_votes AS report GROUP BY ALL
    UNION ALL
    SELECT 'crime', code_commune, annee::VARCHAR, indicateur, count(*), count(DISTINCT report)
    FROM stage_crime AS report GROUP BY ALL
    UNION ALL
    SELECT 'jobseekers', code_commune, format('{:04d}-T{}', annee, trimestre), tranche_age,
        count(*), count(DISTINCT report)
    FROM stage_jobseekers AS report GROUP BY ALL
)
WHERE row_count > 1
