-- Every source row that is not filtered out, with the reason to reject it, if any.
-- needs: judged_turnout, judged_votes, judged_crime, judged_jobseekers
SELECT 'turnout' AS source, reason, id_brut_miom AS place_key, id_election AS time_key
FROM judged_turnout
UNION ALL SELECT 'votes', reason, id_brut_miom, id_election FROM judged_votes
UNION ALL SELECT 'crime', reason, codgeo_2025, annee::VARCHAR FROM judged_crime
UNION ALL SELECT 'jobseekers', reason, code_commune, periode FROM judged_jobseekers
