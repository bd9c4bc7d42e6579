-- needs: stage_turnout
WITH mentioned AS (
    SELECT 'vote_election' AS check_name, 'id_election' AS kind, id_election AS unknown_key
    FROM votes_raw
    UNION ALL SELECT 'vote_station', 'id_brut_miom', id_brut_miom FROM votes_raw
    UNION ALL SELECT 'crime_municipality', 'code_commune', codgeo_2025 FROM crime_raw
    UNION ALL
    SELECT 'jobseeker_municipality', 'code_commune',
        repeat('0', 5 - length(code_commune)) || nullif(code_commune, '')
    FROM jobseekers_raw
), known AS (
    UNPIVOT stage_turnout
    ON id_election, id_brut_miom, code_commune INTO NAME kind VALUE unknown_key
)
SELECT check_name, unknown_key, count(*) AS row_count
FROM mentioned ANTI JOIN known USING (kind, unknown_key)
WHERE unknown_key IS NOT NULL
GROUP BY ALL
