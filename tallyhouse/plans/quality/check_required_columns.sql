WITH counts AS (
    SELECT 'turnout_raw' AS table_name, count(*) AS row_count, count(COLUMNS('^id_'))
    FROM turnout_raw
    UNION ALL BY NAME
    SELECT 'turnout_update' AS table_name, count(*) AS row_count, count(COLUMNS('^id_'))
    FROM turnout_update
    UNION ALL BY NAME
    SELECT 'votes_raw' AS table_name, count(*) AS row_count, count(COLUMNS('^id_'))
    FROM votes_raw
    UNION ALL BY NAME
    SELECT 'votes_update' AS table_name, count(*) AS row_count, count(COLUMNS('^id_'))
    FROM votes_update
    UNION ALL BY NAME
    SELECT 'crime_raw' AS table_name, count(*) AS row_count,
        count(COLUMNS(['codgeo_2025', 'annee', 'indicateur']))
    FROM crime_raw
    UNION ALL BY NAME
    SELECT 'crime_update' AS table_name, count(*) AS row_count,
        count(COLUMNS(['codgeo_2025', 'annee', 'indicateur']))
    FROM crime_update
    UNION ALL BY NAME
    SELECT 'jobseekers_raw' AS table_name, count(*) AS row_count,
        count(COLUMNS(['periode', 'code_commune']))
    FROM jobseekers_raw
    UNION ALL BY NAME
    SELECT 'jobseekers_update' AS table_name, count(*) AS row_count,
        count(COLUMNS(['periode', 'code_commune']))
    FROM jobseekers_update
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count,
    filled = row_count AS passed
FROM (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled
)
