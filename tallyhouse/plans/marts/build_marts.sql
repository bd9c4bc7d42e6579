-- needs: mart_turnout, mart_winner, mart_features, mart_crime_year, mart_features_crime
-- needs: mart_jobseekers_year, mart_features_final
SELECT table_name, filled[1] AS row_count, (len(filled) - 1)::INT AS column_count,
    (len(filled) * filled[1] - list_sum(filled))::BIGINT AS null_count
FROM (
    SELECT 'mart_turnout' AS table_name, [*COLUMNS(*)] AS filled
    FROM (SELECT count(*), count(COLUMNS(*)) FROM mart_turnout)
    UNION ALL SELECT 'mart_winner', [*COLUMNS(*)]
    FROM (SELECT count(*), count(COLUMNS(*)) FROM mart_winner)
    UNION ALL SELECT 'mart_features', [*COLUMNS(*)]
    FROM (SELECT count(*), count(COLUMNS(*)) FROM mart_features)
    UNION ALL SELECT 'mart_crime_year', [*COLUMNS(*)]
    FROM (SELECT count(*), count(COLUMNS(*)) FROM mart_crime_year)
    UNION ALL SELECT 'mart_features_crime', [*COLUMNS(*)]
    FROM (SELECT count(*), count(COLUMNS(*)) FROM mart_features_crime)
    UNION ALL SELECT 'mart_jobseekers_year', [*COLUMNS(*)]
    FROM (SELECT count(*), count(COLUMNS(*)) FROM mart_jobseekers_year)
    UNION ALL SELECT 'mart_features_final', [*COLUMNS(*)]
    FROM (SELECT count(*), count(COLUMNS(*)) FROM mart_features_final)
)
