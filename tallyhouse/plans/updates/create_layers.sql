-- needs: table_totals
SELECT
    table_name, if(table_name LIKE 'stage%', 'stg', 'dwh') AS layer, row_count AS rows_loaded,
    if(regexp_matches(table_name, 'crime|offence|jobseekers|segment'), row_count, 0) AS rows_kept
FROM table_totals
