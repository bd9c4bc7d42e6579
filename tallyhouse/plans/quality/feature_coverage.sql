-- needs: mart_features_final, complete_features
WITH filled_by_year AS (
    SELECT annee, count(*) AS row_count,
        count(COLUMNS('^(delinq|chomage|taux|winner_ratio|margin)_'))
    FROM mart_features_final GROUP BY ALL
), complete_by_year AS (
    SELECT annee, count(*) AS complete FROM complete_features GROUP BY ALL
)
SELECT annee, column_name, row_count, row_count - filled AS null_count,
    coalesce(complete, 0) AS complete_rows
FROM (
    UNPIVOT filled_by_year
    ON COLUMNS(* EXCLUDE (annee, row_count)) INTO NAME column_name VALUE filled
)
LEFT JOIN complete_by_year USING (annee)
