-- The feature rows of all years that have all sixteen analysis columns.
-- needs: mart_features_final
SELECT * FROM mart_features_final
WHERE COLUMNS('^(delinq|chomage|taux|winner_ratio|margin)_') IS NOT NULL
