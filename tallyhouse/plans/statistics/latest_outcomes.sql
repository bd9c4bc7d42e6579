-- Turnout and outcome in the three most recent election years.
-- needs: mart_features
SELECT * FROM mart_features QUALIFY dense_rank() OVER (ORDER BY annee DESC) <= 3
