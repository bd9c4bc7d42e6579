-- needs: mart_features, mart_crime_year
SELECT *
FROM mart_features
LEFT JOIN (SELECT * REPLACE (annee + 1 AS annee) FROM mart_crime_year) USING (code_commune, annee)
