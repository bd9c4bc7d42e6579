-- needs: merged_mart_features_final
SELECT * FROM merged_mart_features_final
