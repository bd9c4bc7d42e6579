-- The crime rows of known municipalities, with the reason to reject them, if any.
-- needs: stage_turnout
SELECT *, if(annee IS NULL OR indicateur IS NULL, 'missing_key', NULL) AS reason
FROM crime_raw
WHERE codgeo_2025 IN (SELECT code_commune FROM stage_turnout)
