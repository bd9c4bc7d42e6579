-- The recent rows that have all thirteen clustering features.
-- needs: latest_years
SELECT id_election, id_brut_miom, winner_nuance, COLUMNS('^(delinq|chomage)_'),
    taux_participation, taux_abstention
FROM latest_years
WHERE COLUMNS('^(delinq_|chomage_|taux_participation|taux_abstention)') IS NOT NULL
