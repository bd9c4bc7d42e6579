-- The complete points of the two turnout charts.
-- needs: latest_years
SELECT * FROM (
    SELECT 'chomage_abc_total' AS x_column, chomage_abc_total::DOUBLE AS x,
        taux_participation AS y, taux_abstention AS colour
    FROM latest_years
    UNION ALL
    SELECT 'delinq_cambriolages_taux', delinq_cambriolages_taux, taux_participation,
        chomage_abc_total
    FROM latest_years
)
WHERE COLUMNS(*) IS NOT NULL
