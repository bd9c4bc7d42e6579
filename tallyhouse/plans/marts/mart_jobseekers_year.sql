-- needs: fact_jobseekers
PIVOT (SELECT * FROM fact_jobseekers WHERE trimestre = 4)
ON tranche_age IN (
    'Total' AS chomage_abc_total,
    'Moins de 25 ans' AS chomage_abc_moins25,
    '50 ans et plus' AS chomage_abc_50plus
)
USING max(nb_demandeurs)
GROUP BY code_commune, annee
