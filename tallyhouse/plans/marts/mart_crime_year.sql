-- needs: fact_crime
PIVOT fact_crime
ON indicateur IN (
    'Violences sexuelles' AS delinq_violences_sexuelles,
    'Cambriolages de logement' AS delinq_cambriolages,
    'Vols de véhicule' AS delinq_vols_vehicule,
    'Usage de stupéfiants' AS delinq_stupefiants
)
USING max(taux_pour_mille) AS taux, max(nombre) AS nombre
GROUP BY code_commune, annee
