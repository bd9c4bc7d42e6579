-- needs: stage_crime
SELECT
    indicateur, code_commune, annee,
    max(COLUMNS(* EXCLUDE (indicateur, code_commune, annee, unite_de_compte)))
FROM stage_crime
GROUP BY ALL
