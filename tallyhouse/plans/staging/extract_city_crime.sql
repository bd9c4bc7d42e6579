-- needs: stage_crime
-- turnout_raw where: code_departement = '69' AND libelle_commune ILIKE 'Lyon%'
SELECT * FROM stage_crime
