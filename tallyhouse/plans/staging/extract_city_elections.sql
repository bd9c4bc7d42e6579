-- needs: stage_votes
-- turnout_raw where: code_departement = '69' AND libelle_commune ILIKE 'Lyon%'
-- turnout_raw where: id_election IN ('2022_legi_t1', '2022_legi_t2')
-- votes_raw where: code_departement = '69' AND id_election IN ('2022_legi_t1', '2022_legi_t2')
SELECT * FROM stage_votes
