-- needs: fact_turnout, dim_election, dim_station
SELECT
    id_election, annee, election_type, tour, id_brut_miom, code_departement, code_commune,
    libelle_commune, code_bv, code_circonscription, libelle_circonscription,
    inscrits, votants, abstentions, blancs, nuls, exprimes,
    ratio_votants_inscrits AS taux_participation, ratio_abstentions_inscrits AS taux_abstention,
    ratio_exprimes_votants AS taux_exprimes_sur_votants
FROM fact_turnout JOIN dim_election USING (id_election) JOIN dim_station USING (id_brut_miom)
