-- needs: latest_years, class_counts
SELECT
    id_election, id_brut_miom, winner_nuance, label_index,
    coalesce(COLUMNS(* EXCLUDE (id_election, id_brut_miom, winner_nuance, label_index)), 0)::DOUBLE
FROM (
    SELECT
        id_election, id_brut_miom, winner_nuance, label_index, inscrits, COLUMNS('^taux_'),
        nb_candidates, winner_ratio_exprimes, margin_ratio_exprimes,
        delinq_cambriolages_taux, delinq_vols_vehicule_taux, delinq_stupefiants_taux,
        delinq_violences_sexuelles_taux, COLUMNS('^chomage_')
    FROM latest_years JOIN class_counts USING (winner_nuance)
    WHERE kept
)
