-- needs: mart_turnout, mart_winner
SELECT base.*, winner_nuance, winner_ratio_exprimes, margin_ratio_exprimes, nb_candidates
FROM mart_turnout AS base LEFT JOIN mart_winner USING (id_election, id_brut_miom)
