-- needs: rank_candidates, recounted_ranking
SELECT
    id_election, id_brut_miom,
    earlier.candidate_nk AS old_candidate_nk, earlier.nuance AS old_nuance,
    earlier.voix AS old_voix,
    later.candidate_nk AS new_candidate_nk, later.nuance AS new_nuance, later.voix AS new_voix
FROM rank_candidates AS earlier
JOIN recounted_ranking AS later USING (id_election, id_brut_miom, vote_rank)
WHERE vote_rank = 1 AND earlier.candidate_nk <> later.candidate_nk
