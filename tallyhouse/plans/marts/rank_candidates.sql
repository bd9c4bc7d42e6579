-- needs: fact_votes, dim_candidate
SELECT
    id_election, id_brut_miom, candidate_nk, nuance, voix, ratio_voix_exprimes,
    row_number() OVER (
        PARTITION BY id_election, id_brut_miom ORDER BY voix DESC, candidate_nk
    )::INT AS vote_rank
FROM fact_votes JOIN dim_candidate USING (candidate_nk)
