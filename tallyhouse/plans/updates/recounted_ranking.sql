-- The ranking after both deliveries; among equals, the candidate known first leads.
-- needs: upsert_fact_votes, extend_dim_candidate
SELECT
    id_election, id_brut_miom, candidate_nk, nuance, voix, ratio_voix_exprimes,
    row_number() OVER (
        PARTITION BY id_election, id_brut_miom ORDER BY voix DESC, person.delivery, candidate_nk
    )::INT AS vote_rank
FROM upsert_fact_votes JOIN extend_dim_candidate AS person USING (candidate_nk)
