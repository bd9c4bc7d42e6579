-- The follow-up's vote facts, whose election may be known from either delivery.
-- needs: follow_up_stage_votes, extend_dim_election
SELECT
    id_election, id_brut_miom, candidate_nk, max(no_panneau) AS no_panneau,
    coalesce(sum(voix), 0)::BIGINT AS voix, max(COLUMNS('^ratio_'))
FROM follow_up_stage_votes SEMI JOIN extend_dim_election USING (id_election)
GROUP BY ALL
