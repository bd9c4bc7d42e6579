-- needs: stage_votes, stage_turnout
SELECT
    id_election, id_brut_miom, candidate_nk, max(no_panneau) AS no_panneau,
    coalesce(sum(voix), 0)::BIGINT AS voix, max(COLUMNS('^ratio_'))
FROM stage_votes SEMI JOIN stage_turnout USING (id_election)
GROUP BY ALL
