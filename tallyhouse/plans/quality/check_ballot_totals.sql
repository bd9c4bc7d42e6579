-- needs: fact_turnout, fact_votes
SELECT * FROM (
    SELECT id_election, id_brut_miom, 'registered' AS rule_name, inscrits::BIGINT AS stated,
        votants::BIGINT + abstentions AS computed
    FROM fact_turnout
    UNION ALL
    SELECT id_election, id_brut_miom, 'ballots', votants, blancs::BIGINT + nuls + exprimes
    FROM fact_turnout
    UNION ALL
    SELECT id_election, id_brut_miom, 'votes', exprimes, sum(voix)::BIGINT
    FROM fact_turnout JOIN fact_votes USING (id_election, id_brut_miom)
    GROUP BY ALL
)
WHERE stated <> computed
