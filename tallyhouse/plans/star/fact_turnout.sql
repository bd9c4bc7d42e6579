-- needs: stage_turnout
SELECT
    id_election, id_brut_miom,
    max(COLUMNS('^(inscrits|abstentions|votants|blancs|nuls|exprimes|ratio_.*)$'))
FROM stage_turnout
GROUP BY ALL
