-- needs: paired_values
SELECT id_election, vote_column, socio_column, count(*) AS n,
    if(count(DISTINCT vote) > 1 AND count(DISTINCT socio) > 1, corr(vote, socio), NULL) AS r
FROM paired_values
GROUP BY ALL
