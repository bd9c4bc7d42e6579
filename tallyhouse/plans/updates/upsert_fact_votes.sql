-- needs: fact_votes, recounted_votes
SELECT *
FROM (SELECT *, 1 AS delivery FROM fact_votes UNION ALL SELECT *, 2 FROM recounted_votes)
QUALIFY delivery = max(delivery) OVER (PARTITION BY id_election, id_brut_miom, candidate_nk)
