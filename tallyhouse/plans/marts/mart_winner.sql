-- needs: rank_candidates, dim_candidate, dim_station
WITH entries AS (
    SELECT
        id_election, id_brut_miom, vote_rank, candidate_nk, nom, prenom, person.nuance, voix,
        ratio_voix_exprimes AS ratio_exprimes
    FROM rank_candidates JOIN dim_candidate AS person USING (candidate_nk)
), fields AS (
    SELECT id_election, id_brut_miom, libelle_commune, code_bv, count(*) AS nb_candidates
    FROM entries JOIN dim_station USING (id_brut_miom)
    GROUP BY ALL
), firsts AS (
    SELECT id_election, id_brut_miom,
        COLUMNS('^(candidate_nk|nom|prenom|nuance|voix|ratio_exprimes)$') AS "winner_\1"
    FROM entries WHERE vote_rank = 1
), seconds AS (
    SELECT id_election, id_brut_miom,
        COLUMNS('^(candidate_nk|nom|prenom|nuance|voix|ratio_exprimes)$') AS "runnerup_\1"
    FROM entries WHERE vote_rank = 2
)
SELECT *,
    winner_voix - runnerup_voix AS margin_voix,
    winner_ratio_exprimes - runnerup_ratio_exprimes AS margin_ratio_exprimes
FROM fields NATURAL JOIN firsts NATURAL LEFT JOIN seconds
