-- needs: rank_candidates, dim_station
WITH placed AS (
    SELECT * FROM rank_candidates JOIN dim_station USING (id_brut_miom)
    WHERE code_commune IS NOT NULL
), areas AS (
    SELECT
        id_election, code_commune, count(DISTINCT id_brut_miom) AS nb_stations,
        count(DISTINCT candidate_nk) AS nb_candidates, sum(voix)::BIGINT AS total_voix
    FROM placed GROUP BY ALL
), sums AS (
    SELECT id_election, code_commune, candidate_nk, nuance, sum(voix)::BIGINT AS voix
    FROM placed GROUP BY ALL
)
SELECT
    areas.*, candidate_nk AS winner_candidate_nk, nuance AS winner_nuance, voix AS winner_voix,
    lead(candidate_nk) OVER standing AS runnerup_candidate_nk,
    voix - lead(voix) OVER standing AS margin_voix
FROM areas JOIN sums USING (id_election, code_commune)
WINDOW standing AS (PARTITION BY id_election, code_commune ORDER BY voix DESC, candidate_nk)
QUALIFY row_number() OVER standing = 1
