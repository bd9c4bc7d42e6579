-- needs: mart_turnout
SELECT
    id_election, area_level, area_code, count(*) AS nb_stations,
    sum(inscrits)::BIGINT AS inscrits, sum(votants)::BIGINT AS votants,
    100 * sum(votants) / nullif(sum(inscrits), 0) AS taux_participation
FROM (
    UNPIVOT (
        SELECT
            id_election, inscrits, votants,
            code_commune AS municipality, code_departement AS department, 'all' AS country
        FROM mart_turnout
        WHERE inscrits IS NOT NULL AND votants IS NOT NULL
    ) ON municipality, department, country INTO NAME area_level VALUE area_code
)
GROUP BY ALL
