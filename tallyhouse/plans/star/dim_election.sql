-- Like all dimensions here, without the surrogate id, whose values are free.
-- needs: stage_turnout
SELECT
    id_election, id_election[:4]::INT AS annee, coalesce(parts[2], '') AS election_type,
    try_cast(regexp_replace(parts[3], 't', '', 'g') AS INT) AS tour
FROM (SELECT DISTINCT id_election, string_split(id_election, '_') AS parts FROM stage_turnout)
