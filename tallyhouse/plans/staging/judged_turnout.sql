-- Every turnout row with the reason to reject it, if any.
SELECT *,
    CASE
        WHEN id_election IS NULL OR id_brut_miom IS NULL THEN 'missing_key'
        WHEN NOT regexp_full_match(id_election, '(?s)\d{4}[^_]*(_[^_]*(_t*(\dt*){0,9}(_.*)?)?)?')
            THEN 'bad_election_id'
    END AS reason
FROM turnout_raw
