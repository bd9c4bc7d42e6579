-- The studied job-seeker rows of known municipalities, with the reason to reject them, if any.
-- needs: stage_turnout
SELECT *,
    CASE
        WHEN periode IS NULL THEN 'missing_key'
        WHEN NOT regexp_full_match(stripped_period, '\d{4}-T\d') THEN 'bad_period'
    END AS reason
FROM (
    SELECT
        * REPLACE (
            repeat('0', 2 - length(code_departement)) || code_departement AS code_departement,
            repeat('0', 5 - length(code_commune)) || code_commune AS code_commune
        ),
        regexp_replace(periode, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped_period
    FROM (SELECT nullif(COLUMNS(*), '') FROM jobseekers_raw)
)
WHERE code_commune IN (SELECT code_commune FROM stage_turnout)
    AND type_donnees = 'Brutes' AND categorie = 'ABC' AND sexe = 'Total'
    AND tranche_age IN ('Total', 'Moins de 25 ans', '50 ans et plus')
