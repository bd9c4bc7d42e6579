-- The vote rows of known stations, with the reason to reject them, if any.
-- needs: stage_turnout
SELECT *, if(id_election IS NULL, 'missing_key', NULL) AS reason
FROM votes_raw
WHERE id_brut_miom IN (SELECT id_brut_miom FROM stage_turnout)
