-- Row count and control total of each table that a load fills.
-- needs: star_totals, stage_turnout, stage_votes, stage_crime, stage_jobseekers
SELECT * FROM star_totals
UNION ALL SELECT 'stage_turnout', count(*), coalesce(sum(inscrits), 0)::BIGINT FROM stage_turnout
UNION ALL SELECT 'stage_votes', count(*), coalesce(sum(voix), 0)::BIGINT FROM stage_votes
UNION ALL SELECT 'stage_crime', count(*), coalesce(sum(nombre), 0)::BIGINT FROM stage_crime
UNION ALL
SELECT 'stage_jobseekers', count(*), coalesce(sum(nb_demandeurs), 0)::BIGINT FROM stage_jobseekers
