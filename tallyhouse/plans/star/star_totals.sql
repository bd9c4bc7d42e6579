-- Row count and control total of each dimension and fact.
-- needs: dim_election, dim_station, dim_candidate, dim_offence, dim_segment
-- needs: fact_turnout, fact_votes, fact_crime, fact_jobseekers
SELECT 'fact_turnout' AS table_name, count(*) AS row_count,
    coalesce(sum(inscrits), 0)::BIGINT AS control_total
FROM fact_turnout
UNION ALL SELECT 'fact_votes', count(*), coalesce(sum(voix), 0)::BIGINT FROM fact_votes
UNION ALL SELECT 'fact_crime', count(*), coalesce(sum(nombre), 0)::BIGINT FROM fact_crime
UNION ALL
SELECT 'fact_jobseekers', count(*), coalesce(sum(nb_demandeurs), 0)::BIGINT FROM fact_jobseekers
UNION ALL SELECT 'dim_election', count(*), NULL FROM dim_election
UNION ALL SELECT 'dim_station', count(*), NULL FROM dim_station
UNION ALL SELECT 'dim_candidate', count(*), NULL FROM dim_candidate
UNION ALL SELECT 'dim_offence', count(*), NULL FROM dim_offence
UNION ALL SELECT 'dim_segment', count(*), NULL FROM dim_segment
