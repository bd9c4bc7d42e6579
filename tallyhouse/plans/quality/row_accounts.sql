-- The fate of one delivery's rows.
-- needs: verdicts
SELECT
    sizes.source, rows_read, rows_read - count(kept.source) AS rows_filtered,
    count(reason) AS rows_rejected, count(kept.source) - count(reason) AS rows_staged
FROM (
    SELECT 'turnout' AS source, count(*) AS rows_read FROM turnout_raw
    UNION ALL SELECT 'votes', count(*) FROM votes_raw
    UNION ALL SELECT 'crime', count(*) FROM crime_raw
    UNION ALL SELECT 'jobseekers', count(*) FROM jobseekers_raw
) AS sizes
LEFT JOIN verdicts AS kept ON kept.source = sizes.source
GROUP BY sizes.source, rows_read
