-- needs: verdicts, follow_up_verdicts
SELECT *
FROM (SELECT 1 AS delivery, * FROM verdicts UNION ALL SELECT 2, * FROM follow_up_verdicts)
WHERE reason IS NOT NULL
