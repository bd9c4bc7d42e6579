-- needs: row_accounts, follow_up_row_accounts
SELECT 1 AS delivery, * FROM row_accounts UNION ALL SELECT 2, * FROM follow_up_row_accounts
