-- Each posting with the first rule it breaks (NULL when clean).
SELECT ID, CASE WHEN rn > 1 THEN 'repeat' WHEN COD IS NULL THEN 'null_account'
                WHEN known IS NULL THEN 'unknown_account' WHEN DATA IS NULL THEN 'null_date'
                WHEN VALOR IS NULL THEN 'null_amount' END AS reason
FROM (SELECT l.*, a.COD AS known,
             row_number() OVER (PARTITION BY l.ID, l.COD, l.DATA, l.VALOR, l.HISTORICO) AS rn
      FROM expense_ledger l LEFT JOIN chart_accounts a ON l.COD = a.COD) t
