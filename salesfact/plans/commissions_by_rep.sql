-- Commission per rep and month of its date.
SELECT CODVENDEDOR, CAST(year(DATA) AS INTEGER) AS year, CAST(month(DATA) AS INTEGER) AS month,
       CAST(sum(VALORCOMISSAO) AS DECIMAL(25,2)) AS amount, count(*) AS entries
FROM commissions GROUP BY ALL
