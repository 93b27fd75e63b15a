-- Headers recorded more than a day after the sale.
SELECT NF01SEQUENCIA, NF01DATA, NF01GRAVACAO, CAST(CAST(NF01GRAVACAO AS DATE) - NF01DATA AS INTEGER) AS lag_days
FROM invoice_headers WHERE CAST(NF01GRAVACAO AS DATE) - NF01DATA > 1
