-- Value and invoices by dispatch hour (malformed times give NULL).
SELECT hour, count(DISTINCT NroVenda) AS invoices, CAST(sum(VALOR) AS DECIMAL(38,5)) AS value
FROM (SELECT *, CASE WHEN regexp_full_match(HoraVenda, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                     THEN CAST(substr(HoraVenda, 1, 2) AS INTEGER) END AS hour FROM ({{_sales_fact_rows}}) f) t
GROUP BY hour
