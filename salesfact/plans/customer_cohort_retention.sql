-- Retention by first-purchase month.
WITH a AS (SELECT DISTINCT CodCliente, ANOVENDA * 12 + MESVENDA - 1 AS mi FROM ({{_sales_fact_rows}}) f WHERE CodCliente IS NOT NULL),
     c AS (SELECT CodCliente, mi, min(mi) OVER (PARTITION BY CodCliente) AS first_mi FROM a),
     g AS (SELECT first_mi, mi - first_mi AS months_since, count(*) AS customers FROM c GROUP BY ALL)
SELECT printf('%04d-%02d', first_mi // 12, first_mi % 12 + 1) AS cohort, CAST(months_since AS INTEGER) AS months_since,
       customers, sum(CASE WHEN months_since = 0 THEN customers END) OVER (PARTITION BY first_mi) AS cohort_size,
       customers / sum(CASE WHEN months_since = 0 THEN customers END) OVER (PARTITION BY first_mi) AS rate
FROM g
