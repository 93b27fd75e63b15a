-- Recency, frequency and monetary scores 1..5 as of 2025-01-01.
WITH p AS (SELECT CodCliente, CAST(DATE '2025-01-01' - max(DataVenda) AS INTEGER) AS recency_days,
                  count(DISTINCT NroVenda) AS frequency, CAST(sum(VALOR) AS DECIMAL(38,5)) AS monetary
           FROM ({{_sales_fact_rows}}) f WHERE CodCliente IS NOT NULL GROUP BY CodCliente),
     n AS (SELECT count(*) AS n FROM p)
SELECT CodCliente, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, CodCliente) - 1) / n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, CodCliente) - 1) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary, CodCliente) - 1) / n) AS INTEGER) AS m_score
FROM p, n
