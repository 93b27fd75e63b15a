-- Each product's price on a sale against its last earlier sale.
WITH s AS (
  SELECT NroVenda, CODPRODUTO, max(DataVenda) AS DataVenda, CAST(sum(UNI) AS DECIMAL(38,3)) AS units,
         CAST(sum(VALOR) AS DOUBLE) / CAST(sum(UNI) AS DOUBLE) AS price
  FROM ({{_sales_fact_rows}}) f WHERE CODPRODUTO IS NOT NULL
  GROUP BY NroVenda, CODPRODUTO HAVING sum(UNI) > 0 AND sum(VALOR) > 0
), p AS (
  SELECT *, lag(NroVenda) OVER w AS last_sale, lag(price) OVER w AS last_price
  FROM s WINDOW w AS (PARTITION BY CODPRODUTO ORDER BY DataVenda, NroVenda)
)
SELECT *, round(100 * (price - last_price) / last_price, 5) AS change_pct,
       round(CASE WHEN price < last_price THEN (last_price - price) * CAST(units AS DOUBLE)
                  WHEN last_price IS NOT NULL THEN 0 END, 5) AS lost_value
FROM p
