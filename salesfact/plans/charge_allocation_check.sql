-- Spread freight and expenses per invoice against the header.
WITH a AS (SELECT NroVenda,
                  CASE WHEN count(ValorFrete) = count(*) THEN sum(ValorFrete) END AS freight_allocated,
                  CASE WHEN count(ValorDespesas) = count(*) THEN sum(ValorDespesas) END AS expenses_allocated
           FROM ({{_sales_fact_rows}}) f GROUP BY NroVenda)
SELECT a.NroVenda, CAST(coalesce(h.NF01VLRFRETE, 0) AS DECIMAL(15,2)) AS freight_header, freight_allocated,
       CAST(coalesce(h.NF01VLRDESPESAS, 0) AS DECIMAL(15,2)) AS expenses_header, expenses_allocated,
       coalesce(freight_allocated IS NOT NULL AND expenses_allocated IS NOT NULL
                AND abs(freight_allocated - CAST(coalesce(h.NF01VLRFRETE, 0) AS DOUBLE)) <= 0.01
                AND abs(expenses_allocated - CAST(coalesce(h.NF01VLRDESPESAS, 0) AS DOUBLE)) <= 0.01, false) AS balanced
FROM a JOIN invoice_headers h ON h.NF01SEQUENCIA = a.NroVenda
