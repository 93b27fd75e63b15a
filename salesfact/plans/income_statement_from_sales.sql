-- Monthly income statement from sales, unit costs and categorised expenses, with yearly
-- totals and shares of net revenue.
WITH f AS ({{_sales_fact_rows}}),
s AS (SELECT ANOVENDA AS y, MESVENDA AS m, sum(VALOR) AS gross, sum(ValorICMSST + ValorIPI) AS tax
      FROM f GROUP BY ALL),
c AS (SELECT ANOVENDA AS y, MESVENDA AS m, coalesce(sum(cost), 0) AS cogs FROM ({{cost_of_goods}}) g GROUP BY ALL),
e AS (SELECT year AS y, month AS m,
             sum(amount) FILTER (WHERE CONTA_CAT = 'ADMINISTRATIVO') AS adm,
             sum(amount) FILTER (WHERE CONTA_CAT = 'MARKETING') AS mkt,
             sum(amount) FILTER (WHERE CONTA_CAT = 'VENDAS') AS sell
      FROM ({{expenses_by_category}}) x WHERE year IS NOT NULL GROUP BY ALL),
months AS (SELECT y, m FROM s UNION SELECT y, m FROM e),
w AS (SELECT months.y, months.m, coalesce(gross, 0) AS gross, coalesce(tax, 0) AS tax,
             coalesce(cogs, 0) AS cogs, coalesce(adm, 0) AS adm, coalesce(mkt, 0) AS mkt,
             coalesce(sell, 0) AS sell
      FROM months LEFT JOIN s USING (y, m) LEFT JOIN c USING (y, m) LEFT JOIN e USING (y, m)),
l AS (SELECT y, m, item, CAST(amount AS DECIMAL(38,5)) AS amount FROM w, LATERAL (VALUES
        ('RECEITA BRUTA', CAST(gross AS DECIMAL(38,5))), ('IMPOSTO', CAST(tax AS DECIMAL(38,5))),
        ('RECEITA LIQUIDA', CAST(gross - tax AS DECIMAL(38,5))), ('CPV', CAST(cogs AS DECIMAL(38,5))),
        ('MARGEM CONTRIBUICAO', CAST(gross - tax - cogs AS DECIMAL(38,5))),
        ('ADMINISTRATIVO', CAST(adm AS DECIMAL(38,5))), ('MARKETING', CAST(mkt AS DECIMAL(38,5))),
        ('VENDAS', CAST(sell AS DECIMAL(38,5))),
        ('LUCRO OPERACIONAL', CAST(gross - tax - cogs - adm - mkt - sell AS DECIMAL(38,5)))) v(item, amount)),
t AS (SELECT y, CAST(m AS VARCHAR) AS period, item, amount FROM l
      UNION ALL SELECT y, 'total', item, sum(amount) FROM l GROUP BY y, item),
n AS (SELECT y, period, amount AS net FROM t WHERE item = 'RECEITA LIQUIDA')
SELECT CAST(t.y AS INTEGER) AS year, t.period, t.item, CAST(t.amount AS DECIMAL(38,5)) AS amount,
       CASE WHEN t.item IN ('RECEITA BRUTA', 'IMPOSTO') THEN NULL
            ELSE CAST(t.amount * 100 AS DOUBLE) / nullif(CAST(n.net AS DOUBLE), 0) END AS pct
FROM t JOIN n ON t.y = n.y AND t.period = n.period
