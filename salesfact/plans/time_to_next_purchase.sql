-- Share of waits between purchase days that last longer than so many days, open waits included.
WITH f AS (SELECT CodCliente, DataVenda FROM ({{_sales_fact_rows}}) r),
     d AS (SELECT DISTINCT * FROM f WHERE CodCliente <> 1),
     n AS (SELECT *, lead(DataVenda) OVER (PARTITION BY CodCliente ORDER BY DataVenda) AS next FROM d),
     w AS (SELECT coalesce(next, (SELECT max(DataVenda) FROM f)) - DataVenda AS days, next IS NOT NULL AS ended FROM n),
     e AS (SELECT days, count(*) AS returned, (SELECT count(*) FROM w o WHERE o.days >= w.days) AS at_risk
           FROM w WHERE ended GROUP BY days)
SELECT CAST(days AS INTEGER) AS days, at_risk, returned,
       (SELECT product(1 - i.returned / i.at_risk) FROM e i WHERE i.days <= e.days) AS still_away
FROM e
