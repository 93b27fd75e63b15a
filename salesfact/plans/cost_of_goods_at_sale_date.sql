-- Units times the unit cost valid on the sale date, per product and month.
WITH c AS (
  SELECT CODPRODUTO AS code, DATAVIGENCIA AS since,
         TRY_CAST(replace(replace(trim(VALORCUSTO), '.', ''), ',', '.') AS DECIMAL(15,2)) AS unit_cost
  FROM dated_costs WHERE regexp_full_match(trim(VALORCUSTO), '([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]{1,2})?')
), f AS (
  SELECT r.*, (SELECT arg_max(unit_cost, since) FROM c WHERE code = r.CODPRODUTO AND since <= r.DataVenda) AS unit_cost
  FROM ({{_sales_fact_rows}}) r
)
SELECT ANOVENDA, MESVENDA, CODPRODUTO, CAST(sum(UNI) AS DECIMAL(38,3)) AS units,
       CAST(sum(UNI * unit_cost) AS DECIMAL(38,5)) AS cost,
       CAST(coalesce(sum(UNI) FILTER (unit_cost IS NULL), 0) AS DECIMAL(38,3)) AS unpriced_units
FROM f GROUP BY ALL
