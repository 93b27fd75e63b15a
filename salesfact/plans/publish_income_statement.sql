-- The lines of each year's formatted income statement: the periods' names, then nine items.
WITH s AS (SELECT *, coalesce(TRY_CAST(period AS INTEGER), 13) AS place FROM ({{income_statement_from_sales}}) i
           WHERE year IS NOT NULL),
items AS (SELECT unnest(['RECEITA BRUTA', 'IMPOSTO', 'RECEITA LIQUIDA', 'CPV', 'MARGEM CONTRIBUICAO',
                         'ADMINISTRATIVO', 'MARKETING', 'VENDAS', 'LUCRO OPERACIONAL']) AS item,
                 unnest(range(2, 11)) AS line_no),
r AS (SELECT year, item, place, round(amount, 0) AS whole, round(pct, 0) AS share,
             ['jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out', 'nov', 'dez', 'total'][place] AS name
      FROM s),
c AS (SELECT *, CASE WHEN whole < 0 THEN '-R$ ' ELSE 'R$ ' END
             || replace(format('{:,}', CAST(abs(whole) AS BIGINT)), ',', '.') AS money,
             coalesce(CAST(CAST(share AS BIGINT) AS VARCHAR) || '%', '') AS percent FROM r)
SELECT year, 1 AS line_no, ';' || string_agg(name || ';' || name || '(%)', ';' ORDER BY place) AS line
FROM c WHERE item = 'IMPOSTO' GROUP BY year
UNION ALL
SELECT year, CAST(line_no AS INTEGER), item || ';' || string_agg(
         CASE WHEN place = 13 AND line_no < 4 THEN money ELSE money || ';' || percent END, ';' ORDER BY place)
FROM c JOIN items USING (item) GROUP BY year, item, line_no
