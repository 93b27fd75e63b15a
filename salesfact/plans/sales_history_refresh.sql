-- Distinct fact rows of 2023-01-01..2024-06-30.
SELECT * FROM (SELECT DISTINCT * EXCLUDE (line_no, raw_rows) FROM ({{_sales_fact_rows}}) f) d WHERE DataVenda BETWEEN DATE '2023-01-01' AND DATE '2024-06-30'
