-- Offending raw rows per table and rule.
WITH r(table_name, rule, bad_rows) AS (
  SELECT 'invoice_headers', 'null_customer', count(*) FILTER (WHERE CLIENCODIGO IS NULL) FROM invoice_headers
  UNION ALL SELECT 'invoice_headers', 'unknown_customer', count(*) FROM invoice_headers h
    WHERE CLIENCODIGO IS NOT NULL AND CLIENCODIGO NOT IN (SELECT CLIENCODIGO FROM erp_customers WHERE CLIENCODIGO IS NOT NULL)
  UNION ALL SELECT 'invoice_headers', 'unknown_rep', count(*) FROM invoice_headers
    WHERE REPRCODIGO IS NOT NULL AND REPRCODIGO NOT IN (SELECT REPRCODIGO FROM sales_reps WHERE REPRCODIGO IS NOT NULL)
  UNION ALL SELECT 'invoice_lines', 'orphan', count(*) FROM invoice_lines
    WHERE NF01SEQUENCIA NOT IN (SELECT NF01SEQUENCIA FROM invoice_headers)
  UNION ALL SELECT 'invoice_lines', 'repeated', (SELECT count(*) FROM invoice_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines))
  UNION ALL SELECT 'invoice_lines', 'null_product', count(*) FILTER (WHERE PACODIGO IS NULL) FROM invoice_lines
  UNION ALL SELECT 'invoice_lines', 'unknown_product', count(*) FROM invoice_lines
    WHERE PACODIGO IS NOT NULL AND PACODIGO NOT IN (SELECT PACODIGO FROM finished_products WHERE PACODIGO IS NOT NULL)
  UNION ALL SELECT 'invoice_lines', 'unknown_rep', count(*) FROM invoice_lines
    WHERE REPRCODIGO IS NOT NULL AND REPRCODIGO NOT IN (SELECT REPRCODIGO FROM sales_reps WHERE REPRCODIGO IS NOT NULL)
  UNION ALL SELECT 'erp_customers', 'null_key', count(*) FILTER (WHERE CLIENCODIGO IS NULL) FROM erp_customers
  UNION ALL SELECT 'erp_customers', 'duplicate_key', count(CLIENCODIGO) - count(DISTINCT CLIENCODIGO) FROM erp_customers
  UNION ALL SELECT 'finished_products', 'null_key', count(*) FILTER (WHERE PACODIGO IS NULL) FROM finished_products
  UNION ALL SELECT 'finished_products', 'duplicate_key', count(PACODIGO) - count(DISTINCT PACODIGO) FROM finished_products
  UNION ALL SELECT 'sales_reps', 'null_key', count(*) FILTER (WHERE REPRCODIGO IS NULL) FROM sales_reps
  UNION ALL SELECT 'sales_reps', 'duplicate_key', count(REPRCODIGO) - count(DISTINCT REPRCODIGO) FROM sales_reps)
SELECT table_name, rule, CAST(bad_rows AS BIGINT) AS bad_rows FROM r
