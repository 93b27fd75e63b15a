-- Registrations linked by tax id, or by phone and a name within two errors; links carry over.
WITH RECURSIVE raw AS (
  SELECT 'erp' AS source, CLIENCODIGO AS code, CLIENNOME AS name, CLIENCNPJCPF AS tax,
         CLIENFONECOMERCIAL AS phone, CLIENFONECELULAR AS mobile FROM erp_customers WHERE CLIENCODIGO <> 1
  UNION ALL SELECT 'signup', CADASTRO, NOME, CNPJCPF, FONE, NULL FROM customer_signups
), r AS (
  SELECT source, code, row_number() OVER (ORDER BY source, code) AS id,
         nullif(regexp_replace(lower(strip_accents(name)), '\s', '', 'g'), '') AS name,
         nullif(regexp_extract(regexp_replace(tax, '[^0-9]', '', 'g'), '^0*([1-9][0-9]{7,})$', 1), '') AS tax,
         nullif(regexp_extract(regexp_replace(phone, '[^0-9]', '', 'g'), '^0*([1-9][0-9]{7,})$', 1), '') AS phone,
         nullif(regexp_extract(regexp_replace(mobile, '[^0-9]', '', 'g'), '^0*([1-9][0-9]{7,})$', 1), '') AS mobile
  FROM raw
), p AS (
  SELECT id, name, phone FROM r UNION SELECT id, name, mobile FROM r
), m AS (
  SELECT a.id AS a, b.id AS b FROM r a JOIN r b ON a.tax = b.tax
  UNION SELECT a.id, b.id FROM p a JOIN p b ON a.phone = b.phone WHERE levenshtein(a.name, b.name) <= 2
), c AS (
  SELECT id AS a, id AS b FROM r UNION SELECT c.a, m.b FROM c JOIN m ON c.b = m.a
), g AS (SELECT a, min(b) AS first, count(*) AS registrations FROM c GROUP BY a)
SELECT r.source, r.code, f.source AS first_source, f.code AS first_code, registrations
FROM g JOIN r ON r.id = g.a JOIN r f ON f.id = g.first WHERE registrations > 1
