-- Month and year of each sale date.
SELECT NF01SEQUENCIA, CAST(month(NF01DATA) AS INTEGER) AS MESVENDA, CAST(year(NF01DATA) AS INTEGER) AS ANOVENDA
FROM invoice_headers
