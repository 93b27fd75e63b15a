-- Whether each invoice has an issued fiscal number.
SELECT NF01SEQUENCIA, NF01NF, CASE WHEN NF01NF > 1 THEN 'SIM' ELSE 'NAO' END AS StatusNota FROM invoice_headers
