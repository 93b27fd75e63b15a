-- Returned quantity per invoice, missing as zero.
SELECT NF01SEQUENCIA, CAST(coalesce(NF01QTDEMERCDEVOLVIDAS, 0) AS DECIMAL(12,3)) AS QtdeTotalMercDevolvidasVenda
FROM invoice_headers
