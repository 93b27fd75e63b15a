-- Discount as a percentage of goods net of returns.
SELECT NF01SEQUENCIA, CASE WHEN d <= 0 THEN 0.0 ELSE d * 100 END AS PercentualDescontos
FROM (SELECT NF01SEQUENCIA,
             CAST(coalesce(NF01VLRDESCONTO, 0) AS DOUBLE)
             / nullif(CAST(coalesce(NF01PRODUTOSPEDIDO, 0) - coalesce(NF01TOTMERCDEVOLVIDAS, 0) AS DOUBLE), 0) AS d
      FROM invoice_headers) t
