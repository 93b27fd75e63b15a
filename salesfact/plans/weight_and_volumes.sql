-- Weight and volumes per raw line from product factors (missing factor counts as 1).
SELECT l.NF01SEQUENCIA, l.NF02SEQUENCIA,
       CAST(l.NF02QTDE AS DOUBLE) / nullif(CAST(coalesce(p.PAPESO_VOLUME, 1) AS DOUBLE), 0) AS PesoLiquido,
       CAST(l.NF02QTDE AS DOUBLE) / nullif(CAST(coalesce(p.PAQTDE_VOLUMES, 1) AS DOUBLE), 0) AS QtdeVolumes
FROM invoice_lines l LEFT JOIN finished_products p ON l.PACODIGO = p.PACODIGO
