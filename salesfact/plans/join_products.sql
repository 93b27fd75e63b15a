-- Lines with product data from the product side.
SELECT l.NF01SEQUENCIA, l.NF02SEQUENCIA, l.PACODIGO AS line_product, p.PACODIGO AS CODPRODUTO,
       p.PADESCRICAO, p.PAPESO_VOLUME, p.PAQTDE_VOLUMES
FROM invoice_lines l LEFT JOIN finished_products p ON l.PACODIGO = p.PACODIGO
