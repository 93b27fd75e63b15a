-- The sales fact over all dates, one row per kept invoice line, with line number and raw rows.
-- Text matching ignores case, accents and trailing spaces; x / nullif(y, 0) gives NULL for 0.
WITH h AS (
  SELECT * FROM invoice_headers
  WHERE lower(strip_accents(rtrim(NF01VENDAORCA))) <> 'condicional fechado'
), j AS (
  SELECT h.NF01SEQUENCIA, h.NF01NF, h.CLIENCODIGO, h.REPRCODIGO, h.CPCODIGO, h.NF01DATA,
         h.NF01ENTREGA, h.NF01DATASTATUS, h.NF01VENDAORCA, h.NF01PEDIDOVENDEDOR, h.NF01CLINOME,
         h.NF01CONFERIDO, h.NF01PLACA, h.NF01HORASAIDA, h.NF01HORASTATUS, h.NF01PRODUTOSPEDIDO,
         h.NF01VLRDESPESAS, h.NF01VLRFRETE, h.NF01VLRDESCONTO, h.NF01TOTMERCDEVOLVIDAS,
         h.NF01QTDEMERCDEVOLVIDAS,
         l.NF02SEQUENCIA, l.NF02VALOR, l.NF02QTDE, l.NF02VLRICMSST, l.NF02VALORIPI,
         c.CLIENNOME, c.CLIENFANTASIA, c.CLIENCNPJCPF, c.CLIENFONECOMERCIAL, c.CLIENFONECELULAR,
         c.CLIENENDERECO, c.CLIENENDERECONUMERO, c.CLIENCOMPLEMENTO, c.CLIENBAIRRO, c.CLIENCEP,
         c.CLIENUF, c.CLIENCIDADE, c.CLIENNASCIMENTO,
         p.PACODIGO AS CODPRODUTO, p.PADESCRICAO, p.PAPESO_VOLUME, p.PAQTDE_VOLUMES,
         r.REPRNOME
  FROM h
  LEFT JOIN invoice_lines l ON h.NF01SEQUENCIA = l.NF01SEQUENCIA
  JOIN erp_customers c ON h.CLIENCODIGO = c.CLIENCODIGO
  LEFT JOIN finished_products p ON l.PACODIGO = p.PACODIGO
  LEFT JOIN sales_reps r ON l.REPRCODIGO = r.REPRCODIGO
  WHERE l.NF02MARCAFIM IS NULL OR lower(strip_accents(rtrim(l.NF02MARCAFIM))) = 'nao'
)
SELECT
  CAST(any_value(CODPRODUTO) AS BIGINT) AS CODPRODUTO,
  any_value(PADESCRICAO) AS DESCPRODUTO,
  NF01SEQUENCIA AS NroVenda,
  any_value(NF01NF) AS CODNOTAFISCAL,
  CASE WHEN any_value(NF01NF) > 1 THEN 'SIM' ELSE 'NAO' END AS StatusNota,
  any_value(NF01PEDIDOVENDEDOR) AS PedidoVendedor,
  any_value(CLIENCODIGO) AS CodCliente,
  any_value(REPRCODIGO) AS CodVendedor,
  any_value(REPRNOME) AS NOMEVENDEDOR,
  any_value(NF01VENDAORCA) AS TIPOVENDA,
  any_value(NF01DATA) AS DataVenda,
  CAST(month(any_value(NF01DATA)) AS INTEGER) AS MESVENDA,
  CAST(year(any_value(NF01DATA)) AS INTEGER) AS ANOVENDA,
  any_value(NF01HORASAIDA) AS HoraVenda,
  any_value(NF01ENTREGA) AS DataEntrega,
  any_value(CLIENNASCIMENTO) AS NascimentoCliente,
  any_value(CLIENCNPJCPF) AS CNPJCPF,
  any_value(CLIENFONECOMERCIAL) AS FoneComercial,
  any_value(CLIENFONECELULAR) AS FoneCelular,
  any_value(CASE WHEN CLIENCODIGO = 1 AND coalesce(rtrim(NF01CLINOME), '') <> '' THEN NF01CLINOME
                 ELSE CLIENNOME END) AS NomeCliente,
  any_value(CASE WHEN coalesce(rtrim(CLIENFANTASIA), '') <> '' THEN CLIENFANTASIA
                 ELSE CLIENNOME END) AS NomeFantasia,
  any_value(CLIENENDERECO) AS Endereco,
  any_value(CLIENENDERECONUMERO) AS Numero,
  any_value(CLIENCOMPLEMENTO) AS Complemento,
  any_value(CLIENBAIRRO) AS Bairro,
  any_value(CLIENCEP) AS CEP,
  any_value(CLIENUF) AS UF,
  any_value(CLIENCIDADE) AS Cidade,
  any_value(NF01CONFERIDO) AS Status,
  any_value(NF01DATASTATUS) AS DataStatus,
  any_value(NF01HORASTATUS) AS HoraStatus,
  any_value(NF01PLACA) AS Placa,
  any_value(CPCODIGO) AS CodCondPagto,
  any_value(CAST(NF02QTDE AS DOUBLE) / nullif(CAST(coalesce(PAPESO_VOLUME, 1) AS DOUBLE), 0)) AS PesoLiquido,
  any_value(CAST(NF02QTDE AS DOUBLE) / nullif(CAST(coalesce(PAQTDE_VOLUMES, 1) AS DOUBLE), 0)) AS QtdeVolumes,
  CAST(sum(coalesce(NF02QTDE, 0)) AS DECIMAL(22,3)) AS UNI,
  CAST(any_value(coalesce(NF01QTDEMERCDEVOLVIDAS, 0)) AS DECIMAL(12,3)) AS QtdeTotalMercDevolvidasVenda,
  CAST(sum(coalesce(NF02VALOR, 0) * coalesce(NF02QTDE, 0)) AS DECIMAL(38,5)) AS VALOR,
  sum(CAST(coalesce(NF01VLRDESPESAS, 0) AS DOUBLE) / nullif(CAST(NF01PRODUTOSPEDIDO AS DOUBLE), 0)
      * CAST(coalesce(NF02VALOR, 0) * coalesce(NF02QTDE, 0) AS DOUBLE)) AS ValorDespesas,
  sum(CAST(coalesce(NF01VLRFRETE, 0) AS DOUBLE) / nullif(CAST(NF01PRODUTOSPEDIDO AS DOUBLE), 0)
      * CAST(coalesce(NF02VALOR, 0) * coalesce(NF02QTDE, 0) AS DOUBLE)) AS ValorFrete,
  CAST(sum(coalesce(NF02VLRICMSST, 0)) AS DECIMAL(25,2)) AS ValorICMSST,
  CAST(sum(coalesce(NF02VALORIPI, 0)) AS DECIMAL(25,2)) AS ValorIPI,
  any_value(CASE WHEN d <= 0 THEN 0 ELSE d * 100 END) AS PercentualDescontos,
  any_value(NF01DATA) AS DATA_ATUALIZACAO,
  NF02SEQUENCIA AS line_no,
  count(*) AS raw_rows
FROM (
  SELECT *, CAST(coalesce(NF01VLRDESCONTO, 0) AS DOUBLE)
            / nullif(CAST(coalesce(NF01PRODUTOSPEDIDO, 0) - coalesce(NF01TOTMERCDEVOLVIDAS, 0) AS DOUBLE), 0) AS d
  FROM j
) t
GROUP BY NF01SEQUENCIA, NF02SEQUENCIA
