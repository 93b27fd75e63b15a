"""Declared schemas of the ERP tables, lookup files and the sales fact.

Every read uses one of these schemas, so a type change upstream fails the
read instead of silently changing results.  Money is ``decimal(15,2)``,
quantities ``decimal(12,3)`` and codes ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
QTY = T.DecimalType(12, 3)
CODE = T.LongType()
TEXT = T.StringType()
DATE = T.DateType()
INT = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INVOICE_HEADERS = _struct(
    ("NF01SEQUENCIA", CODE), ("NF01NF", CODE), ("CLIENCODIGO", CODE), ("REPRCODIGO", CODE),
    ("CPCODIGO", CODE), ("NF01DATA", DATE), ("NF01ENTREGA", DATE), ("NF01DATASTATUS", DATE),
    ("NF01VENDAORCA", TEXT), ("NF01PEDIDOVENDEDOR", TEXT), ("NF01CLINOME", TEXT),
    ("NF01CONFERIDO", TEXT), ("NF01PLACA", TEXT), ("NF01HORASAIDA", TEXT), ("NF01HORASTATUS", TEXT),
    ("NF01PRODUTOSPEDIDO", MONEY), ("NF01VLRDESPESAS", MONEY), ("NF01VLRFRETE", MONEY),
    ("NF01VLRDESCONTO", MONEY), ("NF01TOTMERCDEVOLVIDAS", MONEY), ("NF01QTDEMERCDEVOLVIDAS", QTY),
    ("NF01GRAVACAO", T.TimestampNTZType()),
)

INVOICE_LINES = _struct(
    ("NF01SEQUENCIA", CODE), ("NF02SEQUENCIA", CODE), ("PACODIGO", CODE), ("REPRCODIGO", CODE),
    ("NF02MARCAFIM", TEXT), ("NF02VALOR", MONEY), ("NF02QTDE", QTY), ("NF02VLRICMSST", MONEY),
    ("NF02VALORIPI", MONEY),
)

# Invoice lines with the time they were recorded, as they arrive one by one.
RECORDED_LINES = T.StructType(INVOICE_LINES.fields + [T.StructField("NF02GRAVACAO", T.TimestampNTZType(), True)])

ERP_CUSTOMERS = _struct(
    ("CLIENCODIGO", CODE), ("CLIENNOME", TEXT), ("CLIENFANTASIA", TEXT), ("CLIENCNPJCPF", TEXT),
    ("CLIENFONECOMERCIAL", TEXT), ("CLIENFONECELULAR", TEXT), ("CLIENENDERECO", TEXT),
    ("CLIENENDERECONUMERO", TEXT), ("CLIENCOMPLEMENTO", TEXT), ("CLIENBAIRRO", TEXT),
    ("CLIENCEP", TEXT), ("CLIENUF", TEXT), ("CLIENCIDADE", TEXT), ("CLIENNASCIMENTO", DATE),
)

FINISHED_PRODUCTS = _struct(
    ("PACODIGO", CODE), ("PADESCRICAO", TEXT), ("PAPESO_VOLUME", QTY), ("PAQTDE_VOLUMES", QTY),
)

SALES_REPS = _struct(("REPRCODIGO", CODE), ("REPRNOME", TEXT))

REP_GROUP_MAP = _struct(
    ("CODVENDEDOR", CODE), ("NOMEVENDEDOR", TEXT), ("COD_GRUPO", INT), ("DESC_GRUPO", TEXT),
)

REP_GROUPS = _struct(("CODGRUPO", INT), ("GRUPO", TEXT))

CHART_ACCOUNTS = _struct(("COD", CODE), ("CONTA", TEXT), ("COD_CAT", INT), ("CONTA_CAT", TEXT))

PRODUCT_COSTS = _struct(("CODPRODUTO", CODE), ("DESCPRODUTO", TEXT), ("VALORCUSTO", TEXT))

EXPENSE_LEDGER = _struct(
    ("ID", CODE), ("COD", CODE), ("DATA", DATE), ("VALOR", MONEY), ("HISTORICO", TEXT),
)

COMMISSIONS = _struct(
    ("ID", CODE), ("DATA", DATE), ("MES", INT), ("CODVENDEDOR", CODE), ("NOMEVENDEDOR", TEXT),
    ("VALORCOMISSAO", MONEY),
)

STATEMENT_FILES = _struct(("sheet_id", CODE), ("path", TEXT), ("line_no", INT), ("line", TEXT))

DATED_COSTS = _struct(("CODPRODUTO", CODE), ("DATAVIGENCIA", DATE), ("VALORCUSTO", TEXT))

CUSTOMER_SIGNUPS = _struct(
    ("CADASTRO", CODE), ("DATACADASTRO", DATE), ("NOME", TEXT), ("CNPJCPF", TEXT), ("FONE", TEXT),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "invoice_headers": INVOICE_HEADERS,
    "invoice_lines": INVOICE_LINES,
    "recorded_lines": RECORDED_LINES,
    "erp_customers": ERP_CUSTOMERS,
    "finished_products": FINISHED_PRODUCTS,
    "sales_reps": SALES_REPS,
    "rep_group_map": REP_GROUP_MAP,
    "rep_groups": REP_GROUPS,
    "chart_accounts": CHART_ACCOUNTS,
    "product_costs": PRODUCT_COSTS,
    "expense_ledger": EXPENSE_LEDGER,
    "commissions": COMMISSIONS,
    "statement_files": STATEMENT_FILES,
    "dated_costs": DATED_COSTS,
    "customer_signups": CUSTOMER_SIGNUPS,
}

# The 44 columns of the sales fact, in output order, with their types.
SALES_FACT = _struct(
    ("CODPRODUTO", CODE), ("DESCPRODUTO", TEXT), ("NroVenda", CODE), ("CODNOTAFISCAL", CODE),
    ("StatusNota", TEXT), ("PedidoVendedor", TEXT), ("CodCliente", CODE), ("CodVendedor", CODE),
    ("NOMEVENDEDOR", TEXT), ("TIPOVENDA", TEXT), ("DataVenda", DATE), ("MESVENDA", INT),
    ("ANOVENDA", INT), ("HoraVenda", TEXT), ("DataEntrega", DATE), ("NascimentoCliente", DATE),
    ("CNPJCPF", TEXT), ("FoneComercial", TEXT), ("FoneCelular", TEXT), ("NomeCliente", TEXT),
    ("NomeFantasia", TEXT), ("Endereco", TEXT), ("Numero", TEXT), ("Complemento", TEXT),
    ("Bairro", TEXT), ("CEP", TEXT), ("UF", TEXT), ("Cidade", TEXT), ("Status", TEXT),
    ("DataStatus", DATE), ("HoraStatus", TEXT), ("Placa", TEXT), ("CodCondPagto", CODE),
    ("PesoLiquido", T.DoubleType()), ("QtdeVolumes", T.DoubleType()), ("UNI", T.DecimalType(22, 3)),
    ("QtdeTotalMercDevolvidasVenda", QTY), ("VALOR", T.DecimalType(38, 5)),
    ("ValorDespesas", T.DoubleType()), ("ValorFrete", T.DoubleType()),
    ("ValorICMSST", T.DecimalType(25, 2)), ("ValorIPI", T.DecimalType(25, 2)),
    ("PercentualDescontos", T.DoubleType()), ("DATA_ATUALIZACAO", DATE),
)

SALES_FACT_COLUMNS: list[str] = SALES_FACT.fieldNames()

REFRESH_LOG = T.StructType([
    T.StructField("run", INT, True),
    T.StructField("refreshed_at", T.TimestampType(), True),
    T.StructField("ANOVENDA", INT, True),
    T.StructField("MESVENDA", INT, True),
    T.StructField("row_count", T.LongType(), True),
])
