"""Small hand-made ERP tables covering the NULL, zero and unmatched-key branches.

All names and values are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

from salesfact import schemas
from salesfact.sources.tables import ErpTables


def _d(s):
    return dt.date.fromisoformat(s)


def _header(seq, nf, cli, rep, tipo, data, clinome, goods, desp, frete, desc, ret):
    row = {f.name: None for f in schemas.INVOICE_HEADERS.fields}
    row.update(NF01SEQUENCIA=seq, NF01NF=nf, CLIENCODIGO=cli, REPRCODIGO=rep, NF01VENDAORCA=tipo,
               NF01DATA=_d(data), NF01CLINOME=clinome,
               NF01PRODUTOSPEDIDO=None if goods is None else D(goods),
               NF01VLRDESPESAS=None if desp is None else D(desp),
               NF01VLRFRETE=None if frete is None else D(frete),
               NF01VLRDESCONTO=None if desc is None else D(desc),
               NF01TOTMERCDEVOLVIDAS=None if ret is None else D(ret),
               NF01GRAVACAO=dt.datetime.fromisoformat(data + "T10:00:00"))
    return tuple(row[f.name] for f in schemas.INVOICE_HEADERS.fields)


HEADERS = [
    _header(100, 500, 2, 7, "Venda", "2024-01-01", None, "200", "10", "20", "20", None),
    _header(101, 1, 1, 7, "Venda", "2024-01-31", "Balcão", "0", "5", "5", "5", None),
    _header(102, None, 3, 7, "Orçamento", "2024-01-10", "Ignorado", "50", None, "5", "5", "100"),
    _header(103, 501, 2, 7, "Venda", "2024-01-11", None, "5", "0", "0", "0", "0"),
    _header(104, 502, 2, 7, "CONDICIONAL FECHADO", "2024-01-12", None, "5", "0", "0", "0", "0"),
    _header(105, 503, 2, 7, None, "2024-01-13", None, "5", "0", "0", "0", "0"),
    _header(106, 504, 99, 7, "Venda", "2024-01-14", None, "5", "0", "0", "0", "0"),
    _header(107, 505, 2, 7, "Venda", "2024-02-01", None, "5", "0", "0", "0", "0"),
    _header(108, 506, 1, 8, "Venda", "2024-01-20", "", "20", "0", "4", "2", "20"),
]

LINES = [
    (100, 1, 10, 7, None, D("5"), D("10"), D("1.5"), None),
    (100, 2, 11, 8, "Não", D("50"), D("3"), None, D("2")),
    (100, 3, 10, 7, "Sim", D("5"), D("1"), None, None),
    (101, 1, 99, None, "NAO", None, D("2"), None, None),
    (103, 1, 10, 7, "Sim", D("5"), D("1"), None, None),
    (108, 1, 10, 8, None, D("5"), D("2"), None, None),
    (108, 2, 10, 8, None, D("5"), D("2"), None, None),
]


def _customer(code, name, fantasia):
    row = {f.name: None for f in schemas.ERP_CUSTOMERS.fields}
    row.update(CLIENCODIGO=code, CLIENNOME=name, CLIENFANTASIA=fantasia)
    return tuple(row[f.name] for f in schemas.ERP_CUSTOMERS.fields)


CUSTOMERS = [_customer(1, "Consumidor", None), _customer(2, "Loja Alfa", "Alfa"),
             _customer(3, "Comércio Beta", "")]
PRODUCTS = [(10, "Café", D("0.5"), D("10")), (11, "Caneca", None, D("0"))]
REPS = [(7, "Rep A"), (8, "Rep B")]

# Expected fact for 2024-01-01..2024-01-31, in output order.
EXPECTED = [
    # NroVenda, CODPRODUTO, StatusNota, CodVendedor, NOMEVENDEDOR, NomeCliente, NomeFantasia,
    # PesoLiquido, QtdeVolumes, UNI, VALOR, ValorDespesas, ValorFrete, ValorICMSST, ValorIPI, PercentualDescontos
    (100, 10, "SIM", 7, "Rep A", "Loja Alfa", "Alfa", 20.0, 1.0, 10, 50, 2.5, 5.0, 1.5, 0, 10.0),
    (100, 11, "SIM", 7, "Rep B", "Loja Alfa", "Alfa", 3.0, None, 3, 150, 7.5, 15.0, 0, 2, 10.0),
    (102, None, "NAO", 7, None, "Comércio Beta", "Comércio Beta", None, None, 0, 0, 0.0, 0.0, 0, 0, 0.0),
    (108, 10, "SIM", 8, "Rep B", "Consumidor", "Consumidor", 4.0, 0.2, 2, 10, 0.0, 2.0, 0, 0, None),
    (108, 10, "SIM", 8, "Rep B", "Consumidor", "Consumidor", 4.0, 0.2, 2, 10, 0.0, 2.0, 0, 0, None),
    (101, None, "NAO", 7, None, "Balcão", "Consumidor", 2.0, 2.0, 2, 0, None, None, 0, 0, None),
]
EXPECTED_COLUMNS = ["NroVenda", "CODPRODUTO", "StatusNota", "CodVendedor", "NOMEVENDEDOR", "NomeCliente",
                    "NomeFantasia", "PesoLiquido", "QtdeVolumes", "UNI", "VALOR", "ValorDespesas",
                    "ValorFrete", "ValorICMSST", "ValorIPI", "PercentualDescontos"]


def golden_tables(spark) -> ErpTables:
    return ErpTables(
        headers=spark.createDataFrame(HEADERS, schemas.INVOICE_HEADERS),
        lines=spark.createDataFrame(LINES, schemas.INVOICE_LINES),
        customers=spark.createDataFrame(CUSTOMERS, schemas.ERP_CUSTOMERS),
        products=spark.createDataFrame(PRODUCTS, schemas.FINISHED_PRODUCTS),
        reps=spark.createDataFrame(REPS, schemas.SALES_REPS),
    )
