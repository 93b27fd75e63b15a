"""Read the ERP and finance tables with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesfact.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table from ``tables_dir`` with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the
    declared schema only fixes types; Catalyst still projects what a plan uses.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class ErpTables:
    """The five ERP tables the sales fact is built from."""

    headers: DataFrame
    lines: DataFrame
    customers: DataFrame
    products: DataFrame
    reps: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "ErpTables":
        return cls(
            headers=read_table(spark, tables_dir, "invoice_headers"),
            lines=read_table(spark, tables_dir, "invoice_lines"),
            customers=read_table(spark, tables_dir, "erp_customers"),
            products=read_table(spark, tables_dir, "finished_products"),
            reps=read_table(spark, tables_dir, "sales_reps"),
        )
