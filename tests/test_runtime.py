"""Size-checked broadcasts and the command-line runner."""

import os

from salesfact import __main__ as cli
from salesfact.operators.joins import bounded_broadcast


def _join_plan(spark, small_rows: int, bound: int) -> str:
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(small_rows).withColumnRenamed("id", "k")
    joined = big.join(bounded_broadcast(small, bound), "k")
    return joined._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_under_the_bound(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    old_aqe = spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _join_plan(spark, 10, 100)
        assert "BroadcastHashJoin" not in _join_plan(spark, 200, 100)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        if old_aqe is None:
            spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        else:
            spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", old_aqe)


def test_cli_lists_and_runs_a_job(spark, data_root, tmp_path, capsys):
    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "sales_extract" in listed and "sales_by_rep_month" in listed
    out = str(tmp_path / "rep_month")
    assert cli.main(["sales_by_rep_month", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
