"""Physical plans: filters and projections reach the scan, shuffles are the ones intended."""

import os

from lakestage.plans import ledger, receivables, reconciliation, statements
from lakestage.sinks.overwrite import overwrite


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_ledger_filters_are_pushed_and_columns_pruned(spark, sf):
    text = formatted(ledger.run_trial_balance(spark, sf))
    assert "PushedFilters: [IsNotNull(rrcty), IsNotNull(rldnr), EqualTo(rrcty,0), EqualTo(rldnr,0L)]" in text
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "tsl01" not in read and "rbusa" not in read and "hsl16" in read


def test_reconciliation_is_one_shuffle(spark, sf):
    df = reconciliation.run_reconcile_receivables_with_lake(spark, sf)
    text = formatted(df)
    exchanges = [line for line in text.splitlines() if line.startswith("(") and ") Exchange" in line]
    assert len(exchanges) == 1
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_latest_version_reports_read_only_needed_columns(spark, sf):
    text = formatted(receivables.run_receivables_aging(spark, sf))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "sgtxt" not in read and "kunnr" not in read and "zfbdt" in read


def test_top_customers_limit_each_company_before_the_shuffle(spark, sf):
    assert "WindowGroupLimit" in plan(receivables.run_top_customers_by_open_amount(spark, sf)) or \
        "WindowGroupLimit" in formatted(receivables.run_top_customers_by_open_amount(spark, sf))


def test_no_python_in_report_plans(spark, sf):
    for job in (ledger.run_trial_balance, receivables.run_receivables_aging, statements.run_fs_item_account_assignment,
                reconciliation.run_reconcile_two_way_counts):
        text = formatted(job(spark, sf))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__


def test_lookup_join_is_broadcast(spark, sf):
    assert "BroadcastHashJoin" in formatted(ledger.run_decode_business_units(spark, sf))


def test_partition_filters_prune_partitions(spark, sf, tmp_path):
    target = str(tmp_path / "items")
    overwrite(spark.read.parquet(os.path.join(sf, "receivable_items.parquet")), target, partition_by=["gjahr"])
    df = spark.read.parquet(target).where("gjahr = 2026").select("bukrs")
    text = formatted(df)
    assert "PartitionFilters: [isnotnull(gjahr" in text and "(gjahr" in text
    from pyspark.sql import functions as F

    read = {r.f for r in df.select(F.col("_metadata.file_path").alias("f")).distinct().collect()}
    assert read and all("gjahr=2026" in f for f in read)


def _read_only_jobs():
    from lakestage.plans import ledger, receivables, reconciliation, statements

    for module in (ledger, receivables, reconciliation, statements):
        for name in sorted(dir(module)):
            if name.startswith("run_"):
                yield getattr(module, name)


def test_no_nested_loop_or_cartesian_joins(spark, sf):
    # These reports show every item or version for every company or account.
    products = {"run_unassigned_accounts", "run_fs_statement_rollup", "run_income_statement_by_company"}
    for job in _read_only_jobs():
        nodes = [line for line in formatted(job(spark, sf)).splitlines() if line.startswith("(")]
        found = sum("BroadcastNestedLoopJoin" in n or "CartesianProduct" in n for n in nodes)
        assert found == (job.__name__ in products), job.__name__


def test_broadcast_bound_is_a_session_setting(spark, sf):
    from lakestage.operators.sizing import is_small

    units = spark.read.parquet(os.path.join(sf, "units.parquet"))
    assert is_small(units)
    spark.conf.set("spark.lakestage.broadcastRows", "10")
    try:
        assert not is_small(units)
    finally:
        spark.conf.unset("spark.lakestage.broadcastRows")


def test_latest_version_and_reconciliation_aggregate_before_the_shuffle(spark, sf):
    for job, function in ((receivables.run_receivables_aging, "partial_max"),
                          (reconciliation.run_reconcile_two_way_counts, "partial_sum")):
        text = formatted(job(spark, sf))
        nodes = [line for line in text.splitlines() if line.startswith("(")]
        first_exchange = next(i for i, line in enumerate(nodes) if ") Exchange" in line)
        before = "\n".join(text.split(nodes[first_exchange])[0].splitlines())
        assert function in before, job.__name__
