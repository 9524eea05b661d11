"""Plan shape: no Python in the reports, no cartesian products, aggregation before joins."""

from tallyframe.plans import approximate, quality, reports, spending
from tests.conftest import tables_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark):
    folder = tables_dir("sf0.001")
    for run in (reports.run_customer_summary, reports.run_age_gender_transaction_stats,
                reports.run_least_active_customers, spending.run_country_spend_summary,
                spending.run_daily_country_spend):
        plan = _plan(run(spark, folder))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan


def test_purchases_aggregated_before_the_join(spark):
    df = reports.run_customer_summary(spark, tables_dir("sf0.001"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.index("Join FullOuter")
    assert "Aggregate [cust_id" in text[join_at:]


def test_scan_reads_only_needed_columns(spark):
    df = reports.run_country_count_outliers(spark, tables_dir("sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<id:bigint,country_code:int>" in plan or "struct<id:bigint,country_code:int>" in plan


def test_purchases_are_read_once(spark):
    for run in (spending.run_items_per_purchase_distribution, spending.run_cohort_retention,
                spending.run_monthly_retention, spending.run_purchase_gap_stats, quality.run_late_purchases,
                approximate.run_approx_amount_quantiles, approximate.run_approx_heavy_hitters):
        plan = _plan(run(spark, tables_dir("sf0.001")))
        assert plan.count("purchases.parquet") == 1
        assert "InPandas" not in plan
