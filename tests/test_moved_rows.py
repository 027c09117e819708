"""How often jobs over the transaction export read, move and gather its lines, which decides how large it can be."""

from saleslake import jobs
from saleslake.operators.transactions import clean_transactions_frame, latest_versions
from saleslake.plans.purchases import recommendations_frame


def plan_of(frame):
    return frame._jdf.queryExecution().sparkPlan().toString(), frame._jdf.queryExecution().executedPlan().toString()


def test_latest_versions_move_lines_once(spark, tiny_dir):
    feed = jobs.table(spark, tiny_dir, "txn_feed")
    got = jobs.latest_transactions(spark, tiny_dir)
    assert plan_of(got)[1].count("Exchange hashpartitioning") == 1
    want = latest_versions(clean_transactions_frame(feed))
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_cleaned_lines_move_once(spark, tiny_dir):
    assert plan_of(jobs.clean_transactions(spark, tiny_dir))[1].count("Exchange hashpartitioning") == 1


def test_baskets_are_joined_by_sorting(spark):
    rows = [(f"c{i}", f"p{p}") for i in range(30) for p in (i % 5, i % 7)]  # made-up purchases
    frame = recommendations_frame(spark.createDataFrame(rows, "customer_full_name string, product_name string"))
    assert plan_of(frame)[0].count("SortMergeJoin") == 2
    assert frame.count() > 0
