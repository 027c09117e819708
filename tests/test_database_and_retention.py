"""The database loader against the stored table's jobs, refused batches, and customer retention."""

import datetime as dt
import uuid

from saleslake import jobs


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_replace_equals_the_stored_table(spark, tiny_dir):
    assert rows(jobs.jdbc_replace_load(spark, tiny_dir)) == rows(jobs.replace_load(spark, tiny_dir))


def test_upserts_equal_the_stored_table(spark, tiny_dir):
    assert rows(jobs.jdbc_upsert(spark, tiny_dir)) == rows(jobs.load_sales(spark, tiny_dir))


def test_regional_restatements_add_up(spark, tiny_dir):
    total = {r.reporting_month: r.revenue_change for r in jobs.restated_months(spark, tiny_dir).collect()}
    regions = {}
    for r in jobs.restated_months_by_region(spark, tiny_dir).collect():
        regions[r.reporting_month] = regions.get(r.reporting_month, 0) + r.revenue_change
    assert {m: v for m, v in regions.items() if v} == {m: v for m, v in total.items() if v}
