"""Distinct customers and orders per period, country and channel against plain sets."""

import itertools
import os
from collections import defaultdict

from saleslake import jobs


def plain(rows):
    want = defaultdict(lambda: (set(), set()))
    for r in rows:
        day = r["transaction_timestamp"] and r["transaction_timestamp"].date().replace(day=1)
        quarter = day and day.replace(month=(day.month - 1) // 3 * 3 + 1)
        periods = [("month", day), ("quarter", quarter), ("year", day and day.replace(month=1)), ("all", None)]
        places = itertools.product([(True, None), (False, r["customer_country"])], [(True, None), (False, r["sales_channel"])])
        for period, (country, channel) in itertools.product(periods, list(places)):
            customers, orders = want[(*period, *country, *channel)]
            customers.add(r["customer_full_name"])
            orders.add(r["order_id"])
    return {key: tuple(len(names - {None}) for names in found) for key, found in want.items()}


def test_reach_of_the_export(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    got = jobs.customer_reach(spark, tables).collect()
    want = plain(jobs.clean_transactions(spark, tables).collect())
    assert {tuple(r)[:6]: tuple(r)[6:] for r in got} == want and len(got) == len(want)
