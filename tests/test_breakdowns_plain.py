"""Country, product and customer breakdowns against plain sums over the cleaned export."""

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from saleslake import jobs


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def earning(spark, tables):
    return [r for r in jobs.clean_transactions(spark, tables).collect() if r["revenue"] is not None]


def grouped(rows, column):
    groups = defaultdict(list)
    for r in rows:
        groups[r[column], r["currency_code"]].append(r)
    return groups


def revenue(rows):
    return sum(r["revenue"] for r in rows)


def orders(rows):
    return len({r["order_id"] for r in rows} - {None})


def test_countries(spark, tables, earning):
    groups, want = grouped(earning, "customer_country"), {}
    for (country, currency), rows in groups.items():
        peers = [revenue(x) for (_, c), x in groups.items() if c == currency]
        share = (revenue(rows) * 100 / sum(peers)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        want[country, currency] = (revenue(rows), len(rows), orders(rows), share, 1 + sum(p > revenue(rows) for p in peers))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.revenue_by_country(spark, tables).collect()} == want


def test_catalogue_products(spark, tables, earning):
    groups, want = grouped(earning, "product_name"), {}
    for (product, currency), rows in groups.items():
        above = {revenue(x) for (_, c), x in groups.items() if c == currency and revenue(x) > revenue(rows)}
        want[product, currency] = (revenue(rows), sum(r["quantity"] or 0 for r in rows), len(rows), 1 + len(above))
    got = jobs.revenue_by_catalog_product(spark, tables).collect()
    assert {(r["product_name"], r["currency_code"]): (r["revenue"], r["units"], r["transactions"], r["revenue_rank"])
            for r in got} == want


def test_customers(spark, tables, earning):
    want = {}
    for (name, currency), rows in grouped(earning, "customer_full_name").items():
        if name is not None:
            spend = revenue(rows)
            last = max((r["transaction_timestamp"] for r in rows if r["transaction_timestamp"]), default=None)
            want[name, currency] = (spend, orders(rows), len(rows), last and last.date(),
                                    "low" if spend < 500 else "mid" if spend < 5000 else "high")
    got = {(r["customer_full_name"], r["currency_code"]): (r["spend"], r["orders"], r["transactions"], r["last_purchase"], r["band"])
           for r in jobs.customer_segments(spark, tables).collect()}
    assert got == want
    best = defaultdict(list)
    for (name, currency), (spend, n, *_) in want.items():
        if currency is not None:
            best[currency].append((-spend, name, n))
    assert [tuple(r) for r in jobs.top_customers(spark, tables).collect()] == [
        (currency, k, name, -spend, n) for currency in sorted(best)
        for k, (spend, name, n) in enumerate(sorted(best[currency])[:10], 1)]
