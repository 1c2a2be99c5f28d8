from __future__ import annotations

import pytest

from ledgerlens.operators import breakdowns as B
from ledgerlens.plans import breakdown_jobs as J
from oracle import assert_same_rows

CASES = [
    (J.category_spend, B.CATEGORY_SPEND_SQL),
    (J.top_breakdown_channel, B.TOP_BREAKDOWN_CHANNEL_SQL),
    (J.top_categories_windows, B.TOP_CATEGORIES_WINDOWS_SQL),
    (J.top_merchants_windows, B.TOP_MERCHANTS_WINDOWS_SQL),
    (J.category_merchants, B.CATEGORY_MERCHANTS_SQL),
    (J.current_month_categories, B.CURRENT_MONTH_CATEGORIES_SQL),
    (J.headline_leaders, B.HEADLINE_LEADERS_SQL),
    (J.merchant_monthly_leaders, B.MERCHANT_MONTHLY_LEADERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, tables_dir_01, odd_dir, job, sql):
    for d in (tables_dir_01, odd_dir):
        assert_same_rows(job(spark, d), d, sql)


def test_null_category_stays_in_denominator(spark):
    import datetime as dt
    from decimal import Decimal

    df = spark.createDataFrame(
        [("u", dt.date(2024, 1, 1), "A", Decimal("-60.00")), ("u", dt.date(2024, 1, 2), None, Decimal("-40.00"))],
        "user_id string, posted_date date, category string, amount decimal(18,2)",
    )
    rows = B.category_spend(df).collect()
    assert len(rows) == 1
    assert rows[0].category == "A" and rows[0].share == pytest.approx(0.6)
