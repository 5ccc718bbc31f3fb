"""Results do not depend on the session's ANSI mode or time zone."""

import pytest

from orderlens import jobs


@pytest.fixture(scope="module")
def other(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.mark.parametrize(
    "name",
    ["silver_orders", "silver_customers", "typed_orders", "typed_customers", "preview_date_parsing", "cohort_behavior",
     "delay_histogram", "top_demand_cancelled_products", "supplier_constraints_new_customers"],
)
def test_same_rows_in_another_session(spark, other, odd, name):
    first = getattr(jobs, name)(spark, odd)
    second = getattr(jobs, name)(other, odd)
    keep = [c for c in first.columns if c != "ingestion_time"]
    a, b = first.select(keep), second.select(keep)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
