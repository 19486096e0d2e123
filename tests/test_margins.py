"""Daily margins at the prices of the time."""

import pytest

from clickwell.plans import margins
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_margins_match_sql(spark, data_root, folder):
    report = margins.daily_margin_report(spark, f"{data_root}/{folder}")
    assert_same(report, f"{data_root}/{folder}", margins.DAILY_MARGIN_SQL)
    assert report.where("revenue > 0").count() > 0
