"""Forecasts and depth tuning on made-up sales and the smallest tables."""

import datetime as dt
import os

import pytest

from sellerpulse.functions import calendar
from sellerpulse.session import new_run_folder
from sellerpulse.sources import lake


@pytest.fixture(scope="module")
def sales(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    return lake.read_orders(spark, root), lake.read_items(spark, root)


@pytest.mark.parametrize(("latest", "day"), [("2021-07-01", "2021-01-01"), ("2021-08-31", "2021-02-01"), ("2021-06-30", None)])
def test_latest_observed_snapshot(latest, day):
    found = calendar.latest_observed("2021-01-01", dt.datetime.fromisoformat(latest))
    assert found == (day and dt.date.fromisoformat(day))
