"""Stored tables, resumable builds and database round trips on small inputs."""

import datetime as dt
import os
import uuid

import pytest

from helpers import rows
from sellerpulse.plans import abt as abt_plan
from sellerpulse.sources import tables


def derby():
    # An embedded in-memory database inside this JVM; no server is started.
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"


def test_resume_after_a_torn_write(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    o, i, s = abt_plan.read_inputs(spark, folder)
    path = scratch + "/abt"
    first = abt_plan.build_abt_resumable(o, i, s, path, "2021-01-01", "2022-12-01", batch_snapshots=4, max_batches=2)
    assert first == [f"2021-{m:02d}" for m in range(1, 9)]
    torn = abt_plan.build_abt(o, i, s, dates=["2021-09-01"]).limit(3)
    tables.sink_append(torn, path)
    abt_plan.build_abt_resumable(o, i, s, path, "2021-01-01", "2022-12-01", batch_snapshots=4)
    assert abt_plan.build_abt_resumable(o, i, s, path, "2021-01-01", "2022-12-01") == []
    assert rows(tables.table_scan(spark, path).collect()) == rows(abt_plan.build_abt(o, i, s).collect())


def test_rebuild_replaces_only_chosen_months(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    o, i, s = abt_plan.read_inputs(spark, folder)
    path = scratch + "/abt"
    abt_plan.append_abt(abt_plan.build_abt(o, i, s), path)
    before = {
        f: os.path.getmtime(os.path.join(path[len("file:"):] if path.startswith("file:") else path, f))
        for f in os.listdir(path[len("file:"):] if path.startswith("file:") else path)
        if f.startswith("snapshot_month=2021")
    }
    abt_plan.rebuild_months(o, i, s, path, "2022-06-01", "2022-09-01")
    abt_plan.rebuild_months(o, i, s, path, "2022-06-01", "2022-09-01")
    root = path[len("file:"):] if path.startswith("file:") else path
    after = {f: os.path.getmtime(os.path.join(root, f)) for f in before}
    assert before == after
    assert rows(tables.table_scan(spark, path).collect()) == rows(abt_plan.build_abt(o, i, s).collect())
