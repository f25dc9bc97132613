"""Physical plans of the batch jobs: no Python in the plan, no pairing of rows, single-partition
steps only over bounded data, and filters pushed into the Parquet scan."""

import contextlib
import inspect
import io
import os
import re

import pytest

from eventide.plans import clickstream, logins, models, orders, topic, weblog
from eventide.sources.tables import read_table
from tests.builders import rows, write_tables

# Jobs whose single-partition step handles a bounded table: a one-row total, the per-block
# maxima of the watermark scan, or a top-N list.
BOUNDED_SINGLE_PARTITION = {
    "heavy_hitter_items_approx", "late_rows", "item_view_forecast", "url_traffic_anomalies",
}
PYTHON_OPERATORS = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]


def _jobs():
    for module in (clickstream, weblog, logins, orders, topic, models):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                if name not in ("shared_ip_user_clusters", "logins", "order_events"):
                    yield name, fn


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name, fn", list(_jobs()), ids=[n for n, _ in _jobs()])
def test_batch_plan_shape(spark, data_root, name, fn):
    plan = _plan(fn(spark, os.path.join(data_root, "sf0.001")))
    for op in PYTHON_OPERATORS + ["CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert op not in plan, f"{name} plans {op}"
    if name not in BOUNDED_SINGLE_PARTITION:
        assert "SinglePartition" not in plan, f"{name} gathers rows into one partition"


def test_status_filter_reaches_the_scan(spark, data_root):
    plan = _plan(logins.event_filter(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,error)]" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(orders.duplicate_payments(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<order_id:bigint,action:string,time_s:bigint>" in plan
    plan = _plan(clickstream.hot_items(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<value:string>" in plan


@pytest.mark.parametrize("name, shuffles", [("user_sessions", 2), ("user_daily_activity", 1)])
def test_partitions_follow_the_input(spark, tmp_dir, name, shuffles):
    """A table read in more parts is dealt into more partitions, so that no task's share grows with it."""
    lines = [f"{k % 50},{k % 7},1,pv,{k * 600}" for k in range(1000)]
    small = write_tables(spark, f"{tmp_dir}/small", behavior_lines=lines)
    read_table(spark, small, "behavior_lines").repartition(32).write.parquet(f"{tmp_dir}/large/behavior_lines.parquet")
    found = [getattr(clickstream, name)(spark, folder) for folder in (small, f"{tmp_dir}/large")]
    few, many = [[int(n) for n in re.findall(r"(\d+)\), REPARTITION_BY_NUM", _plan(df))] for df in found]
    assert len(few) == len(many) == shuffles
    assert min(many) >= 4 * max(few)
    assert rows(found[0]) == rows(found[1])
