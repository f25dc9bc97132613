import os

import pytest

from eventide.jobs import JOBS, run
from tests.builders import rows, write_tables


def test_run_writes_result_and_quarantine(spark, tmp_dir):
    d = write_tables(spark, os.path.join(tmp_dir, "in"), behavior_lines=["1,10,1,pv,1511658000", "broken"])
    out = os.path.join(tmp_dir, "out")
    run(spark, "hot_items", d, out)
    assert spark.read.parquet(f"{out}/hot_items").count() == 12
    assert rows(spark.read.parquet(f"{out}/hot_items_quarantine"), "line_id", "reason") == [(2, "too_few_fields")]
    with pytest.raises(Exception):
        run(spark, "hot_items", d, out)


def test_order_outcomes_are_routed_apart(spark, tmp_dir):
    d = write_tables(spark, os.path.join(tmp_dir, "in"),
                     order_events=[(1, 1, "create", 0), (2, 1, "pay", 10), (3, 2, "create", 0)])
    out = os.path.join(tmp_dir, "out")
    run(spark, "order_outcomes", d, out)
    assert rows(spark.read.parquet(f"{out}/order_outcomes/success"), "order_id") == [(1,)]
    assert rows(spark.read.parquet(f"{out}/order_outcomes/timeout"), "order_id") == [(2,)]


def test_every_job_has_a_description():
    assert all((fn.__doc__ or "").strip() for fn in JOBS.values())
