"""Reach from stored sketches against exact counts, with batches added late and twice."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from eventide.plans.reach import add_category_summaries, category_reach

DAY = 86_400


def test_weekly_reach_of_small_and_large_categories(spark, tmp_dir):
    rng = random.Random(12)
    views = [(rng.randrange(20_000), 1, rng.randrange(12)) for _ in range(60_000)]
    views += [(rng.randrange(40), 2 + k % 300, rng.choice([0, 3, 9, 11])) for k in range(6_000)]
    lines = [(k, f"{user},5,{category},pv,{day * DAY + k % DAY}") for k, (user, category, day) in enumerate(views)]
    lines += [(len(lines), "bad"), (len(lines) + 1, "1,5,1,buy,5")]
    table = spark.createDataFrame(lines, "line_id bigint, value string")
    for batch in (2, 0, 1, 0):
        add_category_summaries(f"{tmp_dir}/table", str(batch), table.where(F.col("line_id") % 3 == batch))

    users, seen = defaultdict(list), {(category, day) for _, category, day in views}
    for user, category, day in views:
        for later in range(day, day + 7):
            if (category, later) in seen:
                users[category, later].append(user)
    got = category_reach(spark, f"{tmp_dir}/table").withColumn("day", F.unix_date("day")).collect()
    assert {(r.category_id, r.day): r.views_7d for r in got} == {key: len(found) for key, found in users.items()}
    assert all(abs(r.reach_7d / len(set(users[r.category_id, r.day])) - 1) < 0.05 for r in got)
