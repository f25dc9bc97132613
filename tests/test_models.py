"""Learned jobs judged on held-out data or on planted patterns."""

import math
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from eventide.plans import clickstream, logins, models, orders
from tests.builders import write_tables


def test_forecast_beats_flat_level_on_held_out_day(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    views = clickstream._views(spark, d)
    as_of = 1772928000  # 2026-03-08 00:00 UTC: the last day is held out
    forecast = models.forecast_item_views(views, horizon=24, min_views=50, history_hours=6 * 24, as_of=as_of)
    actual = views.where((F.col("sec") >= as_of) & (F.col("sec") < as_of + 86400)).groupBy(
        "item_id", F.timestamp_seconds(F.col("sec") - F.pmod("sec", 3600)).alias("hour_start")
    ).agg(F.count("*").alias("actual"))
    joined = forecast.join(actual, ["item_id", "hour_start"], "left").fillna(0, ["actual"])
    level = joined.groupBy("item_id").agg(F.avg("forecast").alias("level"))
    scored = joined.join(level, "item_id").agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("level") - F.col("actual"))).alias("flat"),
    ).first()
    history = views.where((F.col("sec") >= as_of - 6 * 86400) & (F.col("sec") < as_of))
    popular = history.groupBy("item_id").count().where("count >= 50").count()
    assert popular > 10 and forecast.count() == 24 * popular
    assert scored["model"] < scored["flat"]


def test_attack_scores_rank_held_out_attacks(spark, data_root):
    attempts = logins.logins(spark, os.path.join(data_root, "sf0.01"))
    cutoff = int(attempts.select(F.percentile_approx("time_s", 0.6)).first()[0])
    scored = models.score_login_attacks(attempts, cutoff=cutoff)
    held_out = scored.where(F.unix_seconds("hour_start") >= cutoff).select(
        F.col("attack_score").alias("score"), F.col("known_attack").cast("double").alias("label")
    )
    assert held_out.where("label = 1").count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held_out)
    assert auc > 0.9


def test_timeout_propensity_is_calibrated_on_held_out_orders(spark, data_root):
    events = orders.order_events(spark, os.path.join(data_root, "sf0.01"))
    cutoff, end = (int(x) for x in events.select(F.percentile_approx("time_s", 0.6), F.percentile_approx("time_s", 0.99)).first())
    scored = models.score_order_timeouts(events, cutoff=cutoff)
    held = scored.where((F.unix_seconds("create_time") >= cutoff) & (F.unix_seconds("create_time") < end - 3600))
    stats = held.agg(
        F.avg("code").alias("rate"), F.avg("timeout_probability").alias("mean_p"), F.count("*").alias("n"),
        F.avg(-(F.col("code") * F.log("timeout_probability") + (1 - F.col("code")) * F.log(1 - F.col("timeout_probability")))).alias("loss"),
    ).first()
    base = -(stats["rate"] * math.log(stats["rate"]) + (1 - stats["rate"]) * math.log(1 - stats["rate"]))
    assert stats["n"] > 100
    assert abs(stats["mean_p"] - stats["rate"]) < 0.1
    assert stats["loss"] <= base * 1.02


def test_traffic_anomaly_flags_the_planted_spike(spark, tmp_dir):
    lines = []
    for window in range(2 * 24 * 12):
        start = 1431820800 + window * 300
        count = 200 if window == 300 else 10
        for i in range(count):
            t = start + (i * 7) % 300
            stamp = f"{(t // 86400 - 16572 + 17):02d}/05/2015:{t % 86400 // 3600:02d}:{t % 3600 // 60:02d}:{t % 60:02d}"
            lines.append(f"10.0.0.{i % 50} - - {stamp} +0000 GET /a")
    d = write_tables(spark, tmp_dir, access_log_lines=lines)
    from eventide.plans import weblog

    flagged = models.traffic_anomalies(weblog._requests(spark, d)).collect()
    assert [(r["url"], r["requests"]) for r in flagged] == [("/a", 200)]
    assert flagged[0]["window_start"].timestamp() == 1431820800 + 300 * 300
