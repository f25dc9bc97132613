"""Learned jobs: view forecasts, login attack scores, order timeout propensity and URL traffic
anomalies. Features and labels are built with DataFrame aggregations and window functions; the
models are Spark ML estimators (distributed training), and every score is computed by Spark.

Each job learns from a *training* period that ends at a cutoff and scores everything, so the
same function serves backtests (choose the cutoff) and production (the default cutoff).
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import floor_seconds
from eventide.operators.sequences import BUCKET, OWN, with_time_buckets
from eventide.operators.watermarks import plausible_end
from eventide.plans.clickstream import _views
from eventide.plans.logins import burst_alerts, is_status, logins
from eventide.plans.orders import is_action, order_events, outcomes
from eventide.plans.weblog import _requests

HOUR = 3600
DAY = 86400


# ---------------------------------------------------------------- item view forecast


def forecast_item_views(
    views: DataFrame,
    horizon: int = 24,
    min_views: int = 50,
    history_hours: int = 7 * 24,
    as_of: int | None = None,
    shrinkage: float = 200.0,
) -> DataFrame:
    """Hourly view forecasts for every item with ``min_views`` or more in the history, for ``horizon``
    hours after ``as_of`` (epoch seconds, on an hour; default: the hour after the last regular
    event).

    The model is level times daily profile: the level is the item's mean hourly views over the
    last 24 hours (a full day, so free of the daily cycle); the profile is the item's own
    hour-of-day shape over the history, shrunk toward the shape of all traffic in proportion to
    how few views the item has (``shrinkage`` views weigh as much as the global shape).

    Returns ``item_id, hour_start, horizon, forecast``.
    """
    if as_of is None:
        last = views.select(plausible_end(views)).first()[0]
        as_of = last - last % HOUR + HOUR
    start = F.lit(as_of)
    hist = views.where((F.col("sec") >= start - history_hours * HOUR) & (F.col("sec") < start)).select(
        "item_id", "sec", F.pmod(F.floor(F.col("sec") / HOUR), 24).cast("int").alias("hod"),
        (F.col("sec") >= start - 24 * HOUR).alias("recent"),
    )
    popular = hist.groupBy("item_id").agg(F.count(F.lit(1)).alias("total")).where(F.col("total") >= min_views)
    per_hod = hist.join(popular.select("item_id"), "item_id").groupBy("item_id", "hod").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("recent").alias("recent")
    )
    global_hod = hist.groupBy("hod").agg(F.count(F.lit(1)).alias("g"))
    global_share = global_hod.select("hod", (F.col("g") / hist.select(F.count(F.lit(1))).scalar()).alias("g_share"))
    item = per_hod.groupBy("item_id").agg(F.sum("n").alias("total"), F.sum("recent").alias("recent"))
    hours = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    grid = item.select("item_id", "total", "recent", hours).withColumn(
        "hod", F.pmod(F.floor((start + (F.col("horizon") - 1) * HOUR) / HOUR), 24).cast("int")
    )
    joined = grid.join(per_hod.select("item_id", "hod", "n"), ["item_id", "hod"], "left").join(
        F.broadcast(global_share), "hod", "left"
    )
    own_share = F.coalesce(F.col("n"), F.lit(0)) / F.col("total")
    weight = F.col("total") / (F.col("total") + F.lit(shrinkage))
    share = weight * own_share + (1 - weight) * F.coalesce(F.col("g_share"), F.lit(1 / 24))
    level = F.col("recent") / F.lit(24.0)
    return joined.select(
        "item_id",
        F.timestamp_seconds(start + (F.col("horizon") - 1) * HOUR).alias("hour_start"),
        F.col("horizon").cast("int").alias("horizon"),
        (level * share * 24).alias("forecast"),
    )


def item_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-24-hour hourly view forecasts for all items with 50 views or more in a week."""
    return forecast_item_views(_views(spark, data_dir))


# ---------------------------------------------------------------- login attack classifier


def account_hour_features(attempts: DataFrame) -> DataFrame:
    """Per account and UTC hour: attempts, failures, successes, failure ratio, distinct
    addresses overall and among failures, and the busiest second's failures."""
    per_second = attempts.groupBy("user_id", "time_s").agg(
        F.count(F.lit(1)).alias("_a"), F.count_if(is_status("error")).alias("_f")
    )
    busiest = per_second.groupBy("user_id", F.timestamp_seconds(floor_seconds(F.col("time_s"), HOUR)).alias("hour_start")).agg(
        F.max("_f").alias("peak_failures")
    )
    per_ip = attempts.groupBy(
        "user_id", F.timestamp_seconds(floor_seconds(F.col("time_s"), HOUR)).alias("hour_start"), "ip"
    ).agg(F.count(F.lit(1)).alias("_a"), F.count_if(is_status("error")).alias("_f"), F.count_if(is_status("success")).alias("_s"))
    hourly = per_ip.groupBy("user_id", "hour_start").agg(
        F.sum("_a").alias("attempts"),
        F.sum("_f").alias("failures"),
        F.sum("_s").alias("successes"),
        F.count_if(F.col("ip").isNotNull() & (F.col("ip") != "")).alias("ips"),
        F.count_if(F.col("ip").isNotNull() & (F.col("ip") != "") & (F.col("_f") > 0)).alias("failure_ips"),
    )
    return hourly.join(busiest, ["user_id", "hour_start"]).withColumn(
        "failure_ratio", F.col("failures") / F.col("attempts")
    )


LOGIN_FEATURES = ["attempts", "failures", "successes", "failure_ratio", "ips", "failure_ips", "peak_failures"]


def _log_features(df: DataFrame, names: list[str]) -> DataFrame:
    return df.select("*", *[F.log1p(F.col(n).cast("double")).alias(f"_x_{n}") for n in names])


def _logistic(features: list[str], label: str) -> Pipeline:
    assembler = VectorAssembler(inputCols=[f"_x_{n}" for n in features], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="_features", labelCol=label, probabilityCol="_prob",
                               rawPredictionCol="_rawpred", predictionCol="_pred", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, model])


def score_login_attacks(attempts: DataFrame, cutoff: int | None = None, threshold: float = 0.5) -> DataFrame:
    """Attack likelihood per account and hour.

    Labels come from past activity: an account-hour is a known attack when the flush-timer burst
    rule fired in it. A logistic regression over log-scaled activity features is trained on the
    hours before ``cutoff`` (default: 70% of the way through the regular span) and scores every
    account-hour, generalising the rule into a graded score that also ranks near-misses.

    Returns ``user_id, hour_start, attempts, failures, ips, attack_score, flagged, known_attack``.
    """
    features = account_hour_features(attempts)
    alerts = burst_alerts(attempts).select(
        "user_id", F.timestamp_seconds(floor_seconds(F.unix_seconds("flush_time") - 1, HOUR)).alias("hour_start")
    ).distinct().withColumn("_alert", F.lit(1.0))
    labelled = features.join(alerts, ["user_id", "hour_start"], "left").withColumn(
        "known_attack", F.coalesce(F.col("_alert"), F.lit(0.0))
    ).drop("_alert")
    data = _log_features(labelled, LOGIN_FEATURES).withColumn("_sec", F.unix_seconds("hour_start"))
    if cutoff is None:
        lo = data.select(F.percentile_approx("_sec", 0.01, 10_000)).first()[0]
        hi = data.select(F.percentile_approx("_sec", 0.99, 10_000)).first()[0]
        cutoff = int(lo + 0.7 * (hi - lo))
    model = _logistic(LOGIN_FEATURES, "known_attack").fit(data.where(F.col("_sec") < cutoff))
    scored = model.transform(data).withColumn("attack_score", vector_to_array("_prob")[1])
    return scored.select(
        "user_id", "hour_start", "attempts", "failures", "ips", "attack_score",
        (F.col("attack_score") >= threshold).alias("flagged"), (F.col("known_attack") > 0).alias("known_attack"),
    )


def login_attack_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack likelihood for every account and hour of login activity."""
    return score_login_attacks(logins(spark, data_dir))


# ---------------------------------------------------------------- order timeout propensity


ORDER_FEATURES = ["prior_events", "prior_views", "prior_creates", "prior_cancels", "hod_sin", "hod_cos", "dow_sin", "dow_cos"]


def creation_features(events: DataFrame, lookback: int = HOUR, bucket: int = 6 * HOUR) -> DataFrame:
    """Features known when an order is created: the order's events, views, creates and cancels
    in the ``lookback`` seconds before, and the time of day and week as cyclic values.

    Lookback counts run per (order, time bucket) with a halo of the previous bucket's last
    ``lookback`` seconds, so a busy order is spread over many tasks.
    """
    flagged = events.select(
        "seq", "order_id", "time_s",
        is_action("create").cast("int").alias("_create"),
        is_action("view").cast("int").alias("_view"),
        is_action("cancel").cast("int").alias("_cancel"),
    )
    placed = with_time_buckets(flagged, "time_s", max(bucket, lookback), lookback, "behind")
    w = Window.partitionBy("order_id", BUCKET).orderBy("time_s").rangeBetween(-lookback, -1)
    counted = placed.select(
        "seq", "order_id", "time_s", "_create", OWN,
        F.count(F.lit(1)).over(w).alias("prior_events"),
        F.coalesce(F.sum("_view").over(w), F.lit(0)).alias("prior_views"),
        F.coalesce(F.sum("_create").over(w), F.lit(0)).alias("prior_creates"),
        F.coalesce(F.sum("_cancel").over(w), F.lit(0)).alias("prior_cancels"),
    ).where(F.col(OWN) & (F.col("_create") == 1))
    hod = F.pmod(F.col("time_s"), DAY) / DAY * 2 * math.pi
    dow = F.pmod(F.col("time_s") + 4 * DAY, 7 * DAY) / (7 * DAY) * 2 * math.pi
    return counted.select(
        F.col("seq").alias("create_seq"), "order_id", "time_s", "prior_events", "prior_views", "prior_creates",
        "prior_cancels", F.sin(hod).alias("hod_sin"), F.cos(hod).alias("hod_cos"),
        F.sin(dow).alias("dow_sin"), F.cos(dow).alias("dow_cos"),
    )


def score_order_timeouts(events: DataFrame, cutoff: int | None = None, within: int = 900) -> DataFrame:
    """Probability that a new order times out unpaid, from features known at creation.

    Trained with logistic regression on the outcomes of creates before ``cutoff`` (default: 70%
    of the way through the regular span) whose payment deadline lies inside the data, so orders
    still open at the end of input do not count as timeouts. Every create is scored.

    Returns ``order_id, create_seq, create_time, timeout_probability, predicted_timeout, code``.
    """
    feats = creation_features(events)
    labels = outcomes(events, within).select("create_seq", F.col("code").cast("double").alias("code"))
    data = feats.join(labels, "create_seq")
    for name in ["prior_events", "prior_views", "prior_creates", "prior_cancels"]:
        data = data.withColumn(f"_x_{name}", F.log1p(F.col(name).cast("double")))
    for name in ["hod_sin", "hod_cos", "dow_sin", "dow_cos"]:
        data = data.withColumn(f"_x_{name}", F.col(name))
    end = plausible_end(events.withColumnRenamed("time_s", "sec"))
    if cutoff is None:
        lo = events.select(F.percentile_approx("time_s", 0.01, 10_000)).first()[0]
        hi = events.select(F.percentile_approx("time_s", 0.99, 10_000)).first()[0]
        cutoff = int(lo + 0.7 * (hi - lo))
    train = data.where((F.col("time_s") < cutoff) & (F.col("time_s") + within <= end))
    model = _logistic(ORDER_FEATURES, "code").fit(train)
    scored = model.transform(data).withColumn("timeout_probability", vector_to_array("_prob")[1])
    return scored.select(
        "order_id", "create_seq", F.timestamp_seconds("time_s").alias("create_time"), "timeout_probability",
        (F.col("timeout_probability") >= 0.5).alias("predicted_timeout"), F.col("code").cast("int").alias("code"),
    )


def order_timeout_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeout probability for every order creation."""
    return score_order_timeouts(order_events(spark, data_dir))


# ---------------------------------------------------------------- URL traffic anomalies


def traffic_anomalies(
    requests: DataFrame, key: str = "url", window: int = 300, min_requests: int = 20, z_threshold: float = 4.0
) -> DataFrame:
    """Windows in which a key's requests depart sharply from its usual rate at that hour of day.

    The usual rate is learned per (key, hour of day) as the key's requests at that hour over all
    days, divided by the number of days and windows per hour, so windows without requests count
    as zeros without materialising them. A window is flagged when it has at least
    ``min_requests`` and lies ``z_threshold`` Poisson standard deviations above the usual rate.

    Returns ``window_start, <key>, requests, expected, z_score``.
    """
    counted = requests.select(
        key, floor_seconds(F.col("sec"), window).alias("_w"), F.pmod(F.floor(F.col("sec") / HOUR), 24).alias("hod"),
        F.floor(F.col("sec") / DAY).alias("_day"),
    )
    days = counted.select(F.count_distinct("_day")).scalar()
    per_window = counted.groupBy(key, "_w", "hod").agg(F.count(F.lit(1)).alias("requests"))
    usual = per_window.groupBy(key, "hod").agg(F.sum("requests").alias("_total")).withColumn(
        "expected", F.col("_total") / (days * (HOUR // window))
    )
    joined = per_window.join(usual, [key, "hod"])
    z = (F.col("requests") - F.col("expected")) / F.sqrt(F.col("expected") + 1)
    return joined.select(
        F.timestamp_seconds("_w").alias("window_start"), key, "requests", "expected", z.alias("z_score")
    ).where((F.col("requests") >= min_requests) & (F.col("z_score") >= z_threshold))


def url_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs whose 5-minute request counts spike far above their usual rate for the hour of day."""
    return traffic_anomalies(_requests(spark, data_dir))
