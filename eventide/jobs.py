"""Named batch jobs, for running from the command line or a scheduler.

Every job is a function of ``(spark, data_dir)``: it reads the tables it needs from
``data_dir`` (``<table>.parquet``) and returns its result as a DataFrame. Jobs that parse raw
lines or records also have a quarantine of the inputs they set aside.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventide.plans import clickstream, journeys, logins, models, orders, reach, topic, weblog

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # clickstream
    "hot_items": clickstream.hot_items,
    "hot_items_report": clickstream.hot_items_report,
    "hot_categories": clickstream.hot_categories,
    "daily_top_items": clickstream.daily_top_items,
    "item_window_counts": clickstream.item_window_counts,
    "trending_items": clickstream.trending_items,
    "bot_users": clickstream.bot_users,
    "behavior_ingest": clickstream.behavior_ingest,
    "behavior_quarantine": clickstream.behavior_quarantine,
    "behavior_dedup": clickstream.behavior_dedup,
    "hourly_behavior_counts": clickstream.hourly_behavior_counts,
    "hourly_unique_visitors": clickstream.hourly_unique_visitors,
    "hourly_unique_visitors_approx": clickstream.hourly_unique_visitors_approx,
    "item_daily_funnel": clickstream.item_daily_funnel,
    "top_items_per_category_daily": clickstream.top_items_per_category_daily,
    "user_daily_activity": clickstream.user_daily_activity,
    "item_category_conflicts": clickstream.item_category_conflicts,
    "user_sessions": clickstream.user_sessions,
    "view_to_buy_conversions": clickstream.view_to_buy_conversions,
    "heavy_hitter_items_approx": clickstream.heavy_hitter_items_approx,
    "item_distinct_viewers_approx": clickstream.item_distinct_viewers_approx,
    "late_rows": clickstream.late_rows,
    "user_retention": clickstream.user_retention,
    "abandoned_carts": clickstream.abandoned_carts,
    "category_reach_weekly_approx": reach.category_reach_weekly_approx,
    "next_item_suggestions": journeys.next_item_suggestions,
    "user_recommendations": journeys.user_recommendations,
    # web access log
    "access_log_ingest": weblog.access_log_ingest,
    "access_log_quarantine": weblog.access_log_quarantine,
    "access_log_dedup": weblog.access_log_dedup,
    "hot_urls": weblog.hot_urls,
    "hot_urls_report": weblog.hot_urls_report,
    "hot_urls_approx": weblog.hot_urls_approx,
    "hot_ips": weblog.hot_ips,
    "daily_top_urls": weblog.daily_top_urls,
    "url_window_counts": weblog.url_window_counts,
    "url_method_hourly": weblog.url_method_hourly,
    "ip_request_bursts": weblog.ip_request_bursts,
    "failing_urls_daily": weblog.failing_urls_daily,
    "url_distinct_ips_approx": weblog.url_distinct_ips_approx,
    # topic
    "behavior_topic_ingest": topic.behavior_topic_ingest,
    "behavior_topic_quarantine": topic.behavior_topic_quarantine,
    "hot_items_from_topic": topic.hot_items_from_topic,
    "topic_delivery_lag": topic.topic_delivery_lag,
    "behavior_topic_publish": topic.behavior_topic_publish,
    # logins
    "event_filter": logins.event_filter,
    "login_burst_alerts": logins.login_burst_alerts,
    "login_consecutive_alerts": logins.login_consecutive_alerts,
    "login_failure_rolling_alerts": logins.login_failure_rolling_alerts,
    "login_fail_then_success": logins.login_fail_then_success,
    "login_hourly_outcomes": logins.login_hourly_outcomes,
    "user_login_ip_fanout": logins.user_login_ip_fanout,
    "login_events_dedup": logins.login_events_dedup,
    "ip_failure_spread": logins.ip_failure_spread,
    "shared_ip_user_clusters": logins.shared_ip_user_clusters,
    "purchases_after_login_attack": logins.purchases_after_login_attack,
    # orders
    "order_outcomes": orders.order_outcomes,
    "order_outcomes_hourly": orders.order_outcomes_hourly,
    "order_pay_delay_quantiles_approx": orders.order_pay_delay_quantiles_approx,
    "orphan_payments": orders.orphan_payments,
    "duplicate_payments": orders.duplicate_payments,
    "order_events_dedup": orders.order_events_dedup,
    # learned
    "item_view_forecast": models.item_view_forecast,
    "login_attack_classifier": models.login_attack_classifier,
    "order_timeout_propensity": models.order_timeout_propensity,
    "url_traffic_anomalies": models.url_traffic_anomalies,
}

# Jobs over raw inputs and the quarantine that keeps what they set aside.
QUARANTINES: dict[str, Job] = {
    "behavior": clickstream.behavior_quarantine,
    "access_log": weblog.access_log_quarantine,
    "topic": topic.behavior_topic_quarantine,
}
JOB_QUARANTINE = {
    **{name: "behavior" for name in [
        "hot_items", "hot_items_report", "hot_categories", "daily_top_items", "item_window_counts",
        "trending_items", "bot_users", "behavior_ingest", "hourly_behavior_counts", "hourly_unique_visitors",
        "hourly_unique_visitors_approx", "item_daily_funnel", "top_items_per_category_daily",
        "user_daily_activity", "item_category_conflicts", "user_sessions", "view_to_buy_conversions",
        "heavy_hitter_items_approx", "item_distinct_viewers_approx", "item_view_forecast", "user_retention",
        "abandoned_carts", "category_reach_weekly_approx", "next_item_suggestions", "user_recommendations", "purchases_after_login_attack"]},
    **{name: "access_log" for name in [
        "access_log_ingest", "hot_urls", "hot_urls_report", "hot_urls_approx", "hot_ips", "daily_top_urls",
        "url_window_counts", "url_method_hourly", "ip_request_bursts", "url_distinct_ips_approx",
        "url_traffic_anomalies", "failing_urls_daily"]},
    **{name: "topic" for name in ["behavior_topic_ingest", "hot_items_from_topic", "topic_delivery_lag"]},
}


def run(spark: SparkSession, name: str, data_dir: str, out_dir: str, mode: str = "errorifexists") -> None:
    """Write job ``name``'s result to ``<out_dir>/<name>`` and, for jobs over raw inputs, the
    inputs they set aside to ``<out_dir>/<name>_quarantine``."""
    if name == "order_outcomes":
        orders.write_outcomes(orders.order_outcomes(spark, data_dir), f"{out_dir}/{name}", mode)
    else:
        JOBS[name](spark, data_dir).write.mode(mode).parquet(f"{out_dir}/{name}")
    if name in JOB_QUARANTINE:
        QUARANTINES[JOB_QUARANTINE[name]](spark, data_dir).write.mode(mode).parquet(f"{out_dir}/{name}_quarantine")
