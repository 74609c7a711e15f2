"""Reports for community managers: active members, engagement drivers and non-buyers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    lit,
    min_by,
    row_number,
    struct,
)

from patronlens.functions.columns import (
    alias_columns,
    safe_divide,
    grand_total,
    sum_columns,
)
from patronlens.functions.scoring import WINDOW_DAYS, event_name, kind_score
from patronlens.functions.times import truncate_to_month, start_of_day
from patronlens.operators.engagement import (
    count_member_events,
    score_members,
    aggregate_events,
    event_points,
    weighted_score,
    with_weights,
)
from patronlens.operators.events import count_entries, window_start
from patronlens.operators.joins import fits_broadcast, lookup_join
from patronlens.plans.inputs import read_buyers, read_community, read_members
from patronlens.settings import DEFAULT_SETTINGS, TenantSettings, resolve_reporting_date
from patronlens.sources import Catalog, Source

# 2 ** 14 registers give distinct counts a standard error below 1%.
HLL_LOG_REGISTERS = 14


def contest_entry_comments(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Count the member comments attributed to each contest entry in the scoring window.

    Exposes two ways that joining on id inflates scores: ``entry_rows`` above 1 fans out every
    comment, and ``also_post_rows`` counts comments on a post whose id collides with the entry's.
    """
    as_of = resolve_reporting_date(as_of)
    catalog = Catalog(spark, source)
    catalog.open(["contest_entries", "member_comments", "member_profiles"])
    comments = catalog.read(
        "member_comments", "profile_id", "external_type", "external_id", "created_at"
    )
    per_commenter = (
        comments.filter(
            (col("created_at") >= start_of_day(window_start(as_of)))
            & col("external_id").isNotNull()
        )
        .groupBy(col("external_id").alias("entry_id"), "profile_id")
        .agg(
            count("*").alias("comments"),
            count_if(col("external_type") == "POST").alias("on_posts"),
        )
    )
    members = read_members(catalog)
    aggregates = {
        "comment_rows": F.sum("comments"),
        "commenters": count("*"),
        "also_post_rows": F.sum("on_posts"),
    }
    per_entry = (
        lookup_join(per_commenter, members, ["profile_id"])
        .groupBy("entry_id")
        .agg(*alias_columns(aggregates))
    )
    entries = count_entries(catalog.read("contest_entries", "id")).join(
        per_entry, "entry_id", "left"
    )
    return entries.fillna(0, list(aggregates)).withColumn(
        "credited_events", expr("entry_rows * comment_rows")
    )


def engagement_drivers(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
) -> DataFrame:
    """Return each member's top-scoring event kind, with counts of event kinds and active days."""
    as_of = resolve_reporting_date(as_of)
    daily_events = read_community(Catalog(spark, source)).daily_events(
        since=window_start(as_of)
    )
    is_first_of_day = (
        row_number().over(
            Window.partitionBy("profile_id", "event_date").orderBy("kind")
        )
        == 1
    )
    event_counts = aggregate_events(
        daily_events.withColumn("first_of_day", is_first_of_day),
        as_of,
        new_days=count_if("first_of_day"),
        last_date=F.max("event_date"),
    )
    kind_scores = with_weights(event_counts, settings).withColumns(
        {"score": kind_score(event_points()), "name": event_name(col("kind"))}
    )
    return kind_scores.groupBy("profile_id").agg(
        count("*").alias("event_kinds"),
        F.sum("new_days").alias("active_days"),
        F.max("last_date").alias("last_event_date"),
        min_by("name", struct(-col("score"), "name")).alias("top_event_name"),
        F.max("score").alias("top_score"),
        safe_divide(F.max("score"), weighted_score()).alias("top_share"),
    )


def event_kind_summary(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
) -> DataFrame:
    """Return member and customer counts per event kind, with its share of the total engagement score."""
    as_of = resolve_reporting_date(as_of)
    catalog = Catalog(spark, source)
    event_counts = with_weights(
        count_member_events(read_community(catalog), as_of), settings
    )
    flagged = event_counts.join(
        read_buyers(catalog).withColumn("is_customer", lit(True)), "profile_id", "left"
    )
    per_kind = flagged.groupBy("kind").agg(
        F.sum("events").alias("event_count"),
        count("*").alias("members"),
        count("is_customer").alias("customers"),
        weighted_score().alias("score"),
    )
    return per_kind.select(
        event_name(col("kind")).alias("event_name"),
        "event_count",
        "members",
        "customers",
        col("score").alias("total_score"),
        safe_divide(col("score"), grand_total("score")).alias("score_share"),
    )


def rolling_active_members(
    spark: SparkSession, source: Source, *, as_of: date | None = None, days: int = 122
) -> DataFrame:
    """Return exact daily and rolling-window active member counts for each of the last ``days`` days.

    Each active day emits +1, then -1 on the member's next active day or on window expiry, whichever
    comes first. A running sum of these deltas avoids a distinct count per window.
    """
    as_of = resolve_reporting_date(as_of)
    first_day = as_of - timedelta(days=days - 1)
    daily_events = read_community(Catalog(spark, source)).daily_events(
        since=window_start(first_day), through=as_of
    )
    active_days = daily_events.groupBy("profile_id", "event_date").agg(
        F.sum("occurrences").alias("events")
    )
    expiry = date_add("event_date", WINDOW_DAYS + 1)
    interval_end = least(
        expiry,
        lead("event_date").over(Window.partitionBy("profile_id").orderBy("event_date")),
    )
    deltas = active_days.withColumns(
        {"expiry": expiry, "handover": interval_end}
    ).selectExpr(
        "stack(3, event_date, 1, 1, events, handover, 0, -1, 0L, expiry, 0, 0, -events)"
        " AS (as_of, active, members, events)"
    )
    date_spine = spark.range(days, numPartitions=1).selectExpr(
        f"date_add(DATE '{first_day}', int(id))", "0", "0", "0L"
    )
    per_day = (
        deltas.union(date_spine)
        .groupBy("as_of")
        .agg(*sum_columns("active", "members", "events"))
    )
    # Only one row per day remains, so an unpartitioned window is safe.
    running_window = Window.orderBy("as_of")
    return per_day.select(
        "as_of",
        col("active").alias("active_today"),
        F.sum("members").over(running_window).alias("active_in_window"),
        F.sum("events").over(running_window).alias("events_in_window"),
    ).filter(col("as_of").between(first_day, as_of))


def approx_active_members(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate active members per month and event kind, with a monthly ``ALL`` rollup.

    The rollup merges the per-kind HyperLogLog sketches instead of counting a second time.
    """
    community = read_community(Catalog(spark, source))
    events = community.events().withColumn(
        "event_month", truncate_to_month(col("event_date"))
    )
    members = community.members()
    if not fits_broadcast(members):
        # The join needs a shuffle, so pre-aggregate to a few rows per member to limit skew.
        events = events.groupBy("profile_id", "event_month", "kind").agg(
            *sum_columns("occurrences")
        )
    per_kind = events.join(members, "profile_id").groupBy("event_month", "kind")
    per_kind = per_kind.agg(
        F.sum("occurrences").alias("events"),
        hll_sketch_agg("profile_id", HLL_LOG_REGISTERS).alias("sketch"),
    )
    with_rollup = per_kind.withColumn(
        "event_name", explode(array(event_name(col("kind")), lit("ALL")))
    )
    return with_rollup.groupBy("event_month", "event_name").agg(
        F.sum("events").alias("event_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("members"),
    )


def engaged_non_buyers(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
) -> DataFrame:
    """Return active members who have no orders and are therefore absent from the customer view."""
    as_of = resolve_reporting_date(as_of)
    catalog = Catalog(spark, source)
    community = read_community(catalog, "tenant_id")
    non_buyers = score_members(community, settings, as_of).join(
        read_buyers(catalog), "profile_id", "left_anti"
    )
    with_tenant = non_buyers.join(community.members("tenant_id"), "profile_id")
    return with_tenant.select(
        "profile_id", "tenant_id", "ces_score", "engagement_level"
    )
