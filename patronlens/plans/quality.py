"""Source data quality checks: duplicates, missing values, late or excluded rows, and anomalous activity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    sha2,
    unhex,
    when,
)

from patronlens.event_kinds import ACTION_TABLES
from patronlens.functions.columns import sum_columns
from patronlens.functions.parsing import parse_time
from patronlens.functions.times import start_of_next_day, start_of_day
from patronlens.operators import events
from patronlens.operators.engagement import (
    normalize_scores,
    event_count_aggregates,
    aggregate_events,
    weighted_score,
    with_weights,
)
from patronlens.operators.frames import (
    coalesce_to_parallelism,
    union_all,
    fill_missing_combinations,
    explode_variants,
)
from patronlens.operators.joins import lookup_join
from patronlens.operators.timelines import find_peak_window
from patronlens.plans.customers import build_view
from patronlens.plans.inputs import COMMUNITY_TABLES, read_community, read_members
from patronlens.scratch import materialize
from patronlens.settings import DEFAULT_SETTINGS, TenantSettings, resolve_reporting_date
from patronlens.sources import Catalog, Source

APPEND_ONLY_TABLES = ("shop_orders", *ACTION_TABLES, "contest_entries")


def source_audit(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Count duplicate ids, null or orphaned profile ids, and undated, future or late-arriving rows per
    append-only table. Raises an error naming any declared columns that a table is missing.
    """
    as_of = resolve_reporting_date(as_of)
    catalog = Catalog(spark, source)
    catalog.open([*APPEND_ONLY_TABLES, "member_profiles"])
    time_columns = dict.fromkeys(APPEND_ONLY_TABLES, col("created_at")) | {
        "shop_orders": parse_time(col("processed_at"))
    }
    all_rows = union_all(
        catalog.read(table).select(
            lit(table_index).alias("table"),
            "id",
            "profile_id",
            time_column.alias("time"),
            "loaded_at",
        )
        for table_index, (table, time_column) in enumerate(time_columns.items())
    )
    time_checks = {
        "undated_rows": col("time").isNull(),
        "future_rows": col("time") >= start_of_next_day(as_of),
        "late_rows": expr("loaded_at > time + INTERVAL 24 HOURS"),
    }
    per_profile = all_rows.groupBy("table", "profile_id").agg(
        count("*").alias("n"),
        *[count_if(condition).alias(name) for name, condition in time_checks.items()],
    )
    known_profiles = catalog.read("member_profiles").selectExpr(
        "id AS profile_id", "TRUE AS is_known"
    )
    counts = per_profile.join(known_profiles, "profile_id", "left").groupBy("table")
    counts = counts.agg(
        F.sum("n").alias("row_count"),
        expr("sum(n) FILTER (WHERE profile_id IS NULL)").alias("null_profile_rows"),
        expr("sum(n) FILTER (WHERE profile_id IS NOT NULL AND is_known IS NULL)").alias(
            "orphan_rows"
        ),
        *sum_columns(*time_checks),
    )
    metric_columns = [
        "row_count",
        "repeated_id_rows",
        "null_profile_rows",
        "orphan_rows",
        *time_checks,
    ]
    report = fill_missing_combinations(
        counts.join(_count_duplicate_ids(all_rows), "table"),
        metric_columns,
        table=range(len(APPEND_ONLY_TABLES)),
    )
    return report.select(
        lit(list(APPEND_ONLY_TABLES))[col("table")].alias("source_table"),
        *metric_columns,
    )


def event_exclusion_report(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Count each action table's rows by outcome: the first matching exclusion reason, or ``counted``."""
    as_of = resolve_reporting_date(as_of)
    community = read_community(Catalog(spark, source))
    needs_entry_lookup = expr("kind IS NULL AND entry_id IS NOT NULL")
    actions = community.actions.filter(~needs_entry_lookup).unionByName(
        lookup_join(
            community.actions.filter(needs_entry_lookup),
            community.entries,
            ["entry_id"],
            "left",
        ),
        allowMissingColumns=True,
    )
    row_outcome = (
        when(expr("kind IS NULL AND entry_rows IS NULL"), "no_rule")
        .when(col("created_at").isNull(), "undated")
        .when(col("created_at") < start_of_day(events.window_start(as_of)), "too_old")
        .otherwise("counted")
    )
    per_profile = actions.groupBy(
        "source_table", "profile_id", row_outcome.alias("own_outcome")
    ).count()
    profiles = community.profiles.selectExpr(
        "id AS profile_id", "coalesce(tenant_admin, FALSE) AS is_admin"
    )
    outcome = (
        when(col("own_outcome") == "no_rule", "no_rule")
        .when(col("is_admin").isNull(), "no_profile")
        .when(col("is_admin"), "admin")
        .otherwise(col("own_outcome"))
    )
    joined = per_profile.join(profiles, "profile_id", "left")
    return joined.groupBy("source_table", outcome.alias("outcome")).agg(
        F.sum("count").alias("row_count")
    )


def repeated_row_impact(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
) -> DataFrame:
    """Return members whose score or level would change if reloaded rows were deduplicated.

    Each distinct row carries its number of copies, so both scores are computed in a single pass.
    """
    as_of = resolve_reporting_date(as_of)
    catalog = Catalog(spark, source)
    since = events.window_start(as_of)
    catalog.open(COMMUNITY_TABLES)
    in_window = col("created_at") >= start_of_day(since)
    deduplicated = {
        table: _deduplicate_with_counts(catalog.read(table).filter(in_window))
        for table in ACTION_TABLES
    }
    # Two rules read the comments, so materialize them to scan the comment bodies only once.
    comment_columns = [*events.action_columns("member_comments"), "copies"]
    deduplicated["member_comments"] = materialize(
        deduplicated["member_comments"].select(*comment_columns)
    )
    all_actions = events.union_actions(deduplicated, ["copies"])
    actions = events.filter_actions_by_date(all_actions).withColumn(
        "occurrences", col("copies")
    )
    entries = _deduplicate_with_counts(catalog.read("contest_entries")).groupBy(
        col("id").alias("entry_id")
    )
    entries = entries.agg(
        F.sum("copies").alias("entry_rows"), count("*").alias("distinct_entry_rows")
    )
    profiles = catalog.read("member_profiles", *events.PROFILE_COLUMNS)
    all_events = events.build_action_events(actions, entries).unionByName(
        events.build_profile_events(profiles, since), allowMissingColumns=True
    )

    distinct_occurrences = coalesce("distinct_entry_rows", lit(1))
    event_counts = aggregate_events(
        all_events,
        as_of,
        **event_count_aggregates(as_of, distinct_occurrences, "clean_"),
    )
    event_counts = with_weights(
        event_counts.join(events.filter_eligible_members(profiles), "profile_id"),
        settings,
    )
    raw_scores = event_counts.groupBy("profile_id").agg(
        weighted_score().alias("score"), weighted_score("clean_").alias("clean_score")
    )
    is_unchanged = " AND ".join(
        f"{name} <=> clean_{name}"
        for name in ("score", "ces_score", "engagement_level")
    )
    changed = normalize_scores(raw_scores, prefixes=("", "clean_")).filter(
        f"NOT ({is_unchanged})"
    )
    return changed.select(
        "profile_id",
        col("score").alias("raw_score"),
        col("clean_score").alias("clean_raw_score"),
        "ces_score",
        "clean_ces_score",
        "engagement_level",
        "clean_engagement_level",
    )


def activity_bursts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's peak hour of activity. A single scored account with bot-like activity
    widens the normalization range and compresses all other scores."""
    catalog = Catalog(spark, source)
    members = read_members(catalog)
    activities = catalog.read("profile_activities", "profile_id", "created_at").filter(
        "profile_id IS NOT NULL"
    )
    peaks = find_peak_window(activities, "profile_id", "created_at", timedelta(hours=1))
    return peaks.join(
        members.withColumn("is_member", lit(True)), "profile_id", "left"
    ).selectExpr(
        "profile_id",
        "row_count AS activity_rows",
        "peak AS peak_hour_rows",
        "peak_at",
        "is_member IS NOT NULL AS is_scored",
    )


def approx_heavy_profiles(
    spark: SparkSession, source: Source, *, share: float = 0.005
) -> DataFrame:
    """Find heavy hitters with more than ``share`` of a table's rows, such as brand and point-of-sale accounts.

    A fixed-size frequent-items sketch per table finds candidates, and a second scan counts only those.
    The source tables are never shuffled.
    """
    catalog = Catalog(spark, source)
    table_names = ("shop_orders", *ACTION_TABLES)
    catalog.open(table_names)
    tables = {
        name: catalog.read(name, "profile_id").filter("profile_id IS NOT NULL")
        for name in table_names
    }
    sketches = union_all(
        coalesce_to_parallelism(df)
        .freqItems(["profile_id"], share * 0.8)
        .toDF("ids")
        .withColumn("source_table", lit(name))
        for name, df in tables.items()
    )
    candidates = sketches.selectExpr(
        "source_table", "explode(ids) AS profile_id", "TRUE AS is_candidate"
    )
    all_rows = union_all(
        df.withColumn("source_table", lit(name)) for name, df in tables.items()
    )
    flagged = lookup_join(
        all_rows, materialize(candidates), ["source_table", "profile_id"], "left"
    )
    counts = flagged.groupBy(
        "source_table", expr("if(is_candidate, profile_id, NULL)").alias("profile_id")
    ).count()
    # Window partitions are small: one row per candidate plus one for all other profiles.
    with_totals = counts.select(
        "source_table",
        "profile_id",
        F.sum("count").over(Window.partitionBy("source_table")).alias("table_rows"),
        col("count").alias("estimated_rows"),
    )
    return with_totals.filter(
        col("profile_id").isNotNull()
        & (col("estimated_rows") > col("table_rows") * share)
    )


def tier_range_mismatches(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
) -> DataFrame:
    """Count customers who fall outside the displayed range of their tier or engagement level.

    The ranges are rounded and ignore revenue overrides, so a campaign that filters by range
    misses these customers.
    """
    as_of = resolve_reporting_date(as_of)
    metrics = {
        "frequency": ("f_tier", "frequency"),
        "monetary": ("m_tier", "total_revenue"),
        "recency": ("r_tier", "recency_days"),
        "ces": ("engagement_level", "ces_score"),
    }
    checks = [
        {
            "figure": lit(name),
            "label": col(label_column),
            "is_below": col(value_column) < col(f"{name}_min"),
            "is_above": col(value_column) > col(f"{name}_max"),
        }
        for name, (label_column, value_column) in metrics.items()
    ]
    check_results = explode_variants(
        build_view(Catalog(spark, source), settings, as_of), checks
    )
    return check_results.groupBy("figure", "label").agg(
        count("*").alias("customers"),
        count_if("is_below").alias("below_range"),
        count_if("is_above").alias("above_range"),
    )


def _count_duplicate_ids(df: DataFrame) -> DataFrame:
    """Count rows with a duplicate id per table, excluding each id's first occurrence.

    Numeric ids are dense, so they are packed into 64-bit bitmaps to reduce shuffle size.
    """
    if dict(df.dtypes)["id"] == "bigint":
        bucket = expr("shiftright(id, 6)")
        bit_mask = expr("shiftleft(1L, int(id & 63))")
    else:
        bucket = col("id")
        bit_mask = expr("if(id IS NULL, 0L, 1L)")
    per_bucket = df.groupBy("table", bucket).agg(
        (count("id") - bit_count(bit_or(bit_mask))).alias("repeated_id_rows")
    )
    return per_bucket.groupBy("table").agg(*sum_columns("repeated_id_rows"))


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``loaded_at``, adding each row's count as ``copies``.

    Comment bodies are replaced by their SHA-256 digest to keep the full text out of the shuffle.
    """
    if "body" in df.columns:
        df = df.withColumn("body", unhex(sha2("body", 256)))
    return df.groupBy(*df.drop("loaded_at").columns).agg(count("*").alias("copies"))
