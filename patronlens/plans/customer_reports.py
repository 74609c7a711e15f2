"""Marketing reports on the current customer base."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    min_by,
    struct,
)

from patronlens.functions.columns import ascending_nulls_last, safe_divide, grand_total
from patronlens.functions.rules import TIERS
from patronlens.functions.scoring import NOT_ACTIVE
from patronlens.functions.times import descending_time_key, truncate_to_month
from patronlens.operators.frames import fill_missing_combinations
from patronlens.operators.ordering import with_global_position
from patronlens.operators.orders import exact_revenue, aggregate_orders
from patronlens.operators.quantiles import exact_quantiles
from patronlens.operators.segments import with_audience, with_cutoffs, with_tiers
from patronlens.plans.customers import build_view
from patronlens.plans.inputs import read_customers, read_orders
from patronlens.settings import DEFAULT_SETTINGS, TenantSettings, resolve_reporting_date
from patronlens.sources import Catalog, Source


def segment_summary(
    spark: SparkSession,
    source: Source,
    *,
    settings: TenantSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
) -> DataFrame:
    """Return customer count, revenue, predicted lifetime value and engagement per named segment."""
    as_of = resolve_reporting_date(as_of)
    view = build_view(Catalog(spark, source), settings, as_of)
    per_segment = view.groupBy("name_of_segment").agg(
        count("*").alias("customers"),
        count_if(col("engagement_level") != NOT_ACTIVE).alias("active_customers"),
        F.sum("revenue").alias("revenue"),
        F.sum(col("predicted_cltv").cast("decimal(38,2)"))
        .cast("double")
        .alias("predicted_cltv"),
        avg("ces_score").alias("mean_ces_score"),
    )
    return per_segment.select(
        "name_of_segment",
        "customers",
        "active_customers",
        col("revenue").cast("double").alias("total_revenue"),
        safe_divide(col("revenue"), grand_total("revenue")).alias("revenue_share"),
        "predicted_cltv",
        "mean_ces_score",
    )


def rfm_grid(
    spark: SparkSession, source: Source, *, settings: TenantSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return customer count, total and median revenue, and median recency for all 27 RFM tier combinations."""
    tier_columns = ["r_tier", "f_tier", "m_tier"]
    customers = with_tiers(
        with_cutoffs(read_customers(Catalog(spark, source), settings))
    )
    totals = customers.groupBy(*tier_columns).agg(
        count("*").alias("customers"), exact_revenue().alias("total_revenue")
    )
    medians = exact_quantiles(
        customers, ["total_revenue", "recency_days"], {"median": 0.5}, tier_columns
    )
    grid = totals.join(
        medians.toDF(*tier_columns, "median_revenue", "median_recency_days"),
        tier_columns,
    )
    return fill_missing_combinations(
        grid, ["customers", "total_revenue"], **dict.fromkeys(tier_columns, TIERS)
    )


def revenue_deciles(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize customers by revenue decile, highest first, to help choose revenue overrides."""
    totals = aggregate_orders(
        read_orders(Catalog(spark, source)).filter("profile_id IS NOT NULL")
    )
    customer_revenue = totals.selectExpr(
        "profile_id", "revenue", "CAST(revenue AS double) AS spent"
    )
    ranked = with_global_position(customer_revenue, desc("spent"), "profile_id")
    deciles = ranked.groupBy(
        expr("CAST(1 + 10 * position DIV positions AS int)").alias("decile")
    ).agg(
        count("*").alias("customers"),
        F.min("spent").alias("min_revenue"),
        F.max("spent").alias("max_revenue"),
        exact_revenue().alias("total_revenue"),
        F.sum("revenue").alias("revenue"),
    )
    cumulative_revenue = F.sum("revenue").over(Window.orderBy("decile"))
    return deciles.withColumn(
        "cumulative_share", safe_divide(cumulative_revenue, grand_total("revenue"))
    ).drop("revenue")


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly retention and cumulative revenue per customer, by month of first purchase."""
    orders = read_orders(Catalog(spark, source)).filter("profile_id IS NOT NULL")
    monthly = aggregate_orders(
        orders.withColumn("month", truncate_to_month(col("processed_at"))), ["month"]
    )
    monthly = monthly.filter("last_purchase_date IS NOT NULL")
    # With one row per customer and month, window partitions stay small even for point-of-sale accounts.
    with_cohort = monthly.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("profile_id"))
    )
    month_offset = expr(
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)"
    )
    cohort_totals = with_cohort.groupBy(
        "cohort_month", month_offset.alias("month_offset")
    ).agg(count("*").alias("buyers"), F.sum("revenue").alias("revenue"))
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    cohort_size = first("buyers").over(cohort_window)
    return cohort_totals.select(
        "cohort_month",
        "month_offset",
        cohort_size.alias("cohort_size"),
        "buyers",
        (col("buyers") / cohort_size).alias("retention"),
        (F.sum("revenue").over(cohort_window).cast("double") / cohort_size).alias(
            "value_per_customer"
        ),
    )


def segment_change_feed(
    spark: SparkSession, source: Source, *, settings: TenantSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return customers whose labels the next upsert will insert or update, for incremental syncs.

    Stored rows are deduplicated per customer, keeping the one with the latest purchase. Labels are
    compared exactly because the upsert also normalizes their case and whitespace.
    """
    catalog = Catalog(spark, source)
    stored = catalog.read(
        "stored_segments",
        "profile_id",
        "last_purchase_date",
        "macro_segment",
        "audience_type",
    )
    labels = [col("macro_segment"), col("audience_type")]
    sort_key = ascending_nulls_last(
        descending_time_key(col("last_purchase_date")), *labels
    )
    old_labels = stored.groupBy("profile_id").agg(
        min_by(struct(*labels), sort_key).alias("old")
    )
    customers = with_tiers(
        with_audience(with_cutoffs(read_customers(catalog, settings)))
    )
    new_labels = customers.select("profile_id", struct(*labels).alias("new"))
    changed = new_labels.join(old_labels, "profile_id", "left").filter(
        "NOT old <=> new"
    )
    return changed.selectExpr(
        "profile_id",
        "if(old IS NULL, 'insert', 'update') AS change_type",
        "old.macro_segment AS old_macro_segment",
        "new.macro_segment AS new_macro_segment",
        "old.audience_type AS old_audience_type",
        "new.audience_type AS new_audience_type",
    )
