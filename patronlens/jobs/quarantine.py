"""Quarantine the order rows that lenient parsing would silently drop, price at zero or leave undated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, when

from patronlens.functions.parsing import parse_price, parse_time
from patronlens.scratch import resolve_output_dir
from patronlens.sinks import StoredTable
from patronlens.sources import Catalog, Source

ORDER_KEY_COLUMNS = ("id", "profile_id", "tenant_id")
ORDER_TEXT_COLUMNS = ("processed_at", "current_total_price")

# Maps each rejection reason to the column that triggers it when null.
REJECTION_REASON_COLUMNS = {
    "no_id": "id",
    "no_profile": "profile_id",
    "bad_time": "time",
    "bad_price": "price",
}


def order_quarantine(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Split raw orders into accepted rows with parsed values and quarantined rows with raw values.

    Both are written in one pass and committed atomically, as the two partitions of ``checked_orders``. A
    quarantined row lists all its rejection reasons: ``no_id``, ``no_profile``, ``bad_time``, ``bad_price``.
    Returns the quarantined rows; use ``read_accepted_orders`` for the accepted ones.
    """
    checked_table = StoredTable(
        spark, f"{resolve_output_dir(spark, output)}/checked_orders"
    )
    validated_df = _with_rejection_reasons(
        Catalog(spark, source).read(
            "shop_orders", *ORDER_KEY_COLUMNS, *ORDER_TEXT_COLUMNS
        )
    )
    checked_table.replace_parts(
        validated_df, expr("if(reasons = '', 'accepted', 'quarantined')")
    )
    return checked_table.read(["quarantined"]).select(
        *ORDER_KEY_COLUMNS, *ORDER_TEXT_COLUMNS, "reasons"
    )


def read_accepted_orders(spark: SparkSession, output: str) -> DataFrame:
    """Read the orders that passed validation in ``order_quarantine``, with their time and price parsed."""
    accepted_df = StoredTable(spark, f"{output}/checked_orders").read(["accepted"])
    return accepted_df.selectExpr(*ORDER_KEY_COLUMNS, "time AS processed_at", "price")


def _with_rejection_reasons(raw_orders: DataFrame) -> DataFrame:
    """Add the parsed ``time`` and ``price`` and all rejection ``reasons``. Only invalid rows keep their raw text."""
    time = parse_time(col("processed_at"))
    price = parse_price(col("current_total_price"))
    reasons = concat_ws(
        ",",
        *[
            when(col(column).isNull(), reason)
            for reason, column in REJECTION_REASON_COLUMNS.items()
        ],
    )
    validated_df = raw_orders.withColumns({"time": time, "price": price}).withColumn(
        "reasons", reasons
    )
    return validated_df.withColumns(
        {name: when(col("reasons") != "", col(name)) for name in ORDER_TEXT_COLUMNS}
    )
