"""Test lenient timestamp and price parsing. The malformed inputs are synthetic."""

from datetime import UTC, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from patronlens.functions.parsing import parse_price, parse_time
from patronlens.operators.frames import create_small_df
from tests.support import collect_rows, session_conf

# Each example runs a Spark job, so use a few examples with many inputs each and disable shrinking.
FEW_LARGE_EXAMPLES = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)

VALID_TIMESTAMPS = {
    "2025-03-04": datetime(2025, 3, 4),
    "  2025-03-04 ": datetime(2025, 3, 4),
    "2025-03-04T10:20:30Z": datetime(2025, 3, 4, 10, 20, 30),
    "2025-03-04 10:20:30": datetime(2025, 3, 4, 10, 20, 30),
    "2025-03-04T10:20:30.5": datetime(2025, 3, 4, 10, 20, 30, 500000),
    "2025-03-04T10:20:30.000001Z": datetime(2025, 3, 4, 10, 20, 30, 1),
    "2025-03-04T22:20:30-05:00": datetime(2025, 3, 5, 3, 20, 30),
    "2025-03-04T00:00:00.25+05:30": datetime(2025, 3, 3, 18, 30, 0, 250000),
    "2025-03-04T00:00:00-00:30": datetime(2025, 3, 4, 0, 30),
    "2024-02-29": datetime(2024, 2, 29),
    "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    "1582-10-10": datetime(1582, 10, 10),
}
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        " ",
        "now",
        "epoch",
        "2025",
        "2025-03",
        "2025-3-4",
        "04/03/2025",
        "２０２５-03-04",
        "+2025-03-04",
    ),
    *(
        "2025-02-29",
        "2025-13-01",
        "0000-01-01",
        "0000-00-00 00:00:00",
        "2025-03-04\n",
        "\t2025-03-04",
        "2025-03-04Z",
    ),
    *(
        "2025-03-04T",
        "2025-03-04T10:20",
        "2025-03-04t10:20:30",
        "2025-03-04  10:20:30",
        "2025-03-04T24:00:00",
    ),
    *(
        "2025-03-04T10:20:60",
        "2025-03-04T10:20:30.",
        "2025-03-04T10:20:30.1234567",
        "2025-03-04T10:20:30z",
    ),
    *(
        "2025-03-04T10:20:30+0500",
        "2025-03-04T10:20:30+05:60",
        "2025-03-04T10:20:30 UTC",
        "2025-03-04T10:20:30+a1:00",
    ),
    *(
        "2025-02-30T10:20:30Z",
        "2025-03-04T24:00:00Z",
        "2025-03-04T23:59:60Z",
        "0000-01-01T00:00:00Z",
    ),
    *(
        "2025-3-4T10:20:30.1Z",
        "+2025-3-04T10:20:30Z",
        "2025-03-04T1:2:3.45Z",
        "2025-03-04T10:20:3 Z",
    ),
]
VALID_PRICES = {
    "41.99": "41.99",
    " -0.5 ": "-0.5",
    "+7": "7",
    ".5": "0.5",
    "5.": "5",
    "1.5E+3": "1500",
    "0e99": "0",
    "1e-999999999": "0",
    "0.0000000005": "0.000000001",
    "-0.0000000005": "-0.000000001",
    "0.00000000049999999999": "0",
    "999999999999999.999999999": "999999999999999.999999999",
    "9.999999999999999999999999999e14": "1e15",
    "0" * 60 + "1.25": "1.25",
    "1." + "3" * 5000: "1.333333333",
}
INVALID_PRICES = [
    *(
        None,
        "",
        "NaN",
        "inf",
        "Infinity",
        "$5",
        "1,249.00",
        "41,99",
        "41.99 USD",
        "1d",
        "1f",
        "0x10",
        "1_0",
        "٤٢",
    ),
    *(
        ".",
        "-",
        "e5",
        "1e",
        "--1",
        "1 2",
        "1.2.3",
        "5\n",
        "\t5",
        "1e15",
        "-1000000000000000",
        "1e999999999999",
    ),
    "9" * 5000,
]


def parse_texts(spark, parser, texts):
    df = create_small_df(spark, [(text,) for text in texts], "text string").repartition(
        1
    )
    return dict(collect_rows(df.select("text", parser(col("text")))))


def test_timestamps_parse_as_utc_regardless_of_session_time_zone(spark):
    with session_conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert parse_texts(spark, parse_time, VALID_TIMESTAMPS) == VALID_TIMESTAMPS


def test_invalid_timestamps_parse_to_null(spark):
    assert parse_texts(spark, parse_time, INVALID_TIMESTAMPS) == dict.fromkeys(
        INVALID_TIMESTAMPS
    )


def test_prices_are_rounded_half_up_to_nine_decimals(spark):
    expected = {text: Decimal(value) for text, value in VALID_PRICES.items()}
    assert parse_texts(spark, parse_price, VALID_PRICES) == expected


def test_invalid_prices_parse_to_null(spark):
    assert parse_texts(spark, parse_price, INVALID_PRICES) == dict.fromkeys(
        INVALID_PRICES
    )


@FEW_LARGE_EXAMPLES
@given(
    st.lists(
        st.datetimes(
            datetime(2, 1, 1),
            datetime(9998, 1, 1),
            timezones=st.integers(-1439, 1439).map(
                lambda minutes: timezone(timedelta(minutes=minutes))
            ),
        ),
        min_size=50,
    )
)
def test_iso_timestamps_round_trip(spark, times):
    expected = {
        time.isoformat(): time.astimezone(UTC).replace(tzinfo=None) for time in times
    }
    assert parse_texts(spark, parse_time, expected) == expected


@FEW_LARGE_EXAMPLES
@given(st.lists(st.decimals(-(10**14), 10**14, places=12), min_size=50))
def test_formatted_prices_round_trip(spark, prices):
    expected = {
        format(price, spec): price.quantize(Decimal("1e-9"), ROUND_HALF_UP)
        for price in prices
        for spec in "feE"
    }
    assert parse_texts(spark, parse_price, expected) == expected
