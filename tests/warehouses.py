"""Builders for small test warehouses. All names, addresses and malformed strings are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from patronlens.event_kinds import CODE_COLUMNS, EVENT_KINDS
from patronlens.sources import SCHEMAS
from patronlens.sources.schemas import KEY, TIME

ARROW_TYPES = {
    KEY: pa.int64(),
    TIME: pa.timestamp("us"),
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
}
TODAY = datetime(2025, 6, 30)
LOAD_CUTS = (date(2025, 6, 1), date(2025, 6, 16))
COLUMN_DEFAULTS = {"loaded_at": TODAY, "tenant_id": "acme"}
VALID_PAYLOAD = {
    "expected_cycle_days": 30,
    "top_percentile": 0.75,
    "bottom_percentile": 0.25,
    "vip_purchase_min": 5,
}


def write_warehouse(folder, **tables) -> str:
    """Write all source tables, leaving unspecified ones empty. Omitted columns use COLUMN_DEFAULTS or null."""
    for table in SCHEMAS:
        append_rows(folder, table, tables.get(table, []))
    return str(folder)


def append_rows(folder, table, rows) -> None:
    """Append rows to a table as a new Parquet file."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in SCHEMAS[table].items()}
    )
    path = Path(folder) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist([COLUMN_DEFAULTS | row for row in rows], schema)
    pq.write_table(arrow_table, path / f"load-{len(list(path.iterdir()))}.parquet")


def make_order(order_id, profile_id, processed_at, price="10", **overrides):
    return {
        "id": order_id,
        "profile_id": profile_id,
        "processed_at": processed_at,
        "current_total_price": price,
        **overrides,
    }


def make_action(profile_id, days_ago, **overrides):
    return {
        "id": 1,
        "profile_id": profile_id,
        "created_at": TODAY - timedelta(days=days_ago),
        **overrides,
    }


def make_tenant(name, **settings):
    return {"tenant_id": name, "payload": json.dumps(VALID_PAYLOAD | settings)}


def generate_edge_case_tables(seed: int, members: int = 90) -> dict[str, list[dict]]:
    """Generate all tables with ties, nulls, duplicates, hot keys and boundary timestamps for every rule."""
    rng = random.Random(seed)
    tenants = ["acme", "acme", "ALL", "b/ü 100%", "", "zero", "broken", "unknown"]

    def maybe_null(value, probability=0.06):
        return None if rng.random() < probability else value

    def random_profile_id():
        return maybe_null(5 if rng.random() < 0.33 else rng.randrange(-2, members + 5))

    def random_timestamp(max_days_ago):
        days_ago = rng.choice(
            [
                -9,
                -1,
                0,
                3,
                4,
                7,
                14,
                15,
                30,
                31,
                61,
                90,
                91,
                97,
                98,
                *rng.sample(range(max_days_ago), 12),
            ]
        )
        offset_micros = rng.choice(
            [0, 0, 1, 1_800_000_000, 3_600_000_000, 3_600_000_001, 86_399_999_999]
        )
        return TODAY - timedelta(days=days_ago) + timedelta(microseconds=offset_micros)

    def random_load_time():
        return TODAY - timedelta(days=rng.choice([-1, 0, 6, 7, 14, 15, 29, 30, 200]))

    def add_duplicates(rows):
        duplicates = [
            rng.choice([row, row | {"loaded_at": random_load_time()}])
            for row in rng.choices(rows, k=len(rows) // 6)
        ]
        return rng.sample(rows + duplicates, len(rows) + len(duplicates))

    def random_timestamp_string():
        ts = random_timestamp(500)
        valid_strings = [
            f"{ts:%Y-%m-%dT%H:%M:%S}Z",
            f" {ts} ",
            f"{ts.isoformat()}-05:30",
            f"{ts:%Y-%m-%d}",
        ]
        return rng.choice(
            [
                *valid_strings * 8,
                None,
                "",
                "soon",
                "2025-02-30",
                "2025-06-01T24:00:00",
                "2025-06",
            ]
        )

    def random_price_string():
        random_price = f"{rng.random() * 90:.3f}"
        return rng.choice(
            [
                "10",
                "10",
                "25.00",
                "0.575",
                "-3.5",
                "0",
                " 5e2 ",
                None,
                "NaN",
                random_price,
            ]
        )

    tables = {
        "member_profiles": [
            {
                "id": profile_id,
                "tenant_id": tenants[profile_id % len(tenants)],
                "name": rng.choice(["Kim", "", None]),
                "email": rng.choice(
                    ["kim@shop.example", " KIM@shop.example", "no address", None]
                ),
                "photo_asset_id": maybe_null(profile_id, 0.3),
                "tenant_admin": profile_id != 5
                and rng.choice([False, False, False, None, None, True]),
                "created_at": maybe_null(random_timestamp(300)),
                "last_updated_at": maybe_null(random_timestamp(120)),
                "referred_profile_id": (
                    rng.choice([None, random_profile_id(), *[profile_id - 1] * 4])
                    if profile_id % 29
                    else profile_id
                ),
            }
            for profile_id in range(members)
        ],
        "shop_orders": add_duplicates(
            [
                make_order(
                    maybe_null(rng.randrange(400)),
                    buyer_id,
                    random_timestamp_string(),
                    random_price_string(),
                    tenant_id=(
                        rng.choice(tenants)
                        if buyer_id in (None, 5)
                        else tenants[buyer_id % len(tenants)]
                    ),
                    loaded_at=random_load_time(),
                )
                for buyer_id in (random_profile_id() for _ in range(members * 4))
            ]
            + [make_order(None, 1000, "2025-01-01"), make_order(1, 1001, "never")]
        ),
        "stored_segments": [
            {
                "profile_id": maybe_null(rng.randrange(members * 2) // 3 * 2, 0.2),
                "last_purchase_date": rng.choice(
                    [
                        None,
                        datetime(2024, 3, 10, 2, 30),
                        datetime(2024, 12, 1, 0, 0, 0, 1),
                    ]
                ),
                "frequency": maybe_null(2),
                "total_revenue": maybe_null(0.1 + 0.2),
                "audience_type": rng.choice(
                    ["Returning", "Inactive", "inactive ", None]
                ),
                "macro_segment": rng.choice(["At Risk", "Loyal", "Dormant", "", None]),
                "crm_note": rng.choice([None, "", ' "héllo",\n🙂 ' * 3000]),
            }
            for _ in range(members)
        ],
        "tenant_configs": [
            make_tenant(
                "acme",
                top_percentile=0.7,
                bottom_percentile=0.1,
                engagement_weights={"like": 0.1, "quiz": -2},
            ),
            make_tenant(
                "ALL",
                revenue_high_override=10,
                revenue_low_override=40,
                vip_purchase_min=1,
            ),
            make_tenant(
                "b/ü 100%", top_percentile=0, bottom_percentile=1, expected_cycle_days=3
            ),
            make_tenant(
                "",
                top_percentile=0.5,
                bottom_percentile=0.5,
                expected_lifespan_years=0.5,
            ),
            make_tenant(
                "zero", engagement_weights={kind.weight_key: 0 for kind in EVENT_KINDS}
            ),
            make_tenant("broken", vip_purchase_min="5"),
            make_tenant("idle"),
        ],
    }
    for table, code_column in (CODE_COLUMNS | {"contest_entries": None}).items():
        codes = [
            code for kind in EVENT_KINDS if kind.table == table for code in kind.codes
        ]
        has_hot_key = table == "profile_activities"
        rows = [
            {
                "id": rng.randrange(30),
                "profile_id": (
                    random_profile_id()
                    if has_hot_key
                    else maybe_null(rng.randrange(members + 5))
                ),
                code_column: rng.choice([*codes * 4, "post", "POST ", "OTHER", None]),
                "external_id": maybe_null(
                    rng.choice([12, rng.randrange(60), rng.randrange(60)])
                ),
                "body": rng.choice([None, "", "nice", "Nice"]),
                "created_at": maybe_null(random_timestamp(230)),
                "loaded_at": random_load_time(),
            }
            for _ in range(25 if table == "contest_entries" else members * 3)
        ]
        tables[table] = add_duplicates(rows)
    return tables
