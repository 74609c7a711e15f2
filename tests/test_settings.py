"""Test tenant and environment settings. The invalid payloads and credentials are synthetic."""

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from patronlens import TenantSettings, plans
from patronlens.environment import Environment
from patronlens.errors import SettingsError
from patronlens.settings import AS_OF_ENV_VAR, month_ends, resolve_reporting_date
from tests.support import collect_rows
from tests.warehouses import VALID_PAYLOAD, make_tenant, write_warehouse

VALID_JSON = json.dumps(VALID_PAYLOAD)


def make_payload(**overrides):
    return json.dumps(VALID_PAYLOAD | overrides)


EXPECTED_FIRST_ERRORS = {
    VALID_JSON: None,
    f"\n {VALID_JSON}\t": None,
    make_payload(unknown=[1, {"a": "b"}], Top_Percentile="x"): None,
    make_payload(top_percentile=0, bottom_percentile=1, expected_cycle_days=-1): None,
    make_payload(
        expected_lifespan_years=None, revenue_low_override=None, engagement_weights=None
    ): None,
    make_payload(revenue_high_override=1e300, engagement_weights={"wave": 1e-30}): None,
    None: "payload",
    "": "payload",
    "null": "payload",
    "[]": "payload",
    json.dumps(VALID_JSON): "payload",
    f"[{VALID_JSON}]": "payload",
    VALID_JSON[:-1]: "payload",
    VALID_JSON + "}": "payload",
    VALID_JSON + "] x": "payload",
    VALID_JSON + " x": "payload",
    f"{VALID_JSON}, {VALID_JSON}": "payload",
    VALID_JSON + ', "a": 1': "payload",
    VALID_JSON.replace('"', "'"): "payload",
    VALID_JSON[:-1] + ', "vip_purchase_min": 6}': None,
    VALID_JSON[:-1] + ', "vip_purchase_min": "6"}': "vip_purchase_min",
    VALID_JSON[:-1] + r', "note": "a\": ", "note": {"b": 1, "b": 2}}': None,
    '{"top_percentile": 7, ' + VALID_JSON[1:]: None,
    VALID_JSON[:-1] + r', "engagement_weights": {"like": "x", "l\u0069ke" : 2}}': None,
    VALID_JSON[:-1]
    + ', "engagement_weights": {"like": 2, "like": "x"}}': "engagement_weights",
    make_payload(top_percentile=float("nan")): "payload",
    "{}": "expected_cycle_days",
    make_payload(expected_cycle_days=30.0, top_percentile=2): "expected_cycle_days",
    make_payload(expected_cycle_days="30"): "expected_cycle_days",
    make_payload(expected_cycle_days=True): "expected_cycle_days",
    make_payload(expected_cycle_days=2**63): "expected_cycle_days",
    make_payload(top_percentile=None): "top_percentile",
    make_payload(top_percentile="0.5"): "top_percentile",
    make_payload(top_percentile=1.01, bottom_percentile=-1): "top_percentile",
    make_payload(bottom_percentile=-0.01): "bottom_percentile",
    make_payload(vip_purchase_min=2.5): "vip_purchase_min",
    make_payload(expected_lifespan_years="3"): "expected_lifespan_years",
    make_payload(revenue_high_override=False): "revenue_high_override",
    make_payload(revenue_low_override=[1]): "revenue_low_override",
    make_payload(engagement_weights=[]): "engagement_weights",
    make_payload(engagement_weights="{}"): "engagement_weights",
    make_payload(engagement_weights={"like": None}): "engagement_weights",
    make_payload(engagement_weights={"like": 1, "wave": "2"}): "engagement_weights",
}

ENVIRONMENT_YAML = """
sources: {location: /lake, tables: {shop_orders: order}}
output: /results
database: {url: "jdbc:example", table: segments, staging_table: staging, user: app, password_variable: APP_PASSWORD}
"""


@pytest.mark.parametrize(("text", "fault"), EXPECTED_FIRST_ERRORS.items())
def test_from_json_raises_first_validation_error(text, fault):
    if fault is None:
        TenantSettings.from_json(text)
    else:
        with pytest.raises(SettingsError) as exc_info:
            TenantSettings.from_json(text)
        assert exc_info.value.key == fault


def test_tenant_config_validation_reports_same_errors_as_from_json(spark, tmp_path):
    configs = [
        {"tenant_id": str(payload), "payload": payload}
        for payload in EXPECTED_FIRST_ERRORS
    ]
    report = collect_rows(
        plans.tenant_config_validation(
            spark, write_warehouse(tmp_path, tenant_configs=configs)
        )
    )
    assert {row[0]: row[1] for row in report} == {
        str(payload): error for payload, error in EXPECTED_FIRST_ERRORS.items()
    }
    assert all(set(values) == {None} for _, error, *values in report if error)


def test_event_weights_fall_back_to_defaults_per_key(spark, tmp_path):
    config = make_tenant(
        "acme", engagement_weights={"like": 0, "comment": 5, "quiz": 0.5, "Poll": 40}
    )
    rows = collect_rows(
        plans.tenant_event_weights(
            spark, write_warehouse(tmp_path, tenant_configs=[config])
        )
    )
    weights = {key: (weight, is_default) for _, key, _, weight, is_default in rows}
    expected = {
        "like": (0, False),
        "comment": (5, False),
        "quiz": (0.5, False),
        "poll": (6, True),
    }
    assert expected.items() <= weights.items()
    assert [weight for weight, _ in weights.values()] == TenantSettings.from_json(
        config["payload"]
    ).weights


def test_environment_resolves_tables_and_omits_password_from_repr(monkeypatch):
    monkeypatch.setenv("APP_PASSWORD", "made-up-secret")
    environment = Environment.from_yaml(ENVIRONMENT_YAML)
    assert environment.sources.address("shop_orders") == "/lake/order"
    assert environment.sources.address("push_outs") == "/lake/push_outs.parquet"
    assert environment.database.properties == {
        "user": "app",
        "password": "made-up-secret",
    }
    assert "made-up-secret" not in repr(environment)


@pytest.mark.parametrize(
    ("text", "key"),
    [
        ("[", "environment"),
        ("", "environment"),
        ("output: /results", "sources"),
        (ENVIRONMENT_YAML.replace("output: /results", "output: 3"), "output"),
        ("{sources: {format: orc}, output: /results}", "sources.location"),
        (
            "{sources: {location: /lake, tables: {orders: x}}, output: /results}",
            "sources.tables.orders",
        ),
        (
            "{sources: {location: x, table_options: {push_outs: 4}}, output: y}",
            "sources.table_options.push_outs",
        ),
        (ENVIRONMENT_YAML.replace("table: segments, ", ""), "database.table"),
        (
            ENVIRONMENT_YAML.replace(
                "staging_table: staging", "staging_table: Segments"
            ),
            "database.staging_table",
        ),
        (
            ENVIRONMENT_YAML.replace("APP_PASSWORD", "NOT_SET_ANYWHERE"),
            "database.password_variable",
        ),
    ],
)
def test_environment_errors_identify_invalid_key(monkeypatch, text, key):
    monkeypatch.setenv("APP_PASSWORD", "made-up-secret")
    with pytest.raises(SettingsError) as exc_info:
        Environment.from_yaml(text)
    assert exc_info.value.key == key


def test_example_configs_are_valid(monkeypatch):
    monkeypatch.setenv("SEGMENTS_DB_PASSWORD", "made-up-secret")
    examples_dir = Path(__file__).parent.parent / "examples"
    assert (
        Environment.from_yaml((examples_dir / "environment.yaml").read_text()).database
        is not None
    )
    jdbc_sources = Environment.from_yaml(
        (examples_dir / "relational.yaml").read_text()
    ).sources
    assert jdbc_sources.options_of("shop_orders").keys() == {
        "url",
        "partitionColumn",
        "numPartitions",
    }
    assert (
        TenantSettings.from_json(
            (examples_dir / "tenant.json").read_text()
        ).revenue_high_override
        == 500
    )


def test_month_ends_stop_at_last_complete_month():
    assert month_ends(date(2024, 3, 31), 2) == [date(2024, 2, 29), date(2024, 3, 31)]
    assert month_ends(date(2024, 1, 30), 2) == [date(2023, 11, 30), date(2023, 12, 31)]


def test_reporting_date_prefers_argument_then_env_var_then_today(monkeypatch):
    monkeypatch.setenv(AS_OF_ENV_VAR, "2031-02-03")
    assert [resolve_reporting_date(date(2020, 1, 1)), resolve_reporting_date(None)] == [
        date(2020, 1, 1),
        date(2031, 2, 3),
    ]
    monkeypatch.delenv(AS_OF_ENV_VAR)
    assert (
        datetime.now(UTC).date()
        <= resolve_reporting_date(None)
        <= datetime.now(UTC).date()
    )
