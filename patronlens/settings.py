"""Per-tenant business settings and default reporting dates."""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from enum import Enum

from patronlens.errors import SettingsError
from patronlens.event_kinds import EVENT_KINDS

# A scheduler can set this environment variable to pin the reporting date for all jobs in a run.
AS_OF_ENV_VAR = "PATRONLENS_AS_OF"


class SettingType(Enum):
    """The expected type of a setting's value."""

    INTEGER = "an integer"
    FRACTION = "a number from 0 to 1"
    NUMBER = "a number"
    WEIGHTS = "an object holding only numbers"


# Settings are validated in this order, and only the first error is reported.
REQUIRED_SETTINGS = {
    "expected_cycle_days": SettingType.INTEGER,
    "top_percentile": SettingType.FRACTION,
    "bottom_percentile": SettingType.FRACTION,
    "vip_purchase_min": SettingType.INTEGER,
}
OPTIONAL_SETTINGS = {
    "expected_lifespan_years": SettingType.NUMBER,
    "revenue_high_override": SettingType.NUMBER,
    "revenue_low_override": SettingType.NUMBER,
    "engagement_weights": SettingType.WEIGHTS,
}
ALL_SETTINGS = REQUIRED_SETTINGS | OPTIONAL_SETTINGS

# The Spark type of each setting that the customer rules read as a column.
SETTING_COLUMNS = {
    key: "bigint" if expected_type is SettingType.INTEGER else "double"
    for key, expected_type in ALL_SETTINGS.items()
    if expected_type is not SettingType.WEIGHTS
}


@dataclass(frozen=True)
class TenantSettings:
    """Customer segmentation and scoring settings for one tenant.

    Attributes:
        expected_cycle_days: expected days between orders; customers who go longer without one are Inactive.
        top_percentile, bottom_percentile: percentile cutoffs for the High and Low tiers.
        vip_purchase_min: minimum order count for a high spender to qualify as a VIP.
        expected_lifespan_years: horizon of the predicted lifetime value.
        revenue_high_override, revenue_low_override: fixed cutoffs that override the percentiles.
        engagement_weights: weights by event key; omitted kinds use their default weight.
    """

    expected_cycle_days: int = 30
    top_percentile: float = 0.75
    bottom_percentile: float = 0.25
    vip_purchase_min: int = 5
    expected_lifespan_years: float = 3
    revenue_high_override: float | None = None
    revenue_low_override: float | None = None
    engagement_weights: Mapping[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for key, expected_type in ALL_SETTINGS.items():
            value = getattr(self, key)
            if value is None and key in REQUIRED_SETTINGS:
                raise SettingsError(key, "is required")
            if value is not None and not _matches_type(value, expected_type):
                raise SettingsError(key, f"must be {expected_type.value}")

    @classmethod
    def from_json(cls, payload: str | None) -> TenantSettings:
        """Parse a JSON object. Unknown keys are ignored, null means unset, and duplicate keys use the last value."""
        try:
            parsed = json.loads(payload or "", parse_constant=_reject_json_constant)
        except ValueError as error:
            raise SettingsError(
                "payload", f"is not well-formed JSON: {error}"
            ) from error
        if not isinstance(parsed, dict):
            raise SettingsError("payload", "must be a JSON object")
        optional = {
            key: parsed[key] for key in OPTIONAL_SETTINGS if parsed.get(key) is not None
        }
        return cls(**{key: parsed.get(key) for key in REQUIRED_SETTINGS}, **optional)

    @property
    def weights(self) -> list[float]:
        """The weight of every event kind, in the order of ``EVENT_KINDS``."""
        return [
            self.engagement_weights.get(kind.weight_key, kind.default_weight)
            for kind in EVENT_KINDS
        ]


def resolve_reporting_date(as_of: date | None) -> date:
    """Return ``as_of``, falling back to ``PATRONLENS_AS_OF`` and then to the current UTC date."""
    env_date = os.environ.get(AS_OF_ENV_VAR)
    try:
        return as_of or (
            date.fromisoformat(env_date) if env_date else datetime.now(UTC).date()
        )
    except ValueError as error:
        raise SettingsError(
            AS_OF_ENV_VAR, "must be a date such as 2030-01-31"
        ) from error


def month_ends(end_date: date, months: int) -> list[date]:
    """Return the last ``months`` month-end dates on or before ``end_date``, oldest first."""
    dates = []
    cursor = end_date + timedelta(days=1)
    for _ in range(months):
        cursor = cursor.replace(day=1) - timedelta(days=1)
        dates.append(cursor)
    return dates[::-1]


def _matches_type(value: object, expected_type: SettingType) -> bool:
    if expected_type is SettingType.WEIGHTS:
        return isinstance(value, Mapping) and all(
            _matches_type(weight, SettingType.NUMBER) for weight in value.values()
        )
    if isinstance(value, bool) or not isinstance(value, int | float):
        return False
    if expected_type is SettingType.INTEGER:
        return isinstance(value, int) and -(2**63) <= value < 2**63
    return (
        0 <= value <= 1
        if expected_type is SettingType.FRACTION
        else abs(value) <= sys.float_info.max
    )


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON number")


DEFAULT_SETTINGS = TenantSettings()
