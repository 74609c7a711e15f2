"""YAML configuration for a deployment's sources and sinks."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

import yaml

from patronlens.errors import SettingsError
from patronlens.sinks import Database
from patronlens.sources import SCHEMAS, Warehouse


@dataclass(frozen=True)
class Environment:
    """A deployment's source tables, output directory and optional application database."""

    sources: Warehouse
    output: str
    database: Database | None = None

    @classmethod
    def from_yaml(cls, text: str) -> Environment:
        """Parse and validate the config. Errors give the full path of a missing, unknown or wrongly typed key."""
        try:
            raw_config = yaml.safe_load(text)
        except yaml.YAMLError as error:
            raise SettingsError("environment", "is not well-formed YAML") from error
        if not isinstance(raw_config, dict):
            raise SettingsError("environment", "must be a YAML mapping")
        config = _validate_section(
            raw_config,
            "",
            required={"sources": dict, "output": str},
            optional={"database": dict},
        )
        database = (
            _parse_database_config(config["database"]) if "database" in config else None
        )
        return cls(
            _parse_warehouse_config(config["sources"]), config["output"], database
        )


def _parse_warehouse_config(section: Mapping[str, Any]) -> Warehouse:
    optional = {
        "format": str,
        "tables": dict,
        "options": dict,
        "table_options": dict,
        "files_per_batch": int,
    }
    config = _validate_section(
        section, "sources.", required={"location": str}, optional=optional
    )
    tables = _validate_section(
        config.pop("tables", {}),
        "sources.tables.",
        required={},
        optional=dict.fromkeys(SCHEMAS, str),
    )
    table_options = _validate_section(
        config.pop("table_options", {}),
        "sources.table_options.",
        {},
        dict.fromkeys(SCHEMAS, dict),
    )
    return Warehouse(tables=tables, table_options=table_options, **config)


def _parse_database_config(section: Mapping[str, Any]) -> Database:
    required = {"url": str, "table": str, "staging_table": str}
    optional = {
        "user": str,
        "password": str,
        "password_variable": str,
        "properties": dict,
        "connections": int,
    }
    config = _validate_section(section, "database.", required, optional)
    properties = {
        name: str(value) for name, value in config.pop("properties", {}).items()
    }
    properties |= {
        name: config.pop(name) for name in ("user", "password") if name in config
    }
    if env_var := config.pop("password_variable", None):
        if env_var not in os.environ:
            raise SettingsError(
                "database.password_variable", f"names {env_var}, which is not set"
            )
        properties["password"] = os.environ[env_var]
    return Database(properties=properties, **config)


def _validate_section(
    section: Mapping[str, Any],
    prefix: str,
    required: Mapping[str, type],
    optional: Mapping[str, type],
) -> dict[str, Any]:
    config = {key: value for key, value in section.items() if value is not None}
    for key in required:
        if key not in config:
            raise SettingsError(f"{prefix}{key}", "is required")
    for key, value in config.items():
        expected_type = required.get(key) or optional.get(key)
        if expected_type is None:
            raise SettingsError(f"{prefix}{key}", "is not known")
        if not isinstance(value, expected_type):
            raise SettingsError(
                f"{prefix}{key}", f"must be of type {expected_type.__name__}"
            )
    return config
