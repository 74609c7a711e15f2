"""Warehouse sources: logical table names, declared schemas, and batch and streaming reads."""

from patronlens.sources.catalog import Catalog, Source, Warehouse
from patronlens.sources.schemas import SCHEMAS

__all__ = ["SCHEMAS", "Catalog", "Source", "Warehouse"]
