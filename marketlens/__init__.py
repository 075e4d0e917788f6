"""Marketplace analytics on PySpark: loading, validation, reports, dashboards and feeds."""

from marketlens.dashboard.slices import Slice
from marketlens.session import build_session
from marketlens.sources.tables import Marketplace

__all__ = ["Marketplace", "Slice", "build_session"]
