"""Spark jobs that turn the monthly drop of a company registry into documents and analytics."""

from firmbook.models.catalog import Models
from firmbook.session import build_session
from firmbook.settings import Settings
from firmbook.sources.tables import Tables

__all__ = ["Models", "Settings", "Tables", "build_session"]
