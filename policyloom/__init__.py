"""Spark pipelines that build a policy report, audits and analytics from a life insurer's raw extracts."""

from policyloom.session import build_session
from policyloom.sources.catalog import Sources
from policyloom.sources.tables import Table

__all__ = ["Sources", "Table", "build_session"]
