"""Spark library for care coordination data: relational model, constraints and jobs."""

from carefold.session import create_session
from carefold.sources.database import Database
from carefold.sources.scratch import scratch_scope

__all__ = ["Database", "create_session", "scratch_scope"]
