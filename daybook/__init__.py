"""Spark jobs for a society's accounting, bank reconciliation and member billing."""

from daybook.period import Period
from daybook.session import build_session

__all__ = ["Period", "build_session"]
