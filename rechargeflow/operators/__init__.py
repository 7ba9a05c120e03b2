"""DataFrame -> DataFrame steps of the KPI jobs."""

from rechargeflow.operators import counters, decode, facts, lookup, quality, reports, rollups

__all__ = ["counters", "decode", "facts", "lookup", "quality", "reports", "rollups"]
