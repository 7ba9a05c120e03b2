"""Column expressions used by the operators; all run inside Spark's code generation."""

from rechargeflow.functions.measures import (
    charge_amount,
    is_decimal_text,
    is_success,
    success_latency_ms,
)
from rechargeflow.functions.stages import canonical_stage
from rechargeflow.functions.timestamps import compact_timestamp, is_compact_timestamp

__all__ = [
    "canonical_stage",
    "charge_amount",
    "compact_timestamp",
    "is_compact_timestamp",
    "is_decimal_text",
    "is_success",
    "success_latency_ms",
]
