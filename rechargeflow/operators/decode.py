"""Log decoding and stage routing.

``decode_log`` parses each line exactly once (one ``from_json`` in the plan)
and exposes the seven fields the jobs read, an ``is_object`` flag and the
canonical ``stage``. It works on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargeflow.functions.json_fields import log_fields, parse_log_array
from rechargeflow.functions.stages import canonical_stage
from rechargeflow.schema import LOG_FIELDS

DECODED_FIELDS: tuple[str, ...] = tuple(name for name, _ in LOG_FIELDS)


def evaluate_once(df: DataFrame, *cols: Column) -> DataFrame:
    """``df.select(*cols)``, with each column computed exactly once per row.

    The columns are produced by a generator that emits one row per input row.
    The optimizer does not copy a generator's expressions into later filters
    or projections, so an expensive column (a JSON parse, a timestamp) is not
    re-evaluated wherever a filter on it is pushed down.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


def decode_log(log: DataFrame, keep: Sequence[str] = ("msg_id",), value_col: str = "value",
               extra_fields: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    """Adds ``is_object``, the decoded fields and ``stage``; keeps ``keep`` and the raw value.

    ``extra_fields`` adds more (column, JSON key) pairs to the seven fields read by default.
    """
    keep = [c for c in keep if c != value_col]
    fields = LOG_FIELDS + tuple(extra_fields)
    value = F.col(value_col)
    parsed = evaluate_once(
        log, *[F.col(c) for c in keep], value.alias("value"), parse_log_array(value, fields).alias("_parsed")
    )
    decoded = parsed.select(*keep, "value", *log_fields(F.col("value"), F.col("_parsed"), fields))
    return decoded.withColumn("stage", canonical_stage(F.col("service_name")))


def decoded_lines(log: DataFrame) -> DataFrame:
    """One row per message: ``msg_id``, ``is_object`` and the seven decoded fields."""
    return decode_log(log).select("msg_id", "is_object", *DECODED_FIELDS)


def stage_routing(log: DataFrame) -> DataFrame:
    """One row per message that is an object: its ``msg_id`` and canonical ``stage``."""
    return decode_log(log).where(F.col("is_object")).select("msg_id", "stage")
