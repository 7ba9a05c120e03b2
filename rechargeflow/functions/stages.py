"""Order-stage names: a service name matches a stage ignoring case, without trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rechargeflow.schema import STAGES


def canonical_stage(service_name: Column, stages: tuple[str, ...] = STAGES) -> Column:
    """The canonical stage name the service name equals ignoring case, else NULL."""
    lowered = F.lower(service_name)
    expr = None
    for stage in stages:
        cond = lowered == F.lit(stage.lower())
        expr = F.when(cond, F.lit(stage)) if expr is None else expr.when(cond, F.lit(stage))
    return expr


def is_stage(stage_col: Column, stage: str) -> Column:
    """Filter for one stage on a column produced by :func:`canonical_stage`; never null."""
    return F.coalesce(stage_col == F.lit(stage), F.lit(False))
