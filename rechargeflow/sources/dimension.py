"""The province dimension: ``<code> <name>`` lines to a code -> name table.

Each line is trimmed and split on runs of whitespace; lines with fewer than
two tokens are skipped and tokens after the second are ignored. When a code is
listed more than once, the line with the greatest line number wins, decided by
``max_by`` in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parse_province_lines(lines: DataFrame, line_col: str = "line", line_no_col: str = "line_no") -> DataFrame:
    """``province_code, province`` with one row per code, from numbered lines."""
    tokens = F.filter(F.split(F.col(line_col), r"\s+"), lambda t: t != F.lit(""))
    parsed = lines.select(F.col(line_no_col).alias("line_no"), tokens.alias("tokens")).where(
        F.size("tokens") >= 2
    )
    return parsed.groupBy(F.col("tokens").getItem(0).alias("province_code")).agg(
        F.max_by(F.col("tokens").getItem(1), F.col("line_no")).alias("province")
    )


def read_province_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a dimension text file (UTF-8, one ``code name`` per line) with their order.

    ``line_no`` increases with the position of the line in the file (it is not
    consecutive), which is all that "the later line wins" needs.
    """
    text = spark.read.text(path)
    return text.select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def load_province_dimension(spark: SparkSession, path: str) -> DataFrame:
    """Reads and parses a dimension text file."""
    return parse_province_lines(read_province_lines(spark, path))
