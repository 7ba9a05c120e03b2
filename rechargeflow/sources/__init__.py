"""Readers: the message log, the province dimension and stored stream positions."""

from rechargeflow.sources.dimension import (
    load_province_dimension,
    parse_province_lines,
    read_province_lines,
)
from rechargeflow.sources.log import (
    file_log_stream,
    kafka_log_stream,
    kafka_source_options,
    read_log_table,
    read_log_text,
    text_log_stream,
)
from rechargeflow.sources.offsets import (
    commit_offsets,
    parse_stored_offsets,
    resume_from_stored_offsets,
    starting_offsets_json,
)

__all__ = [
    "commit_offsets",
    "file_log_stream",
    "kafka_log_stream",
    "kafka_source_options",
    "load_province_dimension",
    "parse_province_lines",
    "parse_stored_offsets",
    "read_log_table",
    "read_log_text",
    "read_province_lines",
    "resume_from_stored_offsets",
    "starting_offsets_json",
    "text_log_stream",
]
