"""Source option builders and the text log reader."""

from __future__ import annotations

import json

from rechargeflow.sources.log import kafka_intake_cap, kafka_source_options


def test_intake_cap_is_per_partition_rate_over_one_interval():
    assert kafka_intake_cap(12) == 100 * 5 * 12
    opts = kafka_source_options("broker:9092", "topup-log", partitions=12)
    assert opts["subscribe"] == "topup-log" and opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "6000"
    assert "assign" not in opts


def test_stored_offsets_assign_exactly_their_partitions():
    start = json.dumps({"topup-log": {"0": 589, "11": 472}})
    opts = kafka_source_options("broker:9092", "topup-log", partitions=12, starting_offsets=start, min_tasks=64)
    assert json.loads(opts["assign"]) == {"topup-log": [0, 11]}
    assert json.loads(opts["startingOffsets"]) == {"topup-log": {"0": 589, "11": 472}}
    assert "subscribe" not in opts and opts["minPartitions"] == "64"
