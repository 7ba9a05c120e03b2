"""Decoding, stage routing, timestamps and fee rules on hand-built lines."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import log_frame
from rechargeflow.functions.measures import charge_amount, is_decimal_text, is_success
from rechargeflow.functions.timestamps import compact_timestamp
from rechargeflow.operators.decode import decode_log, decoded_lines, stage_routing

# Made-up log lines covering the shapes a collector emits.
LINES = {
    "plain": '{"serviceName":"sendRechargeReq","bussinessRst":"0000","chargefee":"1000"}',
    "spaced": '  {"serviceName":"x"}\r',
    "tabbed": '\t{"serviceName":"x"}\n',
    "two_objects": '{"serviceName":"x"} {"serviceName":"y"}',
    "trailing_text": '{"serviceName":"x"} junk',
    "array": '[{"serviceName":"x"}]',
    "null": "null",
    "empty": "",
    "blank": "   ",
    "truncated": '{"serviceName":"x"',
    "free_text": "WARN [collector-1] buffer flush took 12 ms",
    "single_quotes": "{'serviceName':'x'}",
    "number_fee": '{"chargefee":5000}',
    "duplicate_key": '{"bussinessRst":"0000","bussinessRst":"9999"}',
    "duplicate_null": '{"bussinessRst":"0000","bussinessRst":null}',
    "escaped": '{"provinceCode":"\\u6210"}',
    "nested": '{"chargefee":{"v":1}}',
    "case_key": '{"ServiceName":"sendRechargeReq"}',
    "comma_objects": '{"serviceName":"x"},{"serviceName":"y"}',
}


def _decoded(spark):
    names = list(LINES)
    df = log_frame(spark, [LINES[n] for n in names])
    rows = {r.msg_id: r for r in decoded_lines(df).collect()}
    return {name: rows[i + 1] for i, name in enumerate(names)}


def test_object_detection(spark):
    d = _decoded(spark)
    objects = {"plain", "spaced", "tabbed", "number_fee", "duplicate_key", "duplicate_null",
               "escaped", "nested", "case_key"}
    for name, row in d.items():
        assert row.is_object == (name in objects), name
        if not row.is_object:
            assert row.service_name is None and row.charge_fee is None, name


def test_field_values(spark):
    d = _decoded(spark)
    assert d["plain"].service_name == "sendRechargeReq"
    assert d["plain"].charge_fee == "1000"
    assert d["number_fee"].charge_fee == "5000"
    assert d["duplicate_key"].business_result == "9999"
    assert d["duplicate_null"].business_result is None
    assert d["escaped"].province_code == "成"
    assert d["nested"].charge_fee == '{"v":1}'
    assert d["case_key"].service_name is None


def test_one_parse_in_plan(spark, capsys):
    df = log_frame(spark, list(LINES.values()))
    decode_log(df).where(F.col("stage") == "sendRechargeReq").select("msg_id", "request_id").explain()
    plan = capsys.readouterr().out
    assert plan.count("from_json") == 1


def test_stage_routing_ignores_case_but_not_spaces(spark):
    names = ["makeNewOrder", "SENDPAYREQ", "paynotifyreq", "SendRechargeReq", "rechargeNOTIFYreq",
             " sendPayReq", "refundReq", None]
    values = ['{"serviceName":%s}' % ("null" if n is None else '"%s"' % n) for n in names]
    got = {r.msg_id: r.stage for r in stage_routing(log_frame(spark, values)).collect()}
    assert [got[i + 1] for i in range(len(names))] == [
        "makeNewOrder", "sendPayReq", "payNotifyReq", "sendRechargeReq", "reChargeNotifyReq",
        None, None, None,
    ]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.booleans(), min_size=17, max_size=17))
def test_case_never_changes_the_stage(spark, flips):
    name = "reChargeNotifyReq"
    flipped = "".join(c.upper() if f else c.lower() for c, f in zip(name, flips))
    rows = stage_routing(log_frame(spark, ['{"serviceName":"%s"}' % flipped])).collect()
    assert rows[0].stage == name


def test_compact_timestamps(spark):
    cases = {
        "20260601050227129": dt.datetime(2026, 6, 1, 5, 2, 27, 129000),
        "20240229235959999": dt.datetime(2024, 2, 29, 23, 59, 59, 999000),
        "20260601050227129153480793175079": dt.datetime(2026, 6, 1, 5, 2, 27, 129000),
        "20261301050227129": None,  # month 13
        "20260230050227129": None,  # 30 February
        "20260601250227129": None,  # hour 25
        "20260601056027129": None,  # minute 60
        "20260601055960000": None,  # second 60
        "2026060105022712": None,  # 16 digits
        "2026060105022712x": None,
        "00000101000000000": None,  # year 0
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ts for r in df.select("t", compact_timestamp(F.col("t")).alias("ts")).collect()}
    assert got == cases


def test_timestamps_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("20260601050227129",)], "t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        millis = df.select(F.unix_millis(compact_timestamp(F.col("t")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert millis == int(dt.datetime(2026, 6, 1, 5, 2, 27, 129000, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_fee_and_success_rules(spark):
    rows = [
        ("0000", "1000", True, True, "1000.00"),
        ("0000", "1000.005", True, True, "1000.01"),
        ("0000", "abc", True, False, None),
        ("0000", "", True, False, None),
        ("0000", None, True, False, None),
        ("0000", "1e3", True, False, None),
        ("0000", " 1000", True, False, None),
        (" 0000", "1000", False, True, "0.00"),
        ("9999", "abc", False, False, "0.00"),
        (None, "1000", False, True, "0.00"),
    ]
    df = spark.createDataFrame([r[:2] for r in rows], "status string, fee string")
    ok = is_success(F.col("status"))
    got = df.select(
        ok.alias("ok"), is_decimal_text(F.col("fee")).alias("fee_ok"),
        charge_amount(ok, F.col("fee")).cast("string").alias("amount"),
    ).collect()
    for r, g in zip(rows, got):
        assert (g.ok, g.fee_ok) == (r[2], r[3]), r
        if r[2] and r[3] or not r[2]:
            assert g.amount == r[4], r


def test_dimension_file_later_line_wins(spark, tmp_path):
    from rechargeflow.sources.dimension import load_province_dimension

    # A made-up dimension file with a blank line, a tab and a repeated code.
    path = tmp_path / "city.txt"
    path.write_text("100 Alpha\n\n200\tBeta\n100 Gamma\r\n300 Delta Ray\n", encoding="utf-8")
    got = {r.province_code: r.province for r in load_province_dimension(spark, str(path)).collect()}
    assert got == {"100": "Gamma", "200": "Beta", "300": "Delta"}


def test_only_whole_lines_count_as_objects_and_numbers_keep_their_text(spark):
    # Made-up lines: the first four are not exactly one object.
    values = ['{"serviceName":"x"}] junk }', '{"serviceName":"x"},{"serviceName":"y"}', '{"serviceName":"x"}]}', '{"serviceName":"x"} {}',
              '{"serviceName":"x","chargefee":1000.00}', '{"chargefee" : 12345678.905 }', '{"retMsg":"a \\"chargefee\\": 1.50,","chargefee":"2"}',
              '{"chargefee":01}', '{"serviceName":"x"}, {"serviceName": "end of line"}] {}', '{"chargefee": -5 , "requestId" :1e3}']
    rows = {r.msg_id: r for r in decoded_lines(log_frame(spark, values, start_id=0)).collect()}
    assert [rows[i].is_object for i in range(10)] == [False] * 4 + [True] * 3 + [False, False, True]
    assert [rows[i].charge_fee for i in (4, 5, 6, 9)] == ["1000.00", "12345678.905", "2", "-5"]
    assert rows[9].request_id == "1e3"
