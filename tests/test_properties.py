"""Property test: facts from random, messy records equal a plain-Python reading of the rules.

The records are made up by Hypothesis for the test: stage names in any case,
odd statuses and fees, impossible or short times, unknown provinces and junk
lines.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import compact, dimension_frame, log_frame
from rechargeflow.operators.facts import notification_facts

PROVINCES = [("100", "North"), ("200", "South")]
ABSENT = object()
BASE = dt.datetime(2026, 6, 1, 12, 0, 0)

start_times = st.integers(min_value=-3 * 86400 * 1000, max_value=3 * 86400 * 1000).map(
    lambda ms: BASE + dt.timedelta(milliseconds=ms)
)


@st.composite
def messages(draw):
    if draw(st.integers(0, 9)) == 0:
        return draw(st.sampled_from(["", "   ", "null", "[{}]", '{"serviceName":"reChargeNotifyReq"', "WARN x"]))
    start = draw(start_times)
    rec = {}
    fields = {
        "serviceName": st.sampled_from(["reChargeNotifyReq", "RECHARGENOTIFYREQ", "rechargenotifyreq",
                                        "sendRechargeReq", "payNotifyReq", "bogus", ABSENT]),
        "bussinessRst": st.sampled_from(["0000", "9999", " 0000", None, ABSENT]),
        "chargefee": st.sampled_from(["1000", "1000.00", "12.345", "abc", "", 500, "-5", "1e3", ABSENT]),
        "requestId": st.sampled_from(["ok", "ok", "ok", "month13", "short", ABSENT]),
        "receiveNotifyTime": st.sampled_from(["ok", "ok", "ok", "digits16", ABSENT]),
        "provinceCode": st.sampled_from(["100", "200", "999", " 100", None, ABSENT]),
    }
    for key, strategy in fields.items():
        value = draw(strategy)
        if value is ABSENT:
            continue
        if key == "requestId":
            value = {"ok": compact(start) + "000000000000001", "month13": "2026130112000000000000",
                     "short": compact(start)[:16]}[value]
        if key == "receiveNotifyTime":
            end = start + dt.timedelta(milliseconds=draw(st.integers(-5000, 900_000)))
            value = compact(end) if value == "ok" else compact(end)[:16]
        rec[key] = value
    text = json.dumps(rec, separators=(",", ":") if draw(st.booleans()) else (", ", ": "))
    return text if draw(st.booleans()) else "  " + text + "\r"


def _time(text):
    if not isinstance(text, str) or not re.match(r"^[0-9]{17}", text) or text[:4] == "0000":
        return None
    try:
        return dt.datetime.strptime(text[:14], "%Y%m%d%H%M%S").replace(microsecond=int(text[14:17]) * 1000)
    except ValueError:
        return None


def _fee_ok(fee):
    if not isinstance(fee, str) or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", fee):
        return False
    return abs(Decimal(fee).quantize(Decimal("0.01"), ROUND_HALF_UP)) < Decimal(10) ** 16


def expected_facts(values):
    names = dict(PROVINCES)
    out = set()
    for msg_id, value in enumerate(values, start=1):
        body = value.strip(" \t\r\n")
        try:
            obj = json.loads(body) if body.startswith("{") and body.endswith("}") else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            continue
        as_text = {k: (str(v) if isinstance(v, int) and not isinstance(v, bool) else v) for k, v in obj.items()}
        stage = as_text.get("serviceName")
        if not isinstance(stage, str) or stage.lower() != "rechargenotifyreq":
            continue
        start, end = _time(as_text.get("requestId")), _time(as_text.get("receiveNotifyTime"))
        ok = as_text.get("bussinessRst") == "0000"
        fee = as_text.get("chargefee")
        if start is None or end is None or (ok and not _fee_ok(fee)):
            continue
        rid = as_text["requestId"]
        amount = Decimal(fee).quantize(Decimal("0.01"), ROUND_HALF_UP) if ok else Decimal("0.00")
        latency = int((end - start) / dt.timedelta(milliseconds=1)) if ok else 0
        code = as_text.get("provinceCode")
        out.add((msg_id, rid[:8], rid[:10], rid[:12], names.get(code, ""), int(ok), amount, latency))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(messages(), min_size=1, max_size=40))
def test_facts_follow_the_rules(spark, values):
    log = log_frame(spark, values)
    got = {
        (r.msg_id, r.day, r.hour, r.minute, r.province, r.is_success, r.amount, r.latency_ms)
        for r in notification_facts(log, dimension_frame(spark, PROVINCES)).collect()
    }
    assert got == expected_facts(values)
