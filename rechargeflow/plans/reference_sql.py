"""Reference SQL (DuckDB) for the batch queries, used to test the Spark jobs.

The SQL works from the raw tables with DuckDB's own JSON reader, so it checks
the Spark decoding independently. Shared steps are common table expressions;
``reference_query(name)`` joins those a query needs with its final select.
Tables are read as views named like the input tables (``topup_log``,
``province_lines``, ``counter_snapshot``, ``daily_province_archive``,
``consumer_offsets``).
"""

from __future__ import annotations

# Each line as a JSON object or not, and the seven fields (a repeated key keeps its last value).
DECODED_LOG_SQL = r"""
log_src AS (
  SELECT msg_id, value,
         regexp_matches(value, '^[ \t\r\n]*\{(?s:.*)\}[ \t\r\n]*$') AS shaped,
         CASE WHEN json_valid(value) THEN value END AS vj
  FROM topup_log
),
log_obj AS (
  SELECT msg_id, value, vj,
         coalesce(shaped AND vj IS NOT NULL AND json_type(vj) = 'OBJECT', false) AS is_object
  FROM log_src
),
log_kv AS (
  SELECT o.msg_id, e.key,
         {'v': CASE WHEN e.type = 'NULL' THEN NULL
                    WHEN e.type = 'VARCHAR' THEN json_extract_string(e.value, '$')
                    ELSE CAST(e.value AS VARCHAR) END} AS sv,
         e.id
  FROM (SELECT msg_id, vj FROM log_obj WHERE is_object) o, json_each(o.vj) e
  WHERE e.key IN ('serviceName', 'bussinessRst', 'chargefee', 'requestId', 'provinceCode',
                  'receiveNotifyTime', 'endReqTime', 'orderId', 'gateway_id', 'retMsg')
),
log_fields AS (
  SELECT msg_id,
         arg_max(sv, id) FILTER (WHERE key = 'serviceName').v AS service_name,
         arg_max(sv, id) FILTER (WHERE key = 'bussinessRst').v AS business_result,
         arg_max(sv, id) FILTER (WHERE key = 'chargefee').v AS charge_fee,
         arg_max(sv, id) FILTER (WHERE key = 'requestId').v AS request_id,
         arg_max(sv, id) FILTER (WHERE key = 'provinceCode').v AS province_code,
         arg_max(sv, id) FILTER (WHERE key = 'receiveNotifyTime').v AS receive_notify_time,
         arg_max(sv, id) FILTER (WHERE key = 'endReqTime').v AS end_req_time,
         arg_max(sv, id) FILTER (WHERE key = 'orderId').v AS order_id,
         arg_max(sv, id) FILTER (WHERE key = 'gateway_id').v AS gateway_id,
         arg_max(sv, id) FILTER (WHERE key = 'retMsg').v AS result_message
  FROM log_kv GROUP BY msg_id
),
decoded AS (
  SELECT o.msg_id, o.value, o.is_object,
         f.service_name, f.business_result, f.charge_fee, f.request_id, f.province_code,
         f.receive_notify_time, f.end_req_time, f.order_id, f.gateway_id, f.result_message,
         CASE lower(f.service_name)
           WHEN 'makeneworder' THEN 'makeNewOrder'
           WHEN 'sendpayreq' THEN 'sendPayReq'
           WHEN 'paynotifyreq' THEN 'payNotifyReq'
           WHEN 'sendrechargereq' THEN 'sendRechargeReq'
           WHEN 'rechargenotifyreq' THEN 'reChargeNotifyReq'
         END AS stage
  FROM log_obj o LEFT JOIN log_fields f USING (msg_id)
)"""

# Typed times, success flag and the first reject reason of each line.
CLASSIFIED_LOG_SQL = r"""
typed AS (
  SELECT *,
    CASE WHEN regexp_matches(request_id, '^[0-9]{17}') AND substr(request_id, 1, 4) <> '0000'
         THEN try_strptime(substr(request_id, 1, 17), '%Y%m%d%H%M%S%g') END AS request_ts,
    CASE WHEN regexp_matches(end_text, '^[0-9]{17}') AND substr(end_text, 1, 4) <> '0000'
         THEN try_strptime(substr(end_text, 1, 17), '%Y%m%d%H%M%S%g') END AS end_ts,
    coalesce(business_result = '0000', false) AS ok,
    coalesce(regexp_full_match(charge_fee, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             AND TRY_CAST(charge_fee AS DECIMAL(18,2)) IS NOT NULL, false) AS fee_ok
  FROM (SELECT *, CASE stage WHEN 'sendRechargeReq' THEN end_req_time
                             WHEN 'reChargeNotifyReq' THEN receive_notify_time END AS end_text
        FROM decoded)
),
classified AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'not_json'
         WHEN stage IN ('sendRechargeReq', 'reChargeNotifyReq') AND request_ts IS NULL THEN 'bad_request_id'
         WHEN stage IN ('sendRechargeReq', 'reChargeNotifyReq') AND end_ts IS NULL THEN 'bad_end_time'
         WHEN stage IN ('sendRechargeReq', 'reChargeNotifyReq') AND ok AND NOT fee_ok THEN 'bad_fee'
    END AS reject_reason
  FROM typed
)"""

# Province code -> name; the greatest line number wins.
PROVINCE_DIMENSION_SQL = r"""
prov_tokens AS (
  SELECT line_no, list_filter(regexp_split_to_array(line, '\s+'), lambda x: x <> '') AS t
  FROM province_lines
),
province_dim AS (
  SELECT t[1] AS province_code, arg_max(t[2], line_no) AS province
  FROM prov_tokens WHERE len(t) >= 2 GROUP BY 1
)"""


def _facts_sql(name: str, stage: str) -> str:
    return f"""
{name} AS (
  SELECT c.msg_id, c.request_id,
         substr(c.request_id, 1, 8) AS day, substr(c.request_id, 1, 10) AS hour,
         substr(c.request_id, 1, 12) AS minute,
         c.request_ts, c.end_ts, c.province_code, coalesce(d.province, '') AS province,
         CAST(CASE WHEN c.ok THEN 1 ELSE 0 END AS INTEGER) AS is_success,
         CAST(CASE WHEN c.ok THEN TRY_CAST(c.charge_fee AS DECIMAL(18,2)) ELSE 0 END AS DECIMAL(18,2)) AS amount,
         CAST(CASE WHEN c.ok THEN epoch_ms(c.end_ts) - epoch_ms(c.request_ts) ELSE 0 END AS BIGINT) AS latency_ms
  FROM classified c LEFT JOIN province_dim d ON c.province_code = d.province_code
  WHERE c.stage = '{stage}' AND c.reject_reason IS NULL
)"""


# Accepted top-up notifications and requests as typed facts.
NOTIFICATION_FACTS_SQL = _facts_sql("nfacts", "reChargeNotifyReq")
REQUEST_FACTS_SQL = _facts_sql("rfacts", "sendRechargeReq")

_FRAGMENTS = {
    "decoded": DECODED_LOG_SQL,
    "classified": CLASSIFIED_LOG_SQL,
    "province_dim": PROVINCE_DIMENSION_SQL,
    "nfacts": NOTIFICATION_FACTS_SQL,
    "rfacts": REQUEST_FACTS_SQL,
}
_NEEDS = {
    "decoded": (),
    "classified": ("decoded",),
    "province_dim": (),
    "nfacts": ("decoded", "classified", "province_dim"),
    "rfacts": ("decoded", "classified", "province_dim"),
}

_MEASURES = """count(*)::BIGINT AS orders, sum(is_success)::BIGINT AS successes,
  sum(amount)::DECIMAL(38,2) AS amount, sum(latency_ms)::BIGINT AS latency_ms"""


def _counter_upsert_sql(key: str, key_length: int, suffix: str) -> str:
    """Stored counters of one key length plus the log's deltas for that grain."""
    fields = (("total_order", "totalOrder", "o"), ("total_money", "totalMoney", "a"),
              ("total_success_order", "totalSuccessOrder", "s"), ("total_millis_time", "totalMillisTime", "l"))
    pivots = ",\n    ".join(
        f"max(CASE WHEN field = '{f}{suffix}' THEN TRY_CAST(trim(field_value) AS DECIMAL(38,2)) END) AS {c}"
        for c, f, _ in fields
    )
    outs = ",\n  ".join(
        f"CAST(CASE WHEN d.k IS NOT NULL THEN coalesce(s.{c}, 0) + d.{m} ELSE s.{c} END AS DECIMAL(38,2)) AS {c}"
        for c, _, m in fields
    )
    return f"""
WITH stored AS (
  SELECT counter_key,
    {pivots}
  FROM counter_snapshot WHERE length(counter_key) = {key_length} GROUP BY counter_key
),
delta AS (
  SELECT {key} AS k, count(*) AS o, sum(amount) AS a, sum(is_success) AS s, sum(latency_ms) AS l
  FROM nfacts GROUP BY {key}
)
SELECT coalesce(s.counter_key, d.k) AS counter_key,
  {outs}
FROM stored s FULL OUTER JOIN delta d ON s.counter_key = d.k"""


# Final selects, with the shared steps each one uses.
QUERY_SQL: dict[str, tuple[tuple[str, ...], str]] = {
    "log_line_decode": (("decoded",), """
SELECT msg_id, is_object, service_name, business_result, charge_fee, request_id, province_code,
       receive_notify_time, end_req_time FROM decoded"""),
    "rejected_log_lines": (("classified",), """
SELECT msg_id, reject_reason AS reason, value FROM classified WHERE reject_reason IS NOT NULL"""),
    "stage_routing": (("decoded",), "SELECT msg_id, stage FROM decoded WHERE is_object"),
    "province_dimension": (("province_dim",), "SELECT province_code, province FROM province_dim"),
    "province_code_lookup": (("decoded", "province_dim"), """
SELECT c.province_code, coalesce(d.province, '') AS province, c.records
FROM (SELECT province_code, count(*)::BIGINT AS records FROM decoded WHERE is_object GROUP BY 1) c
LEFT JOIN province_dim d ON c.province_code = d.province_code"""),
    "stage_volume_by_day": (("decoded",), """
SELECT CASE WHEN length(request_id) >= 8 THEN substr(request_id, 1, 8) END AS day, stage,
       count(*)::BIGINT AS records,
       sum(CASE WHEN business_result = '0000' THEN 1 ELSE 0 END)::BIGINT AS successes
FROM decoded WHERE stage IS NOT NULL GROUP BY 1, 2"""),
    "notification_facts": (("nfacts",), "SELECT * FROM nfacts"),
    "request_facts": (("rfacts",), "SELECT * FROM rfacts"),
    "daily_overview": (("nfacts",), f"SELECT day, {_MEASURES} FROM nfacts GROUP BY day"),
    "hourly_overview": (("nfacts",), f"SELECT hour, {_MEASURES} FROM nfacts GROUP BY hour"),
    "hourly_failures_by_province": (("nfacts",), """
SELECT hour, province, count(*)::BIGINT AS orders, (count(*) - sum(is_success))::BIGINT AS failures
FROM nfacts GROUP BY hour, province"""),
    "daily_orders_by_province": (("nfacts",), """
SELECT day, province, count(*)::BIGINT AS orders, sum(is_success)::BIGINT AS successes
FROM nfacts GROUP BY day, province"""),
    "hourly_amount_by_province": (("nfacts",), """
SELECT hour, province, sum(is_success)::BIGINT AS successes, sum(amount)::DECIMAL(38,2) AS amount
FROM nfacts GROUP BY hour, province"""),
    "daily_kpis": (("nfacts",), f"""
SELECT *, successes::DOUBLE / orders AS success_rate,
       CASE WHEN successes > 0 THEN latency_ms::DOUBLE / successes END AS avg_latency_ms
FROM (SELECT day, {_MEASURES} FROM nfacts GROUP BY day)"""),
    "request_daily_kpis": (("rfacts",), f"""
SELECT *, successes::DOUBLE / orders AS success_rate,
       CASE WHEN successes > 0 THEN latency_ms::DOUBLE / successes END AS avg_latency_ms
FROM (SELECT day, {_MEASURES} FROM rfacts GROUP BY day)"""),
    "hourly_trend": (("nfacts",), """
SELECT hour, count(*)::BIGINT AS orders, sum(is_success)::BIGINT AS successes,
       sum(is_success)::DOUBLE / count(*) AS success_rate
FROM nfacts GROUP BY hour ORDER BY hour"""),
    "hourly_distribution": (("nfacts",), """
SELECT hour, sum(is_success)::BIGINT AS successes, sum(amount)::DECIMAL(38,2) AS amount
FROM nfacts GROUP BY hour"""),
    "top_provinces": (("nfacts",), """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY orders DESC, province ASC) AS INTEGER) AS rank,
         province, orders, successes, successes::DOUBLE / orders AS success_rate
  FROM (SELECT province, count(*)::BIGINT AS orders, sum(is_success)::BIGINT AS successes
        FROM nfacts GROUP BY province)
) WHERE rank <= 10"""),
    "top_provinces_per_day": (("nfacts",), """
SELECT * FROM (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY orders DESC, province ASC) AS INTEGER) AS rank,
         province, orders, successes, successes::DOUBLE / orders AS success_rate
  FROM (SELECT day, province, count(*)::BIGINT AS orders, sum(is_success)::BIGINT AS successes
        FROM nfacts GROUP BY day, province)
) WHERE rank <= 10"""),
    "daily_province_success_rate": (("nfacts",), """
SELECT day, province, count(*)::BIGINT AS orders, sum(is_success)::BIGINT AS successes,
       sum(is_success)::DOUBLE / count(*) AS success_rate
FROM nfacts GROUP BY day, province"""),
    "top_failing_provinces": (("rfacts",), """
SELECT day, rank, province, failures FROM (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY failures DESC, province ASC) AS INTEGER) AS rank,
         province, failures
  FROM (SELECT day, province, (count(*) - sum(is_success))::BIGINT AS failures
        FROM rfacts GROUP BY day, province)
  WHERE failures > 0
) WHERE rank <= 3"""),
    "daily_requests_by_province": (("rfacts",), """
SELECT day, province, count(*)::BIGINT AS orders, sum(is_success)::BIGINT AS successes
FROM rfacts GROUP BY day, province"""),
    "minute_requests_by_province": (("rfacts",), """
SELECT day, hour, minute, province, count(*)::BIGINT AS orders, sum(is_success)::BIGINT AS successes,
       sum(amount)::DECIMAL(38,2) AS amount
FROM rfacts GROUP BY day, hour, minute, province"""),
    "hourly_requests_by_province": (("rfacts",), """
SELECT hour, province, count(*)::BIGINT AS orders, sum(is_success)::BIGINT AS successes,
       sum(amount)::DECIMAL(38,2) AS amount
FROM rfacts GROUP BY hour, province"""),
    "request_multi_grain_rollup": (("rfacts",), """
SELECT 'minute' AS grain, minute AS bucket, province, count(*)::BIGINT AS orders,
       sum(is_success)::BIGINT AS successes, sum(amount)::DECIMAL(38,2) AS amount
FROM rfacts GROUP BY minute, province
UNION ALL
SELECT 'hour', hour, province, count(*)::BIGINT, sum(is_success)::BIGINT, sum(amount)::DECIMAL(38,2)
FROM rfacts GROUP BY hour, province
UNION ALL
SELECT 'day', day, province, count(*)::BIGINT, sum(is_success)::BIGINT, sum(amount)::DECIMAL(38,2)
FROM rfacts GROUP BY day, province"""),
    "request_batch_job": (("rfacts",), """
SELECT day, hour, minute, province, count(*)::BIGINT AS orders, sum(is_success)::BIGINT AS successes,
       sum(amount)::DECIMAL(38,2) AS amount
FROM rfacts GROUP BY day, hour, minute, province"""),
    "notify_stream_job": (("nfacts",), """
SELECT day, hour, province, count(*)::BIGINT AS orders, sum(is_success)::BIGINT AS successes,
       (count(*) - sum(is_success))::BIGINT AS failures, sum(amount)::DECIMAL(38,2) AS amount,
       sum(latency_ms)::BIGINT AS latency_ms
FROM nfacts GROUP BY day, hour, province"""),
    "stream_running_totals": (("nfacts",), f"""
SELECT 'day' AS grain, day AS bucket, {_MEASURES} FROM nfacts GROUP BY day
UNION ALL
SELECT 'hour' AS grain, hour AS bucket, {_MEASURES} FROM nfacts GROUP BY hour"""),
    "daily_province_table_rerun": (("rfacts",), """
WITH fresh AS (
  SELECT day, province AS provience, count(*)::BIGINT AS total_order,
         sum(is_success)::BIGINT AS total_success_order
  FROM rfacts GROUP BY day, province
)
SELECT day, provience, total_order::BIGINT AS total_order, total_success_order::BIGINT AS total_success_order
FROM daily_province_archive WHERE day NOT IN (SELECT day FROM fresh)
UNION ALL
SELECT * FROM fresh"""),
    "commit_consumer_offsets": ((), """
WITH fresh AS (
  SELECT 'topup-kpi' AS group_id, topic || '-' || CAST(msg_partition AS VARCHAR) AS offset_field,
         CAST(max(msg_offset) + 1 AS VARCHAR) AS offset_value
  FROM topup_log GROUP BY topic, msg_partition
)
SELECT DISTINCT group_id, offset_field, offset_value FROM consumer_offsets o
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.group_id = o.group_id AND f.offset_field = o.offset_field)
UNION ALL
SELECT * FROM fresh"""),
    "resume_from_stored_offsets": ((), """
WITH stored AS (
  SELECT regexp_extract(offset_field, '^(.*)-([0-9]+)$', 1) AS topic,
         TRY_CAST(regexp_extract(offset_field, '^(.*)-([0-9]+)$', 2) AS INTEGER) AS msg_partition,
         max(TRY_CAST(trim(offset_value) AS BIGINT)) AS next_offset
  FROM consumer_offsets WHERE group_id = 'topup-kpi'
  GROUP BY 1, 2
  HAVING topic = 'topup-log' AND msg_partition IS NOT NULL AND max(TRY_CAST(trim(offset_value) AS BIGINT)) IS NOT NULL
)
SELECT l.msg_id, l.msg_partition, l.msg_offset FROM topup_log l
WHERE l.topic = 'topup-log' AND (
  NOT EXISTS (SELECT 1 FROM stored)
  OR EXISTS (SELECT 1 FROM stored s WHERE s.msg_partition = l.msg_partition AND l.msg_offset >= s.next_offset))"""),
    "log_replay_publish": ((), "SELECT value, CAST(NULL AS VARCHAR) AS key FROM topup_log"),
    "daily_counter_upsert": (("nfacts",), _counter_upsert_sql("day", 8, "")),
    "hourly_counter_upsert": (("nfacts",), _counter_upsert_sql("hour", 10, "_hour2")),
    "counter_expiry": (("nfacts",), """
WITH writes AS (
  SELECT 'day' AS grain, f.day AS bucket, timezone('UTC', l.publish_ts) AS ts, f.is_success, f.amount, f.latency_ms
  FROM nfacts f JOIN topup_log l USING (msg_id)
  UNION ALL
  SELECT 'hour', f.hour, timezone('UTC', l.publish_ts), f.is_success, f.amount, f.latency_ms
  FROM nfacts f JOIN topup_log l USING (msg_id)
),
gaps AS (
  SELECT *, lag(ts) OVER (PARTITION BY grain, bucket ORDER BY ts) AS prev_ts FROM writes
),
lives AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch_us(ts) - epoch_us(prev_ts) > 172800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY grain, bucket ORDER BY ts ROWS UNBOUNDED PRECEDING) AS life
  FROM gaps
),
current_life AS (
  SELECT * FROM (SELECT *, max(life) OVER (PARTITION BY grain, bucket) AS last_life FROM lives)
  WHERE life = last_life
),
as_of AS (SELECT max(timezone('UTC', publish_ts)) AS t FROM topup_log)
SELECT grain, bucket, count(*)::BIGINT AS orders, sum(is_success)::BIGINT AS successes,
       sum(amount)::DECIMAL(38,2) AS amount, sum(latency_ms)::BIGINT AS latency_ms, max(ts) AS last_write_ts
FROM current_life GROUP BY grain, bucket
HAVING max(ts) >= (SELECT t FROM as_of) - INTERVAL 172800 SECOND"""),
}
QUERY_SQL["order_funnel_by_day"] = (("decoded",), """
WITH per_order AS (
  SELECT CASE WHEN length(request_id) >= 8 THEN substr(request_id, 1, 8) END AS day, stage, order_id,
         count(*) AS messages
  FROM decoded WHERE stage IS NOT NULL AND order_id IS NOT NULL GROUP BY 1, 2, 3
),
per_stage AS (
  SELECT day, stage, count(*)::BIGINT AS orders, sum(messages)::BIGINT AS messages FROM per_order GROUP BY 1, 2
),
created AS (SELECT day, order_id FROM per_order WHERE stage = 'makeNewOrder'),
reached AS (
  SELECT p.day, p.stage, count(c.order_id) AS n
  FROM per_order p LEFT JOIN created c ON p.day IS NOT DISTINCT FROM c.day AND p.order_id = c.order_id GROUP BY 1, 2
)
SELECT p.day, p.stage, p.orders, p.messages,
       r.n::DOUBLE / nullif((SELECT count(*) FROM created c WHERE c.day IS NOT DISTINCT FROM p.day), 0) AS share_of_created
FROM per_stage p JOIN reached r ON p.day IS NOT DISTINCT FROM r.day AND p.stage = r.stage""")
QUERY_SQL["stream_crash_restart"] = QUERY_SQL["notify_stream_job"]
QUERY_SQL["stream_top_provinces"] = QUERY_SQL["top_provinces"]

_STORED_COUNTERS_SQL = """
stored AS (
  SELECT counter_key,
    max(TRY_CAST(trim(field_value) AS DECIMAL(38,2))) FILTER (WHERE field = 'totalOrder' || tail) AS o,
    max(TRY_CAST(trim(field_value) AS DECIMAL(38,2))) FILTER (WHERE field = 'totalMoney' || tail) AS a,
    max(TRY_CAST(trim(field_value) AS DECIMAL(38,2))) FILTER (WHERE field = 'totalSuccessOrder' || tail) AS s,
    max(TRY_CAST(trim(field_value) AS DECIMAL(38,2))) FILTER (WHERE field = 'totalMillisTime' || tail) AS l
  FROM (SELECT *, CASE length(counter_key) WHEN 10 THEN '_hour2' ELSE '' END AS tail FROM counter_snapshot
        WHERE length(counter_key) IN (8, 10))
  GROUP BY counter_key
)"""
QUERY_SQL["counter_repair_job"] = (("nfacts",), f"""
WITH {_STORED_COUNTERS_SQL},
fresh AS (
  SELECT unnest([day, hour]) AS k, count(*) AS o, sum(amount) AS a, sum(is_success) AS s, sum(latency_ms) AS l
  FROM nfacts GROUP BY 1
),
merged AS (
  SELECT coalesce(counter_key, k) AS counter_key, s.o AS old,
         coalesce(counter_key, k)[1:8] IN (SELECT day FROM nfacts) AS covered,
         s.o AS so, s.a AS sa, s.s AS ss, s.l AS sl, f.o, f.a, f.s, f.l
  FROM stored s FULL JOIN fresh f ON counter_key = k
)
SELECT counter_key, CASE WHEN covered THEN coalesce(o, 0) ELSE so END::DECIMAL(38,2) AS total_order,
       CASE WHEN covered THEN coalesce(a, 0) ELSE sa END::DECIMAL(38,2) AS total_money,
       CASE WHEN covered THEN coalesce(s, 0) ELSE ss END::DECIMAL(38,2) AS total_success_order,
       CASE WHEN covered THEN coalesce(l, 0) ELSE sl END::DECIMAL(38,2) AS total_millis_time,
       (old - CASE WHEN covered THEN coalesce(o, 0) ELSE so END)::DECIMAL(38,2) AS excess_order
FROM merged""")
QUERY_SQL["notify_stream_resume_job"] = (("nfacts",), f"""
WITH {_STORED_COUNTERS_SQL},
positions AS (SELECT offset_field, TRY_CAST(trim(offset_value) AS BIGINT) AS start FROM consumer_offsets WHERE group_id = 'topup-kpi'),
unread AS (
  SELECT msg_id FROM topup_log WHERE NOT EXISTS (FROM positions)
  UNION
  SELECT msg_id FROM topup_log JOIN positions ON offset_field = topic || '-' || msg_partition AND msg_offset >= start
),
fresh AS (
  SELECT unnest([day, hour]) AS k, count(*) AS o, sum(amount) AS a, sum(is_success) AS s, sum(latency_ms) AS l
  FROM nfacts WHERE msg_id IN (SELECT msg_id FROM unread) GROUP BY 1
)
SELECT coalesce(counter_key, k) AS counter_key,
       CASE WHEN k IS NULL THEN s.o ELSE coalesce(s.o, 0) + f.o END::DECIMAL(38,2) AS total_order,
       CASE WHEN k IS NULL THEN s.a ELSE coalesce(s.a, 0) + f.a END::DECIMAL(38,2) AS total_money,
       CASE WHEN k IS NULL THEN s.s ELSE coalesce(s.s, 0) + f.s END::DECIMAL(38,2) AS total_success_order,
       CASE WHEN k IS NULL THEN s.l ELSE coalesce(s.l, 0) + f.l END::DECIMAL(38,2) AS total_millis_time
FROM stored s FULL JOIN fresh f ON counter_key = k""")

QUERY_SQL["live_counter_stream_job"] = (("nfacts",), "WITH alive AS (" + QUERY_SQL["counter_expiry"][1].strip() + """)
SELECT bucket AS counter_key, e.field || CASE WHEN grain = 'hour' THEN '_hour2' ELSE '' END AS field,
       e.v AS field_value, last_write_ts + INTERVAL 172800 SECOND AS expires_at
FROM (SELECT *, unnest([{'field': 'totalOrder', 'v': orders::DECIMAL(38,2)}, {'field': 'totalMoney', 'v': amount},
                        {'field': 'totalSuccessOrder', 'v': successes::DECIMAL(38,2)},
                        {'field': 'totalMillisTime', 'v': latency_ms::DECIMAL(38,2)}]) AS e FROM alive)""")

QUERY_SQL["notify_stream_database_job"] = (("nfacts",), """
SELECT 'table12' AS table_name, NULL AS day, hour, province AS provience, NULL::BIGINT AS "totalOrder",
       NULL::BIGINT AS "totalSuccessOrder", count(*) FILTER (is_success = 0) AS "failureAmount", NULL::DECIMAL(38,2) AS money
FROM nfacts GROUP BY hour, province
UNION ALL
SELECT 'table13', day, NULL, province, count(*), sum(is_success)::BIGINT, NULL, NULL FROM nfacts GROUP BY day, province
UNION ALL
SELECT 'table14', NULL, hour, province, NULL, sum(is_success)::BIGINT, NULL, sum(amount)::DECIMAL(38,2)
FROM nfacts GROUP BY hour, province""")
# Both topics are decoded as one log; messages before the stored offsets are read by nobody.
BOTH_TOPICS_SQL = "all_messages AS (SELECT * FROM topup_log UNION ALL SELECT * FROM topup_retry_log)"
TWO_TOPIC_QUERIES = ("multi_topic_resume_job", "retry_recovery_report", "gateway_settlement_job")
QUERY_SQL["multi_topic_resume_job"] = (("nfacts",), """
WITH stored AS (
  SELECT DISTINCT offset_field, TRY_CAST(trim(offset_value) AS BIGINT) AS first FROM consumer_offsets WHERE group_id = 'topup-kpi'
),
marked AS (
  SELECT l.*, f.msg_id IS NOT NULL AS is_fact, f.is_success, f.amount, f.latency_ms, s.first,
         (SELECT count(*) FROM stored) = 0 OR coalesce(l.msg_offset >= s.first, false) AS is_read
  FROM topup_log l LEFT JOIN nfacts f USING (msg_id) LEFT JOIN stored s ON s.offset_field = l.topic || '-' || l.msg_partition
)
SELECT topic, msg_partition, count(*) FILTER (is_read) AS messages, count(*) FILTER (is_read AND is_fact) AS orders,
       coalesce(sum(is_success) FILTER (is_read), 0)::BIGINT AS successes,
       coalesce(sum(amount) FILTER (is_read), 0)::DECIMAL(38,2) AS amount,
       coalesce(sum(latency_ms) FILTER (is_read), 0)::BIGINT AS latency_ms,
       coalesce(max(msg_offset) FILTER (is_read) + 1, any_value(first)) AS next_offset
FROM marked GROUP BY topic, msg_partition""")

QUERY_SQL["failure_cause_report"] = (("nfacts",), """
WITH failed AS (
  SELECT f.day, f.province, c.business_result AS result_code, c.result_message,
         CASE WHEN c.fee_ok THEN TRY_CAST(c.charge_fee AS DECIMAL(18,2)) ELSE 0 END AS lost
  FROM nfacts f JOIN classified c USING (msg_id) WHERE f.is_success = 0
),
texts AS (
  SELECT day, province, result_code, result_message,
         row_number() OVER (PARTITION BY day, province, result_code ORDER BY count(*) DESC, result_message) AS place
  FROM failed WHERE result_message IS NOT NULL GROUP BY 1, 2, 3, 4
),
totals AS (SELECT day, province, count(*) AS n FROM nfacts GROUP BY 1, 2)
SELECT f.day, f.province, f.result_code, count(*) AS failures, count(*)::DOUBLE / any_value(t.n) AS failure_share,
       sum(f.lost)::DECIMAL(38,2) AS lost_amount, any_value(x.result_message) AS message
FROM failed f JOIN totals t USING (day, province)
LEFT JOIN texts x ON x.day = f.day AND x.province = f.province AND x.result_code IS NOT DISTINCT FROM f.result_code AND x.place = 1
GROUP BY 1, 2, 3""")
QUERY_SQL["retry_recovery_report"] = (("nfacts",), """
WITH facts AS (
  SELECT f.*, c.order_id, l.publish_ts, l.topic = 'topup-log-retry' AS retry
  FROM nfacts f JOIN classified c USING (msg_id) JOIN topup_log l USING (msg_id) WHERE c.order_id <> ''
),
failed AS (
  SELECT order_id, arg_min({'day': day, 'province': province, 'ts': end_ts}, (publish_ts, msg_id)) AS f
  FROM facts WHERE NOT retry GROUP BY 1 HAVING max(is_success) = 0
),
retried AS (
  SELECT order_id, max(is_success) AS ok,
         arg_min({'amount': amount, 'ts': end_ts}, (publish_ts, msg_id)) FILTER (is_success = 1) AS r
  FROM facts WHERE retry GROUP BY 1
)
SELECT f.day, f.province, count(*), count(ok), count(*) FILTER (ok = 1),
       coalesce(sum(r.amount), 0)::DECIMAL(38,2), avg((epoch_ms(r.ts) - epoch_ms(f.ts)) / 1000)
FROM failed LEFT JOIN retried USING (order_id) GROUP BY 1, 2""")
QUERY_SQL["gateway_settlement_job"] = (("classified",), """
WITH messages AS (
  SELECT c.*, l.publish_ts, l.topic = 'topup-log-retry' AS retry
  FROM classified c JOIN topup_log l USING (msg_id) WHERE ok AND order_id <> ''
),
paid AS (
  SELECT order_id, max(TRY_CAST(charge_fee AS DECIMAL(18,2))) FILTER (fee_ok) AS amount,
         arg_min({'gateway': gateway_id, 'day': CASE WHEN length(request_id) >= 8 THEN substr(request_id, 1, 8) END},
                 (publish_ts, msg_id)) AS b
  FROM messages WHERE stage = 'payNotifyReq' AND NOT retry GROUP BY 1
),
orders AS (
  SELECT *, order_id IN (SELECT order_id FROM messages WHERE stage = 'reChargeNotifyReq') AS done FROM paid
)
SELECT b.day, b.gateway, count(*), coalesce(sum(amount), 0)::DECIMAL(38,2),
       count(*) FILTER (done), coalesce(sum(amount) FILTER (done), 0)::DECIMAL(38,2),
       count(*) FILTER (NOT done), coalesce(sum(amount) FILTER (NOT done), 0)::DECIMAL(38,2), count(*) FILTER (amount IS NULL)
FROM orders GROUP BY 1, 2""")


def _with_dependencies(names: tuple[str, ...]) -> list[str]:
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _NEEDS[n]:
            visit(dep)
        if n not in order:
            order.append(n)

    for n in names:
        visit(n)
    return order


def reference_query(name: str) -> str:
    """The full DuckDB query for ``name``: shared steps as a WITH clause, then its select."""
    needs, body = QUERY_SQL[name]
    parts = [_FRAGMENTS[n].strip() for n in _with_dependencies(needs)]
    if name in TWO_TOPIC_QUERIES:
        # Inside the query the log's name stands for the messages of both topics.
        parts = [BOTH_TOPICS_SQL, *(p.replace("FROM topup_log", "FROM all_messages") for p in parts)]
        body = body.replace("topup_log l", "all_messages l")
    if not parts:
        return body.strip()
    body = body.strip()
    if body.upper().startswith("WITH "):
        return "WITH " + ",\n".join(parts) + ",\n" + body[5:]
    return "WITH " + ",\n".join(parts) + "\n" + body


def reference_queries() -> dict[str, str]:
    """All reference queries by name."""
    return {name: reference_query(name) for name in QUERY_SQL}
