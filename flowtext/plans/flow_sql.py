"""Reference SQL (DuckDB dialect) for the flow jobs, over views named after the tables.

The flow dictionary is fixed, so the typed columns are spelled out here; the
conversion rules are those of :mod:`flowtext.functions.casts`.
"""

from __future__ import annotations


def _bigint(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS BIGINT) "
        f"WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(trunc(TRY_CAST(trim({x}) AS DOUBLE)) AS BIGINT) END"
    )


def _int(x: str) -> str:
    return f"TRY_CAST({_bigint(x)} AS INTEGER)"


def _double(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({x}), "
        f"'[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))') "
        f"THEN TRY_CAST(trim({x}) AS DOUBLE) END"
    )


# Flow records typed by the dictionary, identifiers other than srcip left out.
TYPED_FLOWS_SQL = f"""
SELECT _c0 AS srcip, _c4 AS proto, _c5 AS state, {_double('_c6')} AS dur,
  {_bigint('_c7')} AS sbytes, {_bigint('_c8')} AS dbytes, {_bigint('_c9')} AS sttl,
  {_bigint('_c10')} AS dttl, {_bigint('_c11')} AS sloss, {_bigint('_c12')} AS dloss,
  _c13 AS service, {_double('_c14')} AS Sload, {_double('_c15')} AS Dload,
  {_bigint('_c16')} AS Spkts, {_bigint('_c17')} AS Dpkts, {_bigint('_c18')} AS swin,
  {_bigint('_c19')} AS dwin, {_bigint('_c20')} AS stcpb, {_bigint('_c21')} AS dtcpb,
  {_bigint('_c22')} AS smeansz, {_bigint('_c23')} AS dmeansz, {_bigint('_c24')} AS trans_depth,
  {_bigint('_c25')} AS res_bdy_len, {_double('_c26')} AS Sjit, {_double('_c27')} AS Djit,
  {_double('_c30')} AS Sintpkt, {_double('_c31')} AS Dintpkt, {_double('_c32')} AS tcprtt,
  {_double('_c33')} AS synack, {_double('_c34')} AS ackdat, {_int('_c35')} AS is_sm_ips_ports,
  {_bigint('_c36')} AS ct_state_ttl, {_bigint('_c37')} AS ct_flw_http_mthd,
  {_int('_c38')} AS is_ftp_login, {_bigint('_c39')} AS ct_ftp_cmd, {_bigint('_c40')} AS ct_srv_src,
  {_bigint('_c41')} AS ct_srv_dst, {_bigint('_c42')} AS ct_dst_ltm, {_bigint('_c43')} AS ct_src_ltm,
  {_bigint('_c44')} AS ct_src_dport_ltm, {_bigint('_c45')} AS ct_dst_sport_ltm,
  {_bigint('_c46')} AS ct_dst_src_ltm, _c47 AS attack_cat, {_int('_c48')} AS Label
FROM flow_records
"""

# Cleaning steps 1-3: identifiers dropped, two categories repaired, missing ones filled.
PREPARED_FLOWS_SQL = f"""
SELECT * EXCLUDE (srcip, attack_cat),
  CASE attack_cat WHEN 'Fuzzers ' THEN 'Fuzzers' WHEN 'Reconnaissance ' THEN 'Reconnaissance'
       ELSE coalesce(attack_cat, 'Normal') END AS attack_cat_fixed
FROM ({TYPED_FLOWS_SQL})
"""

_FLOW_COLUMNS = (
    "proto, state, dur, sbytes, dbytes, sttl, dttl, sloss, dloss, service, Sload, Dload, Spkts, "
    "Dpkts, swin, dwin, stcpb, dtcpb, smeansz, dmeansz, trans_depth, res_bdy_len, Sjit, Djit, "
    "Sintpkt, Dintpkt, tcprtt, synack, ackdat, is_sm_ips_ports, ct_state_ttl, ct_flw_http_mthd, "
    "is_ftp_login, ct_ftp_cmd, ct_srv_src, ct_srv_dst, ct_dst_ltm, ct_src_ltm, ct_src_dport_ltm, "
    "ct_dst_sport_ltm, ct_dst_src_ltm, attack_cat, Label"
)

# Steps 1-3 with the flow columns in dictionary order.
PREPARED_ORDERED_SQL = f"""
SELECT {_FLOW_COLUMNS.replace('attack_cat,', 'attack_cat_fixed AS attack_cat,')}
FROM ({PREPARED_FLOWS_SQL})
"""

# The cleaned flow table: distinct rows of steps 1-3 with no NULL or NaN anywhere.
CLEAN_FLOWS_SQL = f"""
SELECT DISTINCT * FROM ({PREPARED_ORDERED_SQL}) p
WHERE NOT (
  proto IS NULL OR state IS NULL OR dur IS NULL OR sbytes IS NULL OR dbytes IS NULL OR sttl IS NULL
  OR dttl IS NULL OR sloss IS NULL OR dloss IS NULL OR service IS NULL OR Sload IS NULL
  OR Dload IS NULL OR Spkts IS NULL OR Dpkts IS NULL OR swin IS NULL OR dwin IS NULL
  OR stcpb IS NULL OR dtcpb IS NULL OR smeansz IS NULL OR dmeansz IS NULL OR trans_depth IS NULL
  OR res_bdy_len IS NULL OR Sjit IS NULL OR Djit IS NULL OR Sintpkt IS NULL OR Dintpkt IS NULL
  OR tcprtt IS NULL OR synack IS NULL OR ackdat IS NULL OR is_sm_ips_ports IS NULL
  OR ct_state_ttl IS NULL OR ct_flw_http_mthd IS NULL OR is_ftp_login IS NULL
  OR ct_ftp_cmd IS NULL OR ct_srv_src IS NULL OR ct_srv_dst IS NULL OR ct_dst_ltm IS NULL
  OR ct_src_ltm IS NULL OR ct_src_dport_ltm IS NULL OR ct_dst_sport_ltm IS NULL
  OR ct_dst_src_ltm IS NULL OR attack_cat IS NULL OR Label IS NULL
  OR isnan(dur) OR isnan(Sload) OR isnan(Dload) OR isnan(Sjit) OR isnan(Djit) OR isnan(Sintpkt)
  OR isnan(Dintpkt) OR isnan(tcprtt) OR isnan(synack) OR isnan(ackdat))
"""

ATTACK_CATEGORY_COUNTS_SQL = f"""
SELECT attack_cat, count(*) AS rows FROM ({CLEAN_FLOWS_SQL}) GROUP BY attack_cat
"""

PROTOCOL_DISTINCT_COUNT_SQL = """
SELECT count(DISTINCT _c4) + coalesce(max(CASE WHEN _c4 IS NULL THEN 1 ELSE 0 END), 0) AS protos
FROM flow_records
"""

FLOW_TARGET_CONFLICTS_SQL = f"""
SELECT attack_cat_fixed AS attack_cat, Label, count(*) AS rows FROM ({PREPARED_FLOWS_SQL})
WHERE Label IS NULL OR (attack_cat_fixed = 'Normal' AND Label <> 0)
   OR (attack_cat_fixed <> 'Normal' AND Label <> 1)
GROUP BY ALL
"""

FLOW_CLEANING_AUDIT_SQL = f"""
WITH p AS ({PREPARED_ORDERED_SQL}),
     g AS (SELECT *, count(*) AS copies FROM p GROUP BY ALL),
     c AS ({CLEAN_FLOWS_SQL})
SELECT 'raw' AS step, (SELECT count(*) FROM flow_records) AS rows
UNION ALL SELECT 'typed_with_nulls', (SELECT count(*) FROM p WHERE
  proto IS NULL OR state IS NULL OR dur IS NULL OR sbytes IS NULL OR dbytes IS NULL OR sttl IS NULL
  OR dttl IS NULL OR sloss IS NULL OR dloss IS NULL OR service IS NULL OR Sload IS NULL
  OR Dload IS NULL OR Spkts IS NULL OR Dpkts IS NULL OR swin IS NULL OR dwin IS NULL
  OR stcpb IS NULL OR dtcpb IS NULL OR smeansz IS NULL OR dmeansz IS NULL OR trans_depth IS NULL
  OR res_bdy_len IS NULL OR Sjit IS NULL OR Djit IS NULL OR Sintpkt IS NULL OR Dintpkt IS NULL
  OR tcprtt IS NULL OR synack IS NULL OR ackdat IS NULL OR is_sm_ips_ports IS NULL
  OR ct_state_ttl IS NULL OR ct_flw_http_mthd IS NULL OR is_ftp_login IS NULL
  OR ct_ftp_cmd IS NULL OR ct_srv_src IS NULL OR ct_srv_dst IS NULL OR ct_dst_ltm IS NULL
  OR ct_src_ltm IS NULL OR ct_src_dport_ltm IS NULL OR ct_dst_sport_ltm IS NULL
  OR ct_dst_src_ltm IS NULL OR attack_cat IS NULL OR Label IS NULL
  OR isnan(dur) OR isnan(Sload) OR isnan(Dload) OR isnan(Sjit) OR isnan(Djit) OR isnan(Sintpkt)
  OR isnan(Dintpkt) OR isnan(tcprtt) OR isnan(synack) OR isnan(ackdat))
UNION ALL SELECT 'distinct', (SELECT count(*) FROM g)
UNION ALL SELECT 'complete', (SELECT count(*) FROM c)
"""

FLOW_COLLAPSED_DUPLICATES_SQL = f"""
WITH g AS (SELECT *, count(*) AS copies FROM ({PREPARED_ORDERED_SQL}) GROUP BY ALL)
SELECT copies, count(*) AS groups FROM g GROUP BY copies
"""

FLOW_CATEGORY_INDEX_SQL = f"""
WITH c AS ({CLEAN_FLOWS_SQL}),
     v AS (SELECT 'proto' AS column_name, proto AS value FROM c
           UNION ALL SELECT 'state', state FROM c
           UNION ALL SELECT 'service', service FROM c
           UNION ALL SELECT 'attack_cat', attack_cat FROM c),
     n AS (SELECT column_name, value, count(*) AS rows FROM v GROUP BY ALL)
SELECT column_name, value, rows,
       row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value COLLATE "C") - 1 AS code
FROM n
"""

FLOW_ONE_HOT_LAYOUT_SQL = f"""
WITH i AS ({FLOW_CATEGORY_INDEX_SQL}),
     s AS (SELECT *, count(*) OVER (PARTITION BY column_name) AS n FROM i
           WHERE column_name IN ('proto', 'state', 'service'))
SELECT column_name, value, code, CASE WHEN code < n - 1 THEN code END AS slot, n - 1 AS vector_size
FROM s
"""

_MEASURES_LONG = """
  SELECT 'sbytes' AS measure, CAST(sbytes AS DOUBLE) AS x, * FROM c
  UNION ALL SELECT 'dbytes', CAST(dbytes AS DOUBLE), * FROM c
  UNION ALL SELECT 'sload', Sload, * FROM c
  UNION ALL SELECT 'dload', Dload, * FROM c
  UNION ALL SELECT 'sloss', CAST(sloss AS DOUBLE), * FROM c
  UNION ALL SELECT 'dloss', CAST(dloss AS DOUBLE), * FROM c
"""

FLOW_MEASURE_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_FLOWS_SQL}), m AS ({_MEASURES_LONG})
SELECT measure, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min, max(x) AS max
FROM m GROUP BY measure
"""

FLOW_MEASURE_SUMMARY_BY_CATEGORY_SQL = f"""
WITH c AS ({CLEAN_FLOWS_SQL}), m AS ({_MEASURES_LONG})
SELECT attack_cat, measure, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min, max(x) AS max
FROM m GROUP BY attack_cat, measure
"""

FLOW_LABEL_CORRELATION_SQL = f"""
WITH c AS ({CLEAN_FLOWS_SQL}), m AS ({_MEASURES_LONG})
SELECT measure,
       CASE WHEN regr_sxx(CAST(Label AS DOUBLE), x) * regr_syy(CAST(Label AS DOUBLE), x) > 0
            THEN regr_sxy(CAST(Label AS DOUBLE), x)
                 / sqrt(regr_sxx(CAST(Label AS DOUBLE), x) * regr_syy(CAST(Label AS DOUBLE), x))
       END AS correlation
FROM m GROUP BY measure
"""

LABEL_SERVICE_CROSSTAB_SQL = f"""
WITH c AS ({CLEAN_FLOWS_SQL}),
     l AS (SELECT DISTINCT Label FROM c), v AS (SELECT DISTINCT service FROM c),
     n AS (SELECT Label, service, count(*) AS rows FROM c GROUP BY ALL)
SELECT l.Label, v.service, coalesce(n.rows, 0) AS rows
FROM l CROSS JOIN v LEFT JOIN n ON n.Label IS NOT DISTINCT FROM l.Label
                               AND n.service IS NOT DISTINCT FROM v.service
"""

LABEL_STATE_CROSSTAB_SQL = f"""
WITH c AS ({CLEAN_FLOWS_SQL}),
     l AS (SELECT DISTINCT Label FROM c), v AS (SELECT DISTINCT state FROM c),
     n AS (SELECT Label, state, count(*) AS rows FROM c GROUP BY ALL)
SELECT l.Label, v.state, coalesce(n.rows, 0) AS rows
FROM l CROSS JOIN v LEFT JOIN n ON n.Label IS NOT DISTINCT FROM l.Label
                               AND n.state IS NOT DISTINCT FROM v.state
"""

FLOW_DURATION_HISTOGRAM_SQL = f"""
WITH c AS (SELECT dur FROM ({CLEAN_FLOWS_SQL}) WHERE dur IS NOT NULL AND NOT isnan(dur)),
     r AS (SELECT CASE WHEN min(dur) = max(dur) THEN min(dur) - 0.5 ELSE min(dur) END AS lo,
                  CASE WHEN min(dur) = max(dur) THEN max(dur) + 0.5 ELSE max(dur) END AS hi FROM c),
     b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(100)),
     n AS (SELECT CAST(least(floor((dur - lo) * 100 / (hi - lo)), 99) AS INTEGER) AS bin,
                  count(*) AS rows FROM c, r GROUP BY 1)
SELECT b.bin, lo + b.bin * ((hi - lo) / 100) AS lower, lo + (b.bin + 1) * ((hi - lo) / 100) AS upper,
       coalesce(n.rows, 0) AS rows
FROM b CROSS JOIN r LEFT JOIN n ON n.bin = b.bin
"""

TOP_SERVICES_SQL = f"""
SELECT service, rows, CAST(rank AS INTEGER) AS rank FROM (
  SELECT service, count(*) AS rows,
         row_number() OVER (ORDER BY count(*) DESC, service COLLATE "C") AS rank
  FROM ({CLEAN_FLOWS_SQL}) GROUP BY service) WHERE rank <= 20
"""

TOP_PROTOCOLS_SQL = f"""
SELECT proto, rows, CAST(rank AS INTEGER) AS rank FROM (
  SELECT proto, count(*) AS rows,
         row_number() OVER (ORDER BY count(*) DESC, proto COLLATE "C") AS rank
  FROM ({CLEAN_FLOWS_SQL}) GROUP BY proto) WHERE rank <= 20
"""

ATTACK_RATE_BY_SERVICE_SQL = f"""
SELECT service, count(*) AS flows, count(*) FILTER (WHERE Label = 1) AS attacks,
       count(*) FILTER (WHERE Label = 1) / count(*) AS attack_share
FROM ({CLEAN_FLOWS_SQL}) GROUP BY service
"""


def _timestamp(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({x}), '[0-9]+') THEN to_timestamp(TRY_CAST(trim({x}) AS BIGINT)) "
        f"ELSE TRY_CAST(trim({x}) AS TIMESTAMPTZ) END"
    )


# Non-nominal dictionary columns as (name, raw column, conversion), in dictionary order.
_CONVERTED_COLUMNS = [
    ("sport", "_c1", _bigint), ("dsport", "_c3", _bigint), ("dur", "_c6", _double),
    ("sbytes", "_c7", _bigint), ("dbytes", "_c8", _bigint), ("sttl", "_c9", _bigint),
    ("dttl", "_c10", _bigint), ("sloss", "_c11", _bigint), ("dloss", "_c12", _bigint),
    ("Sload", "_c14", _double), ("Dload", "_c15", _double), ("Spkts", "_c16", _bigint),
    ("Dpkts", "_c17", _bigint), ("swin", "_c18", _bigint), ("dwin", "_c19", _bigint),
    ("stcpb", "_c20", _bigint), ("dtcpb", "_c21", _bigint), ("smeansz", "_c22", _bigint),
    ("dmeansz", "_c23", _bigint), ("trans_depth", "_c24", _bigint), ("res_bdy_len", "_c25", _bigint),
    ("Sjit", "_c26", _double), ("Djit", "_c27", _double), ("Stime", "_c28", _timestamp),
    ("Ltime", "_c29", _timestamp), ("Sintpkt", "_c30", _double), ("Dintpkt", "_c31", _double),
    ("tcprtt", "_c32", _double), ("synack", "_c33", _double), ("ackdat", "_c34", _double),
    ("is_sm_ips_ports", "_c35", _int), ("ct_state_ttl", "_c36", _bigint),
    ("ct_flw_http_mthd", "_c37", _bigint), ("is_ftp_login", "_c38", _int), ("ct_ftp_cmd", "_c39", _bigint),
    ("ct_srv_src", "_c40", _bigint), ("ct_srv_dst", "_c41", _bigint), ("ct_dst_ltm", "_c42", _bigint),
    ("ct_src_ltm", "_c43", _bigint), ("ct_src_dport_ltm", "_c44", _bigint),
    ("ct_dst_sport_ltm", "_c45", _bigint), ("ct_dst_src_ltm", "_c46", _bigint), ("Label", "_c48", _int),
]

# Every unconvertible raw value per column, with how many records hold it.
FLOW_TYPE_REJECTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, {raw} AS raw_value, count(*) AS rows FROM flow_records "
    f"WHERE {raw} IS NOT NULL AND trim({raw}) <> '' AND ({convert(raw)}) IS NULL GROUP BY {raw}"
    for name, raw, convert in _CONVERTED_COLUMNS
)

FLOW_CATALOG_PARSE_SQL = """
SELECT CAST(no AS BIGINT) AS position, trim(name) AS name, lower(trim(type)) AS type,
       coalesce(lower(trim(type)) IN ('nominal', 'integer', 'float', 'binary', 'timestamp'), false) AS recognised
FROM flow_catalog
"""


def _naive_timestamp(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({x}), '[0-9]+') "
        f"THEN make_timestamp(TRY_CAST(trim({x}) AS BIGINT) * 1000000) "
        f"ELSE TRY_CAST(trim({x}) AS TIMESTAMP) END"
    )


_NOMINAL_COLUMNS = {"srcip": "_c0", "dstip": "_c2", "proto": "_c4", "state": "_c5", "service": "_c13",
                    "attack_cat": "_c47"}


def _typed_select() -> str:
    converted = {name: (raw, conv) for name, raw, conv in _CONVERTED_COLUMNS}
    order = ["srcip", "sport", "dstip", "dsport", "proto", "state", "dur", "sbytes", "dbytes", "sttl", "dttl",
             "sloss", "dloss", "service", "Sload", "Dload", "Spkts", "Dpkts", "swin", "dwin", "stcpb", "dtcpb",
             "smeansz", "dmeansz", "trans_depth", "res_bdy_len", "Sjit", "Djit", "Stime", "Ltime", "Sintpkt",
             "Dintpkt", "tcprtt", "synack", "ackdat", "is_sm_ips_ports", "ct_state_ttl", "ct_flw_http_mthd",
             "is_ftp_login", "ct_ftp_cmd", "ct_srv_src", "ct_srv_dst", "ct_dst_ltm", "ct_src_ltm",
             "ct_src_dport_ltm", "ct_dst_sport_ltm", "ct_dst_src_ltm", "attack_cat", "Label"]
    parts = []
    for name in order:
        if name in _NOMINAL_COLUMNS:
            parts.append(f"{_NOMINAL_COLUMNS[name]} AS {name}")
        else:
            raw, conv = converted[name]
            expr = _naive_timestamp(raw) if conv is _timestamp else conv(raw)
            parts.append(f"{expr} AS {name}")
    return "SELECT " + ",\n  ".join(parts) + "\nFROM flow_records"


# The whole typed flow table, one row per record.
FLOW_LOAD_TYPED_SQL = _typed_select()

#: Episodes of attack flows, from the typed records.
ATTACK_EPISODES_SQL = f"""
WITH r AS (SELECT srcip, dstip, epoch_us(Stime) AS t FROM ({FLOW_LOAD_TYPED_SQL})
           WHERE Label = 1 AND srcip IS NOT NULL AND Stime IS NOT NULL),
     o AS (SELECT *, coalesce(t - lag(t) OVER w > 1800000000, true)::INT AS opens FROM r WINDOW w AS (PARTITION BY srcip ORDER BY t)),
     e AS (SELECT *, sum(opens) OVER (PARTITION BY srcip ORDER BY t ROWS UNBOUNDED PRECEDING) AS episode FROM o)
SELECT srcip, make_timestamp(min(t)) AS started_at, make_timestamp(max(t)) AS last_at, count(*) AS flows, count(DISTINCT dstip) AS targets
FROM e GROUP BY srcip, episode
"""
