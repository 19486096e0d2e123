"""DuckDB SQL stating what the jobs return, used to check them.

The statements read the tables as DuckDB views named after them. Common
steps are shared fragments: the access-log cleaning and typing rules, the
change-log decoding and the click/conversion lateness rule, written
independently of the Spark code from the same rules. Timestamps are returned
as UTC wall-clock TIMESTAMPs.
"""

from __future__ import annotations

HOST = "track.shop.example"
INTEGER = r"-?[0-9]+"
DECIMAL = r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def decoded(v: str) -> str:
    """URL-decoding of a parameter value: '\\x' is '%', '+' is a space, a
    malformed escape gives NULL (invalid UTF-8 raises in DuckDB)."""
    prepared = f"replace(replace({v}, '\\x', '%'), '+', ' ')"
    return (
        f"(CASE WHEN {v} IS NULL THEN NULL "
        f"WHEN strpos(regexp_replace({prepared}, '%[0-9A-Fa-f]{{2}}', '', 'g'), '%') > 0 THEN NULL "
        f"ELSE url_decode({prepared}) END)"
    )


def pairs(q: str) -> str:
    """Kept (key, raw value) pairs of a query string, in order."""
    return (
        f"list_filter(list_transform(string_split({q}, '&'), "
        f"lambda p: string_split(regexp_replace(p, '=+$', ''), '=')), lambda a: len(a) = 2)"
    )


def param(pairs_col: str, key: str, kind: str, absent: str) -> str:
    """Typed value of the last kept pair with ``key``; ``absent`` when none."""
    matches = f"list_filter({pairs_col}, lambda a: a[1] = '{key}')"
    value = decoded(f"{matches}[-1][2]")
    if kind == "string":
        typed = value
    elif kind == "bigint":
        typed = f"(CASE WHEN regexp_full_match({value}, '{INTEGER}') THEN TRY_CAST({value} AS BIGINT) END)"
    else:
        typed = f"(CASE WHEN regexp_full_match({value}, '{DECIMAL}') THEN TRY_CAST({value} AS DOUBLE) END)"
    return f"(CASE WHEN len({matches}) = 0 THEN {absent} ELSE {typed} END)"


# Profile A: output column, query-string key, type (absent: 0, 0.0 or '').
PROFILE_A = [
    ("userId", "userid", "bigint"), ("eventType", "eventType", "string"), ("fromType", "fromType", "string"),
    ("columnType", "columnType", "string"), ("grouponId", "grouponid", "bigint"), ("siteId", "site_id", "bigint"),
    ("partnerId", "partner_id", "bigint"), ("categoryId", "categorySec_id", "bigint"),
    ("merchandiseId", "merchandiseId", "bigint"), ("shareUserId", "share_userid", "bigint"),
    ("orderId", "orderid", "bigint"), ("activeId", "activeid", "bigint"), ("pointIndex", "point_index", "bigint"),
    ("flashKillTabId", "flashkilltabid", "bigint"), ("liveId", "live_id", "bigint"),
    ("kingkongId", "kingkong_id", "bigint"), ("latitude", "lat", "double"), ("longitude", "lon", "double"),
]
TYPED = "ts, tss, " + ", ".join(name for name, _, _ in PROFILE_A)

_ABSENT = {"bigint": "0", "double": "0.0", "string": "''"}

FIELDS_CTE = r"""_lines AS (
  SELECT log_partition, log_offset, log_time, line, replace(line, '%', '') AS _c
  FROM access_lines WHERE line IS NOT NULL{extra}
), _fielded AS (
  SELECT *, CASE WHEN regexp_replace(_c, '\|+$', '') = '' AND _c <> '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(_c, '\|+$', ''), '|') END AS fields
  FROM _lines
)"""

KEPT_CONDITION = f"""len(fields) >= 15 AND NOT starts_with(fields[1], '127.0.0.1') AND fields[2] = '{HOST}'
    AND fields[6] NOT IN ('HEAD / HTTP/1.0', 'GET / HTTP/1.0') AND NOT starts_with(fields[6], 'OPTIONS')
    AND fields[15] <> ''"""

_typed_columns = ",\n    ".join(f"{param('_pairs', key, kind, _ABSENT[kind])} AS {name}" for name, key, kind in PROFILE_A)


def click_events_cte(extra: str = "") -> str:
    """CTEs ending in ``click_events`` (position columns plus the 20 typed
    columns) and ``unique_click_events`` (one row per message); ``extra`` adds
    a condition on the raw lines."""
    return _CLICK_EVENTS_TEMPLATE.replace("{extra}", f" AND {extra}" if extra else "")


def fields_cte() -> str:
    return FIELDS_CTE.replace("{extra}", "")


_CLICK_EVENTS_TEMPLATE = f"""WITH {FIELDS_CTE}, _kept AS (
  SELECT * FROM _fielded WHERE {KEPT_CONDITION}
), _parsed AS (
  SELECT log_partition, log_offset, timezone('UTC', log_time) AS log_time,
         CASE WHEN regexp_full_match(replace(fields[5], '.', ''), '{INTEGER}')
              THEN TRY_CAST(replace(fields[5], '.', '') AS BIGINT) END AS ts,
         {pairs('fields[15]')} AS _pairs
  FROM _kept
), click_events AS (
  SELECT log_partition, log_offset, log_time, ts,
    strftime(make_timestamp((ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S') AS tss,
    {_typed_columns}
  FROM _parsed
), unique_click_events AS (
  SELECT * FROM click_events QUALIFY row_number() OVER (PARTITION BY log_partition, log_offset) = 1
)
"""

CLICK_EVENTS_CTE = click_events_cte()

_OBJECT = "coalesce(CASE WHEN json_valid({b}) THEN json_type({b}) = 'OBJECT' END, false)"

# CTE ``change_rows``: one row per element of ``data`` of DML binlog messages,
# with the element (``elem``) and its ``old`` counterpart as JSON.
CHANGE_ROWS_CTE = f"""_msgs AS (
  SELECT log_partition, log_offset, message FROM (
    SELECT log_partition, log_offset, CASE WHEN {_OBJECT.format(b='message')} THEN message END AS message
    FROM binlog_messages) WHERE message IS NOT NULL
), _env AS (
  SELECT log_partition, log_offset,
         message->>'$.table' AS table_name, message->>'$.type' AS op,
         CASE WHEN regexp_full_match(message->>'$.es', '{INTEGER}') THEN TRY_CAST(message->>'$.es' AS BIGINT) END AS es,
         coalesce(json_extract(message, '$.isDdl')::VARCHAR = 'true', false) AS ddl,
         json_extract(message, '$.data') AS data, json_extract(message, '$.old') AS old
  FROM _msgs
), change_rows AS (
  SELECT log_partition, log_offset, table_name, op, es, pos,
         json_extract(data, '$[' || pos || ']') AS elem,
         CASE WHEN json_type(old) = 'ARRAY' THEN json_extract(old, '$[' || pos || ']') END AS old_elem
  FROM (SELECT *, unnest(range(CAST(CASE WHEN json_type(data) = 'ARRAY' THEN json_array_length(data) ELSE 0 END AS BIGINT))) AS pos
        FROM _env WHERE NOT ddl AND op IN ('INSERT', 'UPDATE', 'DELETE'))
)"""


def text_int(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '{INTEGER}') THEN TRY_CAST({expr} AS BIGINT) END)"


PRODUCT_COLUMNS = [
    ("groupon_id", "bigint"), ("main_site_id", "bigint"), ("merchandise_id", "bigint"), ("category_id", "bigint"),
    ("category_title", "string"), ("merchandise_activity_type", "bigint"), ("max_quantity", "bigint"),
    ("limit_quantity", "bigint"), ("groupon_sale_price_avg", "bigint"), ("merchtype_supplyprice_avg", "bigint"),
    ("deleted", "bigint"), ("soldout", "bigint"), ("is_operation", "bigint"), ("is_supcon", "bigint"),
    ("is_special", "bigint"), ("is_direct_partner", "bigint"), ("update_time", "string"),
]


def product_columns(elem: str = "elem") -> str:
    cols = []
    for name, kind in PRODUCT_COLUMNS:
        text = f"({elem}->>'$.{name}')"
        cols.append(f"{text} AS {name}" if kind == "string" else f"{text_int(text)} AS {name}")
    return ",\n    ".join(cols)


def lateness_cte(name: str, table: str) -> str:
    """``name``: rows of ``table`` not behind the watermark of rows received
    strictly earlier (largest ts so far minus 180 seconds)."""
    return f"""{name} AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(ts) OVER (ORDER BY epoch_us(recv_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _mx
    FROM {table})
  WHERE _mx IS NULL OR ts >= _mx - 180
)"""


# CTE ``pairs``: attributed (conversion, click) pairs with the click's columns.
PAIRS_CTE = f"""{lateness_cte('_clicks', 'offer_clicks')}, {lateness_cte('_convs', 'offer_conversions')},
pairs AS (
  SELECT v.conversion_id, v.tid, v.ts AS conversion_ts, c.ts AS click_ts, c.offer_id, c.advertiser_id, c.payout
  FROM _convs v JOIN _clicks c ON c.tid = v.tid AND c.ts BETWEEN v.ts - 600 AND v.ts
)"""

# CTE ``site_versions``: version history of each site.
SITE_VERSIONS_CTE = f"""_site_changes AS (
  SELECT TRY_CAST({text_int("(elem->>'$.site_id')")} AS INTEGER) AS site_id,
         elem->>'$.site_name' AS site_name, elem->>'$.zone_name' AS zone_name,
         make_timestamp(es * 1000) AS valid_from, log_partition, log_offset
  FROM change_rows WHERE table_name = 'site_zone' AND op IN ('UPDATE', 'INSERT') AND es IS NOT NULL
), _versions AS (
  SELECT site_id, site_name, zone_name, timezone('UTC', updated_at) AS valid_from,
         NULL::INTEGER AS log_partition, NULL::BIGINT AS log_offset FROM site_zones
  UNION ALL
  SELECT * FROM _site_changes WHERE site_id IN (SELECT site_id FROM site_zones)
), _distinct AS (
  SELECT site_id, valid_from, site_name, zone_name,
         min(log_partition) AS log_partition, min(log_offset) AS log_offset
  FROM (SELECT * FROM _versions QUALIFY row_number() OVER (
          PARTITION BY site_id, valid_from, site_name, zone_name
          ORDER BY log_partition NULLS FIRST, log_offset NULLS FIRST) = 1)
  GROUP BY ALL
), site_versions AS (
  SELECT site_id, site_name, zone_name, valid_from,
         lead(valid_from) OVER w AS valid_to,
         lead(1) OVER w IS NULL AS is_current
  FROM _distinct
  WINDOW w AS (PARTITION BY site_id ORDER BY valid_from, log_partition NULLS FIRST, log_offset NULLS FIRST)
)"""

# CTE ``current_products``: live product rows after applying the change log.
CURRENT_PRODUCTS_CTE = f"""_product_changes AS (
  SELECT {text_int("(elem->>'$.groupon_id')")} AS _gid, op, elem, es, log_partition, log_offset, pos
  FROM change_rows WHERE table_name = 'groupon_merchandise'
), _last AS (
  SELECT * FROM _product_changes WHERE _gid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY _gid ORDER BY es DESC NULLS LAST, log_partition DESC,
                                                         log_offset DESC, pos DESC) = 1
), current_products AS (
  SELECT {product_columns()} FROM _last WHERE op <> 'DELETE'
)"""

# CTE ``events``: app_events payloads that are one JSON object, with ``obj``.
EVENTS_CTE = f"""events AS (
  SELECT * FROM (
    SELECT log_partition, log_offset, timezone('UTC', log_time) AS log_time,
           CASE WHEN {_OBJECT.format(b='payload')} THEN payload END AS obj
    FROM app_events) WHERE obj IS NOT NULL
)"""


def json_text(obj: str, name: str) -> str:
    """Text of a top-level field: a string's text, JSON null or absence as
    NULL, other values as their JSON text."""
    return (f"(CASE json_type({obj}, '$.{name}') WHEN 'VARCHAR' THEN {obj}->>'$.{name}' WHEN 'NULL' THEN NULL "
            f"ELSE json_extract({obj}, '$.{name}')::VARCHAR END)")


def json_int(obj: str, name: str) -> str:
    return text_int(json_text(obj, name))


def json_decimal(obj: str, name: str) -> str:
    text = json_text(obj, name)
    return f"(CASE WHEN regexp_full_match({text}, '{DECIMAL}') THEN TRY_CAST({text} AS DOUBLE) END)"
