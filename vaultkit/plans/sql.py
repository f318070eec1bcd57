"""DuckDB SQL stating what the shop's vault jobs return, over the raw feed tables.

Each constant states, as one query over the four feed tables (registered as
views named ``subcategory_feed``, ``product_feed``, ``order_header_feed`` and
``order_line_feed``), what the Spark job of the same name returns.  They use a
different engine, JSON parser and formulation (global and per-key window
functions instead of range buckets), so agreement is a real check.

DuckDB's parser accepts repeated names, so they are found with ``json_tree``
at every depth of the document.
"""

from __future__ import annotations

from vaultkit.functions.documents import PLAIN_NUMBER, TIMESTAMP_TEXT
from vaultkit.plans.model import (
    FIELDS, ORDERLINE_MEASURE_ATTRIBUTES, PRODUCT_ATTRIBUTE_COLUMNS, SALES_CONTEXT_ATTRIBUTES,
    SALES_MAIN_ATTRIBUTES, SALES_MEASURE_ATTRIBUTES,
)

END = "TIMESTAMP '9999-12-31 00:00:00'"
BLANK = r"'^\s*$'"


def _typed(column: str, field: str, kind: str) -> tuple[str, str]:
    """(value expression, failure expression) for one field of document ``j``."""
    t = f"json_type(j->'$.\"{field}\"')"
    x = f"(j->>'$.\"{field}\"')"
    present = f"({t} IS NOT NULL AND {t} <> 'NULL')"
    number = f"{t} IN ('UBIGINT', 'BIGINT', 'DOUBLE')"
    plain = f"({t} = 'VARCHAR' AND regexp_full_match({x}, '{PLAIN_NUMBER[1:-2]}'))"
    if kind == "string":
        value = f"CASE WHEN {t} NOT IN ('OBJECT', 'ARRAY') THEN {x} END"
        bad = f"coalesce({t} IN ('OBJECT', 'ARRAY'), false)"
    elif kind in ("decimal", "bigint"):
        target = "DECIMAL(18,4)" if kind == "decimal" else "DECIMAL(38,0)"
        value = f"CASE WHEN {number} OR {plain} THEN try_cast({x} AS {target}) END"
        if kind == "bigint":
            value = f"try_cast({value} AS BIGINT)"
        bad = f"({present} AND ({value}) IS NULL)"
    elif kind == "boolean":
        value = f"CASE WHEN {t} = 'BOOLEAN' THEN {x} = 'true' END"
        bad = f"({present} AND {t} <> 'BOOLEAN')"
    else:
        value = (f"CASE WHEN {t} = 'VARCHAR' AND regexp_full_match({x}, '{TIMESTAMP_TEXT[1:-2]}') "
                 f"THEN try_cast({x} AS TIMESTAMP) END")
        if kind == "date":
            value = f"CAST({value} AS DATE)"
        bad = f"({present} AND ({value}) IS NULL)"
    return f"{value} AS {column}", bad


# Repeated names inside any object of a document (array elements excluded).
REPEATED_NAMES = r"""(SELECT count(*) FROM (SELECT parent, key FROM json_tree(j)
      WHERE key IS NOT NULL AND NOT regexp_matches(fullkey, '\[[0-9]+\]$')
      GROUP BY parent, key HAVING count(*) > 1))"""


def _parsed(feed: str) -> str:
    return f"""(SELECT *,
        NOT regexp_matches(line, {BLANK}) AS nonblank,
        j IS NOT NULL AND {REPEATED_NAMES} = 0 AS ok
      FROM (SELECT file_name, line_no, delivered_at, line, try_cast(line AS JSON) AS j FROM {feed}))"""


def _checked(feed: str) -> str:
    """Every parsed row of ``feed`` with its typed fields and a ``bad`` flag."""
    typed = [_typed(f.column, f.source, f.kind) for f in FIELDS[feed]]
    values = ",\n        ".join(v for v, _ in typed)
    bad = " OR ".join(b for _, b in typed)
    return f"""(SELECT file_name, line_no, delivered_at, nonblank, ok,
        {values},
        coalesce({bad}, false) AS bad
      FROM {_parsed(feed)})"""


def stage_sql(feed: str) -> str:
    cols = ", ".join(f.column for f in FIELDS[feed])
    return (f"SELECT file_name, line_no, delivered_at AS load_dts, {cols} FROM {_checked(feed)} "
            f"WHERE nonblank AND ok AND NOT bad")


def _with(ctes: dict[str, str], final: str) -> str:
    body = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH {body}\n{final}"


STAGES = {
    "sp": stage_sql("product_feed"),
    "ss": stage_sql("subcategory_feed"),
    "sh": stage_sql("order_header_feed"),
    "sl": stage_sql("order_line_feed"),
}


def _hub(source: str, key: str, id_col: str) -> str:
    return (f"SELECT {key}, {key} AS {id_col}, min(load_dts) AS load_dts, 'sales' AS rec_src "
            f"FROM {source} GROUP BY {key}")


def _link(source: str, name: str, a: str, b: str) -> str:
    return f"""SELECT {name}_key, {a}, {b}, load_dts, 'sales' AS rec_src FROM (
      SELECT {a} || '|' || {b} AS {name}_key, {a}, {b}, load_dts,
        row_number() OVER (PARTITION BY {a} || '|' || {b}
                           ORDER BY load_dts, {a} NULLS LAST, {b} NULLS LAST) AS rn
      FROM {source}) WHERE rn = 1"""


def _sat(source: str, key: str, attrs) -> str:
    cols = ", ".join([key, "effective_ts", *attrs])
    out = ", ".join([key, "max(load_dts) AS load_dts", "effective_ts", *attrs])
    return f"SELECT {out}, 'sales' AS rec_src FROM {source} GROUP BY {cols}"


def _sb(sat: str, key: str, number: str, attrs) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in ["effective_ts", key, "load_dts", *attrs, "rec_src"])
    return f"SELECT row_number() OVER (ORDER BY {order}) AS {number}, * FROM {sat}"


def _intervals(sb: str, key: str, number: str) -> str:
    return (f"SELECT {number}, {key}, effective_ts, coalesce(lead(effective_ts) OVER "
            f"(PARTITION BY {key} ORDER BY effective_ts ASC NULLS LAST, {number}), {END}) AS effective_ts_end "
            f"FROM {sb}")


VAULT = {
    **STAGES,
    "sales_h": _hub("sh", "sales_key", "sales_id"),
    "sales_orderline_h": _hub("sl", "sales_orderline_key", "sales_orderline_id"),
    "product_h": _hub("sp", "product_key", "product_id"),
    "product_subcategory_h": _hub(
        "(SELECT product_subcategory_key, load_dts FROM sp UNION ALL "
        "SELECT product_subcategory_key, load_dts FROM ss)", "product_subcategory_key", "product_subcategory_id"),
    "sales_sales_orderline_l": _link("sl", "sales_sales_orderline_l", "sales_key", "sales_orderline_key"),
    "sales_orderline_product_l": _link("sl", "sales_orderline_product_l", "sales_orderline_key", "product_key"),
    "product_product_subcategory_l": _link("sp", "product_product_subcategory_l", "product_key",
                                           "product_subcategory_key"),
    "sales_main_s": _sat("sh", "sales_key", SALES_MAIN_ATTRIBUTES),
    "sales_context_s": _sat("sh", "sales_key", SALES_CONTEXT_ATTRIBUTES),
    "sales_measures_s": _sat("sh", "sales_key", SALES_MEASURE_ATTRIBUTES),
    "sales_orderline_measures_s": _sat("sl", "sales_orderline_key", ORDERLINE_MEASURE_ATTRIBUTES),
    "product_main_s": _sat("sp", "product_key", PRODUCT_ATTRIBUTE_COLUMNS),
    "product_subcategory_s": _sat("ss", "product_subcategory_key", ["name"]),
    "product_product_subcategory_l_s": _sat(
        "(SELECT product_key || '|' || product_subcategory_key AS product_product_subcategory_l_key, "
        "load_dts, effective_ts FROM sp)", "product_product_subcategory_l_key", []),
    "product_main_sb": _sb("product_main_s", "product_key", "product_main_s_key", PRODUCT_ATTRIBUTE_COLUMNS),
    "product_subcategory_sb": _sb("product_subcategory_s", "product_subcategory_key",
                                  "product_subcategory_s_key", ["name"]),
    "sales_context_sb": _sb("sales_context_s", "sales_key", "sales_s_key", SALES_CONTEXT_ATTRIBUTES),
    "product_version_intervals": _intervals("product_main_sb", "product_key", "product_main_s_key"),
    "subcategory_version_intervals": _intervals("product_subcategory_sb", "product_subcategory_key",
                                                "product_subcategory_s_key"),
    "sales_context_intervals": _intervals("sales_context_sb", "sales_key", "sales_s_key"),
    "product_subcategory_effectivity": f"""SELECT s.product_product_subcategory_l_key, l.product_key,
        l.product_subcategory_key, s.effective_ts,
        coalesce(lead(s.effective_ts) OVER (PARTITION BY l.product_key
                 ORDER BY s.effective_ts ASC NULLS LAST, s.product_product_subcategory_l_key), {END})
          AS effective_ts_end
      FROM product_product_subcategory_l_s s
      JOIN product_product_subcategory_l l USING (product_product_subcategory_l_key)""",
    "lines": """SELECT m.sales_orderline_key, m.effective_ts AS t, m.line_total, p.product_key
      FROM sales_orderline_measures_s m JOIN sales_orderline_product_l p USING (sales_orderline_key)""",
    "order_lines": """SELECT m.sales_orderline_key, m.effective_ts AS t, m.line_total, o.sales_key
      FROM sales_orderline_measures_s m JOIN sales_sales_orderline_l o USING (sales_orderline_key)""",
    "subcat_named": """SELECT i.*, b.name FROM subcategory_version_intervals i
      JOIN product_subcategory_sb b USING (product_subcategory_s_key)""",
    "subcat_temporal": """SELECT l.sales_orderline_key, l.t, l.line_total, n.product_subcategory_s_key, n.name
      FROM lines l
      JOIN product_subcategory_effectivity e ON e.product_key = l.product_key
           AND e.effective_ts <= l.t AND l.t < e.effective_ts_end
      JOIN subcat_named n ON n.product_subcategory_key = e.product_subcategory_key
           AND n.effective_ts <= l.t AND l.t < n.effective_ts_end""",
    "subcat_shipped": """SELECT l.sales_orderline_key, l.t, l.line_total, n.product_subcategory_s_key, n.name
      FROM lines l
      JOIN product_product_subcategory_l k ON k.product_key = l.product_key
      JOIN product_product_subcategory_l_s s USING (product_product_subcategory_l_key)
      JOIN subcat_named n ON n.product_subcategory_key = k.product_subcategory_key
           AND n.effective_ts <= l.t AND l.t < n.effective_ts_end""",
    "context_temporal": """SELECT o.sales_orderline_key, o.t, o.line_total, c.sales_s_key, c.onlineorderflag
      FROM order_lines o
      JOIN sales_context_intervals i ON i.sales_key = o.sales_key
           AND i.effective_ts <= o.t AND o.t < i.effective_ts_end
      JOIN sales_context_sb c USING (sales_s_key)""",
    "current_lines": """SELECT sales_orderline_key, effective_ts, line_total, order_qty, unit_price,
        unit_price_discount, sales_key, product_key
      FROM (SELECT *, row_number() OVER (PARTITION BY sales_orderline_key ORDER BY effective_ts DESC NULLS LAST,
              load_dts DESC, line_total DESC NULLS LAST, order_qty DESC NULLS LAST, unit_price DESC NULLS LAST,
              unit_price_discount DESC NULLS LAST, sales_key DESC NULLS LAST, product_key DESC NULLS LAST) AS rn
            FROM sl) WHERE rn = 1""",
    "first_lines": """SELECT sales_orderline_key, order_qty, unit_price, unit_price_discount, sales_key
      FROM (SELECT v.*, row_number() OVER (PARTITION BY sales_orderline_key ORDER BY effective_ts ASC NULLS LAST,
              first_load, line_total ASC NULLS LAST, order_qty ASC NULLS LAST, unit_price ASC NULLS LAST,
              unit_price_discount ASC NULLS LAST) AS rn
            FROM (SELECT sales_orderline_key, effective_ts, line_total, order_qty, unit_price, unit_price_discount,
                         min(load_dts) AS first_load, arg_max(sales_key, struct_pack(load_dts, sales_key)) AS sales_key
                  FROM sl GROUP BY ALL) v) WHERE rn = 1""",
    "calendar": """SELECT d AS date_key, year(d) || '-Q' || quarter(d) AS year_quarter,
        year(d) || '-' || lpad(CAST(month(d) AS VARCHAR), 2, '0') AS year_month
      FROM (SELECT CAST(DATE '1995-01-01' + INTERVAL (i) DAY AS DATE) AS d FROM range(20000) r(i))""",
}


def _query(final: str) -> str:
    return _with(VAULT, final)


STAGE_PRODUCT_SQL = _query("SELECT * FROM sp")
STAGE_PRODUCT_SUBCATEGORY_SQL = _query("SELECT * FROM ss")
STAGE_ORDER_HEADER_SQL = _query("SELECT * FROM sh")
STAGE_ORDER_LINE_SQL = _query("SELECT * FROM sl")

FEED_VALIDATION_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, file_name, line_no, delivered_at,
        CASE WHEN NOT ok THEN 'not_json' ELSE 'bad_value' END AS reason
      FROM {_checked(feed)} WHERE nonblank AND (NOT ok OR bad)""" for feed in FIELDS)

LANDING_JSONL_SCAN_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, file_name, line_no, delivered_at,
        CASE json_type(j) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
             WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
        CAST(CASE json_type(j) WHEN 'OBJECT' THEN len(json_keys(j)) WHEN 'ARRAY' THEN json_array_length(j)
             END AS INTEGER) AS field_count
      FROM {_parsed(feed)} WHERE nonblank AND ok""" for feed in FIELDS)

_OBJECT_SQL = {name: _query(f"SELECT * FROM {name}") for name in [
    "sales_h", "sales_orderline_h", "product_h", "product_subcategory_h", "sales_sales_orderline_l",
    "sales_orderline_product_l", "product_product_subcategory_l", "sales_main_s", "sales_context_s",
    "sales_measures_s", "sales_orderline_measures_s", "product_main_s", "product_subcategory_s",
    "product_product_subcategory_l_s", "product_main_sb", "product_subcategory_sb", "sales_context_sb",
    "product_version_intervals", "subcategory_version_intervals", "sales_context_intervals",
    "product_subcategory_effectivity"]}

SALES_ORDERLINE_PRODUCT_VP_SQL = _query("""SELECT l.sales_orderline_key, b.product_main_s_key, current_localtimestamp() AS load_dts
  FROM lines l JOIN product_main_sb b ON b.product_key = l.product_key""")
SALES_ORDERLINE_SALES_CONTEXT_VP_SQL = _query("""SELECT o.sales_orderline_key, b.sales_s_key, current_localtimestamp() AS load_dts
  FROM order_lines o JOIN sales_context_sb b ON b.sales_key = o.sales_key""")
SALES_ORDERLINE_PRODUCT_SUBCATEGORY_VP_SQL = _query(
    "SELECT sales_orderline_key, product_subcategory_s_key, current_localtimestamp() AS load_dts "
    "FROM subcat_shipped")
SALES_ORDERLINE_PRODUCT_VP_TEMPORAL_SQL = _query("""SELECT l.sales_orderline_key, i.product_main_s_key, current_localtimestamp() AS load_dts
  FROM lines l JOIN product_version_intervals i ON i.product_key = l.product_key
       AND i.effective_ts <= l.t AND l.t < i.effective_ts_end""")
SALES_ORDERLINE_SALES_CONTEXT_VP_TEMPORAL_SQL = _query(
    "SELECT sales_orderline_key, sales_s_key, current_localtimestamp() AS load_dts FROM context_temporal")
SALES_ORDERLINE_PRODUCT_SUBCATEGORY_VP_TEMPORAL_SQL = _query(
    "SELECT sales_orderline_key, product_subcategory_s_key, current_localtimestamp() AS load_dts "
    "FROM subcat_temporal")
SALES_ORDERLINE_DATE_P_SQL = _query(
    "SELECT sales_orderline_key, CAST(effective_ts AS DATE) AS date_key, current_localtimestamp() AS load_dts "
    "FROM sales_orderline_measures_s")

SUBCATEGORY_QUARTERLY_REVENUE_SQL = _query("""SELECT r.name, c.year_quarter, count(*) AS line_count,
    CAST(sum(r.line_total) AS BIGINT) AS revenue
  FROM subcat_temporal r JOIN calendar c ON c.date_key = CAST(r.t AS DATE) GROUP BY r.name, c.year_quarter""")
SUBCATEGORY_QUARTERLY_REVENUE_AS_SHIPPED_SQL = _query("""SELECT r.name, c.year_quarter, count(*) AS line_count,
    CAST(sum(r.line_total) AS BIGINT) AS revenue
  FROM subcat_shipped r JOIN calendar c ON c.date_key = CAST(r.t AS DATE) GROUP BY r.name, c.year_quarter""")
ONLINE_REVENUE_BY_YEAR_SQL = _query("""SELECT CAST(year(t) AS INTEGER) AS year, onlineorderflag,
    count(*) AS line_count, CAST(sum(line_total) AS BIGINT) AS revenue
  FROM context_temporal GROUP BY 1, 2""")
MONTHLY_LINE_REVENUE_SQL = _query("""SELECT c.year_month, count(*) AS line_count,
    CAST(sum(m.line_total) AS BIGINT) AS revenue
  FROM sales_orderline_measures_s m JOIN calendar c ON c.date_key = CAST(m.effective_ts AS DATE)
  WHERE c.date_key >= DATE '2000-01-01' GROUP BY c.year_month""")
CURRENT_PRODUCT_SQL = _query(f"""SELECT product_main_s_key, product_key, effective_ts,
    {", ".join(PRODUCT_ATTRIBUTE_COLUMNS)}
  FROM (SELECT *, row_number() OVER (PARTITION BY product_key
          ORDER BY effective_ts IS NOT NULL DESC, effective_ts DESC, product_main_s_key DESC) AS rn
        FROM product_main_sb) WHERE rn = 1""")
PRODUCT_SNAPSHOT_ASOF_SQL = _query("""SELECT i.product_key, i.product_main_s_key, b.name, b.list_price,
    e.product_subcategory_key
  FROM product_version_intervals i JOIN product_main_sb b USING (product_main_s_key)
  LEFT JOIN product_subcategory_effectivity e ON e.product_key = i.product_key
       AND e.effective_ts <= TIMESTAMP '2023-01-01' AND TIMESTAMP '2023-01-01' < e.effective_ts_end
  WHERE i.effective_ts <= TIMESTAMP '2023-01-01' AND TIMESTAMP '2023-01-01' < i.effective_ts_end""")
PRODUCT_PIT_MONTHLY_SQL = _query("""SELECT s.snapshot_ts, i.product_key, i.product_main_s_key
  FROM (SELECT CAST(DATE '2019-01-01' + INTERVAL (k) MONTH AS TIMESTAMP) AS snapshot_ts
        FROM range(73) r(k)) s
  JOIN product_version_intervals i ON i.effective_ts <= s.snapshot_ts AND s.snapshot_ts < i.effective_ts_end""")
SAME_TIME_VERSIONS_SQL = _query(" UNION ALL ".join(
    f"""SELECT '{name}' AS object, {key} AS business_key, effective_ts, count(*) AS versions
      FROM {name} WHERE effective_ts IS NOT NULL GROUP BY {key}, effective_ts HAVING count(*) > 1"""
    for name, key in (("product_main_s", "product_key"), ("product_subcategory_s", "product_subcategory_key"),
                      ("sales_context_s", "sales_key"))))
ORPHAN_ORDER_LINES_SQL = _query("""
  SELECT 'sales_orderline_product_l' AS link, sales_orderline_product_l_key AS link_key, sales_orderline_key,
         product_key AS missing_key
  FROM sales_orderline_product_l l
  WHERE product_key IS NULL OR product_key NOT IN (SELECT product_key FROM product_h WHERE product_key IS NOT NULL)
  UNION ALL
  SELECT 'sales_sales_orderline_l', sales_sales_orderline_l_key, sales_orderline_key, sales_key
  FROM sales_sales_orderline_l
  WHERE sales_key IS NULL OR sales_key NOT IN (SELECT sales_key FROM sales_h WHERE sales_key IS NOT NULL)""")
NULL_KEY_REPORT_SQL = _query(" UNION ALL ".join(
    f"SELECT '{name}' AS object, count(*) AS row_count, count(*) FILTER (WHERE {key} IS NULL) AS null_key_rows "
    f"FROM {name}" for name, key in (
        ("sales_h", "sales_key"), ("sales_orderline_h", "sales_orderline_key"), ("product_h", "product_key"),
        ("product_subcategory_h", "product_subcategory_key"),
        ("sales_sales_orderline_l", "sales_sales_orderline_l_key"),
        ("sales_orderline_product_l", "sales_orderline_product_l_key"),
        ("product_product_subcategory_l", "product_product_subcategory_l_key"),
        ("sales_main_s", "sales_key"), ("sales_context_s", "sales_key"), ("sales_measures_s", "sales_key"),
        ("sales_orderline_measures_s", "sales_orderline_key"), ("product_main_s", "product_key"),
        ("product_subcategory_s", "product_subcategory_key"),
        ("product_product_subcategory_l_s", "product_product_subcategory_l_key"))))
DUPLICATE_DELIVERY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, count(*) AS row_count, count(DISTINCT file_name) AS file_count,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT file_name, line_no FROM {feed})) AS repeated_rows,
        count(*) FILTER (WHERE NOT regexp_matches(line, {BLANK}))
          - count(DISTINCT CASE WHEN NOT regexp_matches(line, {BLANK}) THEN line END) AS repeated_documents
      FROM {feed}""" for feed in FIELDS)
LATE_ARRIVAL_REPORT_SQL = _query(" UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, r.{key} AS business_key, r.effective_ts, r.load_dts,
        (SELECT max(o.effective_ts) FROM {src} o WHERE o.{key} = r.{key} AND o.load_dts < r.load_dts)
          AS newer_effective_ts
      FROM {src} r WHERE r.{key} IS NOT NULL AND r.effective_ts IS NOT NULL
        AND (SELECT max(o.effective_ts) FROM {src} o WHERE o.{key} = r.{key} AND o.load_dts < r.load_dts)
            > r.effective_ts"""
    for feed, src, key in (("product_feed", "sp", "product_key"), ("order_header_feed", "sh", "sales_key"),
                           ("order_line_feed", "sl", "sales_orderline_key"))))
CURRENT_ORDER_LINES_SQL = _query("SELECT * FROM current_lines")
ENRICHED_ORDER_LINES_SQL = _query("""SELECT m.sales_orderline_key, m.effective_ts, m.line_total, m.order_qty,
    p.product_key, b.name AS product_name, b.list_price, e.product_subcategory_key, sb.name AS subcategory_name
  FROM sales_orderline_measures_s m JOIN sales_orderline_product_l p USING (sales_orderline_key)
  LEFT JOIN (SELECT i.product_key, i.effective_ts, i.effective_ts_end, b.name, b.list_price
             FROM product_version_intervals i JOIN product_main_sb b USING (product_main_s_key)) b
       ON b.product_key = p.product_key AND b.effective_ts <= m.effective_ts AND m.effective_ts < b.effective_ts_end
  LEFT JOIN product_subcategory_effectivity e ON e.product_key = p.product_key
       AND e.effective_ts <= m.effective_ts AND m.effective_ts < e.effective_ts_end
  LEFT JOIN subcat_named sb ON sb.product_subcategory_key = e.product_subcategory_key
       AND sb.effective_ts <= m.effective_ts AND m.effective_ts < sb.effective_ts_end""")

ORDER_TOTAL_MISMATCH_SQL = _query("""SELECT sales_key, header_subtotal, line_subtotal, line_count,
    CAST(header_subtotal - coalesce(line_subtotal, 0) AS DECIMAL(24,4)) AS difference
  FROM (SELECT h.sales_key, h.subtotal AS header_subtotal, l.line_subtotal, coalesce(l.line_count, 0) AS line_count
        FROM (SELECT sales_key, subtotal, row_number() OVER (PARTITION BY sales_key
                ORDER BY effective_ts DESC NULLS LAST, load_dts DESC, subtotal DESC NULLS LAST,
                         freight DESC NULLS LAST, taxamt DESC NULLS LAST, totaldue DESC NULLS LAST) AS rn
              FROM sales_measures_s WHERE sales_key IS NOT NULL) h
        LEFT JOIN (SELECT sales_key,
                          CAST(sum(unit_price * order_qty * (1 - unit_price_discount)) AS DECIMAL(24,4))
                            AS line_subtotal,
                          count(*) AS line_count
                   FROM first_lines WHERE sales_key IS NOT NULL GROUP BY sales_key) l USING (sales_key)
        WHERE h.rn = 1)
  WHERE abs(header_subtotal - coalesce(line_subtotal, 0)) > 0.01""")

FEED_DELIVERY_DAILY_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, CAST(delivered_at AS DATE) AS delivery_date, count(DISTINCT file_name) AS files,
        count(*) AS lines, count(*) FILTER (WHERE NOT nonblank) AS blank_lines,
        count(*) FILTER (WHERE nonblank AND NOT ok) AS not_json_lines,
        count(*) FILTER (WHERE nonblank AND ok AND bad) AS bad_value_lines
      FROM {_checked(feed)} GROUP BY 2""" for feed in FIELDS)

PRODUCTS_BOUGHT_TOGETHER_SQL = _query("""SELECT r.product_key, CAST(r.rank AS INTEGER) AS rank, r.other_product_key, r.order_count,
    r.order_count / o.orders AS share
  FROM (SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY order_count DESC, other_product_key) AS rank
        FROM (SELECT a.product_key, b.product_key AS other_product_key, count(*) AS order_count
              FROM (SELECT DISTINCT sales_key, product_key FROM sl) a
              JOIN (SELECT DISTINCT sales_key, product_key FROM sl) b
                ON a.sales_key = b.sales_key AND a.product_key <> b.product_key
              GROUP BY a.product_key, b.product_key)) r
  JOIN (SELECT product_key, count(DISTINCT sales_key) AS orders FROM sl GROUP BY product_key) o USING (product_key)
  WHERE r.rank <= 10""")

# Current lines as of each month's close, and as of now, worked out anew for every month.
MONTHLY_REVENUE_RESTATEMENT_SQL = _query("""SELECT month, lines_at_close, revenue_at_close, lines_now, revenue_now,
    CAST(revenue_now - revenue_at_close AS BIGINT) AS revenue_change
  FROM (SELECT month, count(*) FILTER (WHERE NOT now) AS lines_at_close,
          CAST(coalesce(sum(line_total) FILTER (WHERE NOT now), 0) AS BIGINT) AS revenue_at_close,
          count(*) FILTER (WHERE now) AS lines_now,
          CAST(coalesce(sum(line_total) FILTER (WHERE now), 0) AS BIGINT) AS revenue_now
        FROM (SELECT m.month, m.now, l.effective_ts, l.line_total, row_number() OVER (
                PARTITION BY m.month, m.now, l.sales_orderline_key ORDER BY l.effective_ts DESC NULLS LAST, l.load_dts DESC,
                  l.line_total DESC NULLS LAST, l.order_qty DESC NULLS LAST, l.unit_price DESC NULLS LAST,
                  l.unit_price_discount DESC NULLS LAST) AS rn
              FROM (SELECT DISTINCT CAST(date_trunc('month', effective_ts) AS DATE) AS month, now
                    FROM sl, (VALUES (true), (false)) t(now) WHERE effective_ts IS NOT NULL) m
              JOIN sl l ON l.sales_orderline_key IS NOT NULL AND (m.now OR l.load_dts < m.month + INTERVAL 1 MONTH))
        WHERE rn = 1 AND CAST(date_trunc('month', effective_ts) AS DATE) = month
        GROUP BY month)""")

PRODUCT_CHANGE_LOG_SQL = _query(" UNION ALL ".join(
    f"""SELECT product_main_s_key, product_key, effective_ts, '{c}' AS attribute, CAST(old AS VARCHAR) AS old_value,
        CAST({c} AS VARCHAR) AS new_value
      FROM (SELECT *, lag({c}) OVER w AS old, row_number() OVER w AS rn FROM product_main_sb
            WHERE product_key IS NOT NULL AND effective_ts IS NOT NULL
            WINDOW w AS (PARTITION BY product_key ORDER BY product_main_s_key))
      WHERE rn > 1 AND {c} IS DISTINCT FROM old""" for c in PRODUCT_ATTRIBUTE_COLUMNS))

# The intervals are computed anew for every delivery time, then equal neighbours become one period.
_SAME_PRODUCT = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in ["product_key", "effective_ts", *PRODUCT_ATTRIBUTE_COLUMNS])
_PRODUCT_STATE = ", ".join(["product_key", "effective_ts", *PRODUCT_ATTRIBUTE_COLUMNS])
PRODUCT_BITEMPORAL_HISTORY_SQL = _query(f"""SELECT b.product_main_s_key, a.product_key, a.effective_ts, a.effective_ts_end,
    a.known_from, a.known_to, b.name, b.list_price
  FROM (SELECT {_PRODUCT_STATE}, effective_ts_end, min(k) AS known_from, max(k_next) AS known_to
        FROM (SELECT *, n - row_number() OVER (PARTITION BY {_PRODUCT_STATE}, effective_ts_end ORDER BY n) AS island
              FROM (SELECT *, coalesce(lead(effective_ts) OVER (PARTITION BY product_key, n ORDER BY effective_ts NULLS LAST, load_dts,
                                {", ".join(f"{c} NULLS LAST" for c in PRODUCT_ATTRIBUTE_COLUMNS)}), {END}) AS effective_ts_end
                    FROM (SELECT {", ".join(f"s.{c}" for c in _PRODUCT_STATE.split(", "))}, k, k_next, n, max(load_dts) AS load_dts
                          FROM sp s JOIN (SELECT product_key, load_dts AS k, coalesce(lead(load_dts) OVER w, {END}) AS k_next,
                                            row_number() OVER w AS n
                                          FROM (SELECT DISTINCT product_key, load_dts FROM sp)
                                          WINDOW w AS (PARTITION BY product_key ORDER BY load_dts)) t
                            ON s.product_key IS NOT DISTINCT FROM t.product_key AND s.load_dts <= t.k
                          GROUP BY ALL))
              WHERE effective_ts < effective_ts_end)
        GROUP BY {_PRODUCT_STATE}, effective_ts_end, island) a
  JOIN product_main_sb b ON {_SAME_PRODUCT}""")

FEED_FIELD_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, f.key AS field, count(*) AS present,
        any_value(t.documents) - count(*) AS missing,
        count(*) FILTER (WHERE f.type = 'NULL') AS nulls, count(*) FILTER (WHERE f.type = 'VARCHAR') AS strings,
        count(*) FILTER (WHERE f.type IN ('UBIGINT', 'BIGINT', 'DOUBLE')) AS numbers,
        count(*) FILTER (WHERE f.type = 'BOOLEAN') AS booleans, count(*) FILTER (WHERE f.type = 'OBJECT') AS objects,
        count(*) FILTER (WHERE f.type = 'ARRAY') AS arrays,
        count(DISTINCT CASE WHEN f.type IN ('VARCHAR', 'BOOLEAN') THEN f.type || f.atom END)
          + count(DISTINCT CASE WHEN f.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(f.atom AS DOUBLE) END) AS distinct_values,
        max(CASE WHEN f.type = 'VARCHAR' THEN CAST(length(f.atom) AS INTEGER) END) AS max_length,
        min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
      FROM (SELECT delivered_at, e.key, e.type, e.atom->>'$' AS atom
            FROM {_parsed(feed)} p, json_each(p.j) e WHERE nonblank AND ok AND json_type(j) = 'OBJECT') f,
           (SELECT count(*) AS documents FROM {_parsed(feed)} WHERE nonblank AND ok AND json_type(j) = 'OBJECT') t
      GROUP BY f.key""" for feed in FIELDS)

PRODUCT_MARGIN_QUARTERLY_SQL = _query("""SELECT product_key, year_quarter, count(*) AS line_count,
    count(*) FILTER (WHERE revenue IS NULL OR cost IS NULL) AS uncosted_lines,
    coalesce(sum(order_qty) FILTER (WHERE revenue + cost IS NOT NULL), 0) AS quantity,
    coalesce(sum(revenue) FILTER (WHERE cost IS NOT NULL), 0) AS revenue,
    coalesce(sum(cost) FILTER (WHERE revenue IS NOT NULL), 0) AS cost,
    coalesce(sum(revenue - cost), 0) AS margin
  FROM (SELECT l.product_key, year(l.effective_ts) || '-Q' || quarter(l.effective_ts) AS year_quarter, l.order_qty,
          CAST(round(CAST(l.order_qty * l.unit_price AS DECIMAL(27,8)) * CAST(1 - l.unit_price_discount AS DECIMAL(10,4)), 4)
               AS DECIMAL(37,4)) AS revenue,
          CAST(round(l.order_qty * b.standard_cost, 4) AS DECIMAL(37,4)) AS cost
        FROM current_lines l
        LEFT JOIN (SELECT i.*, b.standard_cost FROM product_version_intervals i JOIN product_main_sb b USING (product_main_s_key)) b
          ON b.product_key = l.product_key AND b.effective_ts <= l.effective_ts AND l.effective_ts < b.effective_ts_end
        WHERE l.product_key IS NOT NULL AND l.effective_ts IS NOT NULL)
  GROUP BY ALL""")

ORDER_STATUS_DURATIONS_SQL = _query("""SELECT CAST(date_trunc('month', effective_ts) AS DATE) AS month, status, next_status, is_open,
    count(*) AS stays, sum(micros) / (count(*) * 86400000000) AS mean_days,
    quantile_disc(micros, 0.5) / 86400000000 AS median_days, quantile_disc(micros, 0.9) / 86400000000 AS p90_days
  FROM (SELECT *, lead(status) OVER w AS next_status, lead(sales_s_key) OVER w IS NULL AS is_open,
          epoch_us(lead(effective_ts) OVER w) - epoch_us(effective_ts) AS micros
        FROM (SELECT *, lag(status) OVER v AS before, row_number() OVER v AS rn FROM sales_context_sb
              WHERE sales_key IS NOT NULL AND effective_ts IS NOT NULL
              WINDOW v AS (PARTITION BY sales_key ORDER BY sales_s_key))
        WHERE rn = 1 OR status IS DISTINCT FROM before
        WINDOW w AS (PARTITION BY sales_key ORDER BY sales_s_key))
  GROUP BY ALL""")

CUSTOMER_COHORT_RETENTION_SQL = f"""WITH active AS (
    SELECT DISTINCT customer, date_trunc('month', orderdate) AS month
    FROM (SELECT c.orderdate, CASE WHEN json_type(try_cast(p.line AS JSON)->'$.CustomerID') NOT IN ('OBJECT', 'ARRAY', 'NULL')
                                   THEN try_cast(p.line AS JSON)->>'$.CustomerID' END AS customer
          FROM {_checked("order_header_feed")} c JOIN (SELECT DISTINCT file_name, line_no, line FROM order_header_feed) p
            USING (file_name, line_no) WHERE c.nonblank AND c.ok AND NOT c.bad)
    WHERE customer IS NOT NULL AND orderdate IS NOT NULL),
  cohorts AS (SELECT customer, min(month) AS cohort FROM active GROUP BY customer)
  SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
    count(*) AS customers, any_value(s.n) AS cohort_size, count(*) / any_value(s.n) AS retention
  FROM active JOIN cohorts USING (customer) JOIN (SELECT cohort, count(*) AS n FROM cohorts GROUP BY cohort) s USING (cohort)
  GROUP BY cohort, month"""

SALES_STAR_PUBLISH_SQL = _query("""SELECT l.sales_orderline_key,
    CASE WHEN l.effective_ts >= DATE '2000-01-01' AND l.effective_ts < DATE '2000-01-01' + INTERVAL 20000 DAY
         THEN CAST(l.effective_ts AS DATE) END AS date_key,
    p.product_main_s_key, n.product_subcategory_s_key, c.sales_s_key, l.line_total, l.order_qty, l.unit_price, l.unit_price_discount
  FROM current_lines l
  LEFT JOIN product_version_intervals p ON p.product_key = l.product_key
       AND p.effective_ts <= l.effective_ts AND l.effective_ts < p.effective_ts_end
  LEFT JOIN product_subcategory_effectivity e ON e.product_key = l.product_key
       AND e.effective_ts <= l.effective_ts AND l.effective_ts < e.effective_ts_end
  LEFT JOIN subcategory_version_intervals n ON n.product_subcategory_key = e.product_subcategory_key
       AND n.effective_ts <= l.effective_ts AND l.effective_ts < n.effective_ts_end
  LEFT JOIN sales_context_intervals c ON c.sales_key = l.sales_key
       AND c.effective_ts <= l.effective_ts AND l.effective_ts < c.effective_ts_end""")

ORACLE_SQL = {
    "sales_star_publish": SALES_STAR_PUBLISH_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "monthly_revenue_restatement": MONTHLY_REVENUE_RESTATEMENT_SQL,
    "product_change_log": PRODUCT_CHANGE_LOG_SQL,
    "product_bitemporal_history": PRODUCT_BITEMPORAL_HISTORY_SQL,
    "feed_field_profile": FEED_FIELD_PROFILE_SQL,
    "product_margin_quarterly": PRODUCT_MARGIN_QUARTERLY_SQL,
    "order_status_durations": ORDER_STATUS_DURATIONS_SQL,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
    "stage_product": STAGE_PRODUCT_SQL,
    "stage_product_subcategory": STAGE_PRODUCT_SUBCATEGORY_SQL,
    "stage_order_header": STAGE_ORDER_HEADER_SQL,
    "stage_order_line": STAGE_ORDER_LINE_SQL,
    "feed_validation": FEED_VALIDATION_SQL,
    "landing_jsonl_scan": LANDING_JSONL_SCAN_SQL,
    **_OBJECT_SQL,
    "sales_orderline_product_vp": SALES_ORDERLINE_PRODUCT_VP_SQL,
    "sales_orderline_sales_context_vp": SALES_ORDERLINE_SALES_CONTEXT_VP_SQL,
    "sales_orderline_product_subcategory_vp": SALES_ORDERLINE_PRODUCT_SUBCATEGORY_VP_SQL,
    "sales_orderline_product_vp_temporal": SALES_ORDERLINE_PRODUCT_VP_TEMPORAL_SQL,
    "sales_orderline_sales_context_vp_temporal": SALES_ORDERLINE_SALES_CONTEXT_VP_TEMPORAL_SQL,
    "sales_orderline_product_subcategory_vp_temporal": SALES_ORDERLINE_PRODUCT_SUBCATEGORY_VP_TEMPORAL_SQL,
    "sales_orderline_date_p": SALES_ORDERLINE_DATE_P_SQL,
    "subcategory_quarterly_revenue": SUBCATEGORY_QUARTERLY_REVENUE_SQL,
    "subcategory_quarterly_revenue_as_shipped": SUBCATEGORY_QUARTERLY_REVENUE_AS_SHIPPED_SQL,
    "online_revenue_by_year": ONLINE_REVENUE_BY_YEAR_SQL,
    "monthly_line_revenue": MONTHLY_LINE_REVENUE_SQL,
    "current_product": CURRENT_PRODUCT_SQL,
    "product_snapshot_asof": PRODUCT_SNAPSHOT_ASOF_SQL,
    "product_pit_monthly": PRODUCT_PIT_MONTHLY_SQL,
    "same_time_versions": SAME_TIME_VERSIONS_SQL,
    "orphan_order_lines": ORPHAN_ORDER_LINES_SQL,
    "null_key_report": NULL_KEY_REPORT_SQL,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "current_order_lines": CURRENT_ORDER_LINES_SQL,
    "enriched_order_lines": ENRICHED_ORDER_LINES_SQL,
    "order_total_mismatch": ORDER_TOTAL_MISMATCH_SQL,
    "feed_delivery_daily": FEED_DELIVERY_DAILY_SQL,
}

# Queries whose ``load_dts`` is the run time: their SQL states every other column.
RUN_TIME_QUERIES = frozenset({
    "sales_orderline_product_vp", "sales_orderline_sales_context_vp", "sales_orderline_product_subcategory_vp",
    "sales_orderline_product_vp_temporal", "sales_orderline_sales_context_vp_temporal",
    "sales_orderline_product_subcategory_vp_temporal", "sales_orderline_date_p",
})
# Queries whose every column the SQL states exactly.
EXACT_SQL = {name: sql for name, sql in ORACLE_SQL.items() if name not in RUN_TIME_QUERIES}
