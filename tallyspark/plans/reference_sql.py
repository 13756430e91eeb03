"""Reference SQL (DuckDB dialect) for the billing jobs.

An independent, literal restatement of each job's result over the raw input
tables registered as views under their own names. It states the rules
directly (for example the client match is a single ``OR`` join) and serves
as a cross-check of the Spark jobs on small inputs; it is not used by them.
"""

from __future__ import annotations

# Unicode white space (the White_Space property), as an RE2 character class.
WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
MISSING = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan",
           "-NaN", "-nan", "#N/A", "#NA", "<NA>")


def _q(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def missing(x: str) -> str:
    return f"CASE WHEN {x} IN ({_q(MISSING)}) THEN NULL ELSE {x} END"


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def upper_full(x: str) -> str:
    return f"replace(upper({x}), 'ẞ', 'SS')"


def match_name(x: str) -> str:
    return upper_full(f"trim(regexp_replace({x}, '{WS}+', ' ', 'g'), ' ')")


def status(x: str) -> str:
    s = f"lower({trim_ws(x)})"
    return (f"CASE WHEN {s} IN ('active','act','y','yes','true','1') OR starts_with({s}, 'active') "
            f"THEN 'ACTIVE' WHEN {s} IN ('inactive','inact','n','no','false','0') "
            f"OR starts_with({s}, 'inact') THEN 'INACTIVE' ELSE 'UNKNOWN' END")


def status_rank(x: str) -> str:
    return f"CASE {x} WHEN 'ACTIVE' THEN 2 WHEN 'INACTIVE' THEN 1 ELSE 0 END"


def shipment(x: str) -> str:
    s = f"upper({trim_ws(x)})"
    return (f"CASE WHEN {s} IN ('GROUND','GND','STANDARD','REGULAR') THEN 'GROUND' "
            f"WHEN {s} IN ('2DAY','2 DAY','TWO DAY','2-DAY') THEN '2DAY' "
            f"WHEN {s} IN ('EXPRESS','EXP','NEXT DAY','OVERNIGHT') THEN 'EXPRESS' "
            f"WHEN {s} IN ('FREIGHT','FRT','CARGO','HEAVY') THEN 'FREIGHT' ELSE 'UNKNOWN' END")


PLAIN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def amount_read(x: str) -> str:
    t = trim_ws(x)
    s = f"regexp_replace({t}, '[^0-9.\\-]', '', 'g')"
    return (f"coalesce(CASE WHEN regexp_full_match({t}, '{PLAIN}') THEN TRY_CAST({t} AS DECIMAL(18,2)) END, "
            f"CASE WHEN regexp_full_match({s}, '{PLAIN}') THEN TRY_CAST({s} AS DECIMAL(18,2)) END)")


def amount(x: str) -> str:
    return f"coalesce({amount_read(x)}, CAST(0 AS DECIMAL(18,2)))"


def amount_failed(x: str) -> str:
    return f"({x} IS NOT NULL AND {amount_read(x)} IS NULL)"


def usable(x: str) -> str:
    v = f"CAST({x} AS VARCHAR)"
    return (f"({x} IS NOT NULL AND regexp_replace({v}, '{WS}', '', 'g') <> '' "
            f"AND {v} NOT IN ('NONE','NAN','nan','UNKNOWN'))")


def hash_of(cols: list[str], alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    parts = " || '|' || ".join(
        f"'{c}=' || coalesce(CAST({p}{c} AS VARCHAR), 'None')" for c in sorted(cols))
    return f"sha256({parts})"


def _dim(y: str, m: str) -> str:
    return (f"CASE WHEN {m} BETWEEN 1 AND 12 AND {y} BETWEEN 1 AND 9999 "
            f"THEN day(last_day(make_date({y}, {m}, 1))) END")


def _real(y: str, m: str, d: str) -> str:
    return f"coalesce({d} BETWEEN 1 AND {_dim(y, m)}, false)"


def _n(i: int) -> str:
    return f"TRY_CAST(k[{i}] AS INTEGER)"


_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"

CLIENT_COLS = ["client_id", "client_name", "status", "tier", "created_at", "currency"]
INVOICE_COLS = ["invoice_id", "client_id", "client_name", "invoice_date", "amount", "currency",
                "shipment_type"]


def _ctes() -> str:
    m = missing
    amount_col = """CASE WHEN header_line IS NULL OR size_bytes = 0 THEN NULL
             WHEN list_contains(names, 'inv_no') AND list_contains(names, 'customer_key') THEN
               CASE WHEN list_contains(names, 'total') THEN 'total' ELSE 'subtotal' END
             WHEN list_contains(names, 'invoice_uid') AND list_contains(names, 'client_ref') THEN 'amount_usd'
             ELSE 'amount' END"""
    return f"""
manifest AS (
  SELECT path, size_bytes, modified_at, header_line,
    CASE WHEN regexp_full_match(regexp_extract(path, '([^/]*)$', 1), 'clients.*\\.csv') THEN 'clients_csv'
         WHEN regexp_full_match(regexp_extract(path, '([^/]*)$', 1), 'invoices.*\\.csv') THEN 'invoices_csv'
         WHEN regexp_full_match(regexp_extract(path, '([^/]*)$', 1), 'clients.*\\.pdf') THEN 'client_pdfs'
         WHEN regexp_full_match(regexp_extract(path, '([^/]*)$', 1), 'invoices.*\\.pdf') THEN 'invoice_pdfs'
    END AS kind
  FROM landing_files),
amount_source AS (
  SELECT path AS source_file, {amount_col} AS amount_column
  FROM (SELECT *, list_transform(string_split(lower(header_line), ','), lambda x: replace(x, ' ', '_')) AS names
        FROM manifest WHERE kind = 'invoices_csv')),
scan_clients AS (
  SELECT source_file, line_no, 'v1' AS layout, {m('client_id')} AS client_id, {m('client_name')} AS client_name,
         {m('status')} AS status, {m('tier')} AS tier, {m('created_at')} AS created_at, NULL::VARCHAR AS currency
  FROM client_feed_v1
  UNION ALL
  SELECT source_file, line_no, 'v2', {m('id')}, {m('name')}, NULL, {m('tier')}, {m('acct_open_date')}, NULL
  FROM client_feed_v2
  UNION ALL
  SELECT source_file, line_no, 'v3', {m('customer_key')}, {m('display_name')}, {m('active_flag')}, NULL,
         {m('signup_ts')}, {m('currency')}
  FROM client_feed_v3),
scan_invoices AS (
  SELECT source_file, line_no, 'v1' AS layout, {m('invoice_id')} AS invoice_id, {m('client_id')} AS client_id,
         NULL::VARCHAR AS client_name, {m('invoice_date')} AS invoice_date, {m('amount')} AS amount,
         {m('currency')} AS currency, {m('shipment_type')} AS shipment_type
  FROM invoice_feed_v1
  UNION ALL
  SELECT f.source_file, line_no, 'v2', {m('inv_no')}, {m('customer_key')}, NULL, {m('inv_dt')},
         CASE WHEN a.amount_column = 'subtotal' THEN {m('subtotal')} ELSE {m('total')} END,
         {m('curr')}, {m('ship_type')}
  FROM invoice_feed_v2 f LEFT JOIN amount_source a ON a.source_file = f.source_file
  UNION ALL
  SELECT source_file, line_no, 'v3', {m('invoice_uid')}, NULL, {m('client_ref')}, {m('issued_on')},
         {m('amount_usd')}, NULL, {m('shipment_category')}
  FROM invoice_feed_v3),
raw_dates AS (
  SELECT DISTINCT raw FROM (SELECT created_at AS raw FROM scan_clients
                            UNION ALL SELECT invoice_date FROM scan_invoices) WHERE raw IS NOT NULL),
date_tokens AS (
  SELECT raw, t, regexp_extract_all(t, '([0-9]+|[A-Za-z]+)', 1) AS k,
    regexp_full_match(t, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') OR regexp_full_match(t, '\\d{{4}}/\\d{{1,2}}/\\d{{1,2}}') AS ymd,
    regexp_full_match(t, '\\d{{4}}/\\d{{1,2}}/\\d{{1,2}} \\d{{1,2}}:\\d{{2}}:\\d{{2}}')
      OR regexp_full_match(t, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}} \\d{{1,2}}:\\d{{2}}:\\d{{2}}') AS ymd_time,
    regexp_full_match(t, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(Z|[+-]\\d{{2}}:\\d{{2}})?') AS iso,
    regexp_full_match(t, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') AS slash,
    regexp_full_match(t, '[A-Za-z]{{3}} \\d{{1,2}}, \\d{{4}}') AS mon_first,
    regexp_full_match(t, '\\d{{1,2}}-[A-Za-z]{{3}}-\\d{{4}}') AS mon_mid
  FROM (SELECT raw, {trim_ws('raw')} AS t FROM raw_dates)),
date_fields AS (
  SELECT raw,
    CASE WHEN ymd OR ymd_time OR iso THEN {_n(1)} WHEN slash OR mon_first OR mon_mid THEN {_n(3)} END AS y,
    CASE WHEN ymd OR ymd_time OR iso THEN {_n(2)}
         WHEN slash THEN CASE WHEN {_real(_n(3), _n(1), _n(2))} THEN {_n(1)} ELSE {_n(2)} END
         WHEN mon_first THEN list_position({_MONTHS}, lower(k[1]))
         WHEN mon_mid THEN list_position({_MONTHS}, lower(k[2])) END AS m,
    CASE WHEN ymd OR ymd_time OR iso THEN {_n(3)}
         WHEN slash THEN CASE WHEN {_real(_n(3), _n(1), _n(2))} THEN {_n(2)} ELSE {_n(1)} END
         WHEN mon_first THEN {_n(2)} WHEN mon_mid THEN {_n(1)} END AS d,
    CASE WHEN ymd_time THEN {_n(4)} WHEN iso THEN {_n(5)} ELSE 0 END AS hh,
    CASE WHEN ymd_time THEN {_n(5)} WHEN iso THEN {_n(6)} ELSE 0 END AS mi,
    CASE WHEN ymd_time THEN {_n(6)} WHEN iso THEN {_n(7)} ELSE 0 END AS ss,
    CASE WHEN iso AND regexp_matches(t, '[+-]\\d{{2}}:\\d{{2}}$')
         THEN (CASE WHEN regexp_matches(t, '-\\d{{2}}:\\d{{2}}$') THEN -1 ELSE 1 END) * ({_n(8)} * 3600 + {_n(9)} * 60)
         ELSE 0 END AS off
  FROM date_tokens),
parsed_dates AS (
  SELECT raw, CASE WHEN {_real('y', 'm', 'd')} AND hh BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND ss BETWEEN 0 AND 59
    THEN CAST(make_date(y, m, d) - DATE '1970-01-01' AS BIGINT) * 86400 + hh * 3600 + mi * 60 + ss - off END AS secs
  FROM date_fields),
clean_clients AS (
  SELECT source_file, line_no, {upper_full('client_id')} AS client_id, {match_name('client_name')} AS client_name,
         {status('status')} AS status, coalesce({upper_full('tier')}, 'UNKNOWN') AS tier,
         CAST(DATE '1970-01-01' + CAST(floor(p.secs / 86400) AS INTEGER) AS DATE) AS created_at,
         coalesce({upper_full('currency')}, 'USD') AS currency, p.secs AS created_ts
  FROM scan_clients s LEFT JOIN parsed_dates p ON p.raw = s.created_at),
normalized_clients AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, coalesce(client_id, client_name)
      ORDER BY {status_rank('status')} DESC, created_ts DESC NULLS LAST, line_no) AS rn FROM clean_clients)
  WHERE rn = 1),
keyed_clients AS (
  SELECT *, CASE WHEN regexp_full_match(client_id, 'C[0-9]{{5}}') THEN client_id ELSE client_name END AS merge_key
  FROM normalized_clients),
merged_raw AS (
  SELECT merge_key, {", ".join(
      f"first({c} ORDER BY created_at DESC NULLS LAST, {status_rank('status')} DESC, source_file, line_no) "
      f"FILTER (WHERE {usable(c)}) AS {c}" for c in CLIENT_COLS)}
  FROM keyed_clients WHERE merge_key IS NOT NULL GROUP BY merge_key),
merged_clients AS (
  SELECT merge_key, client_id, client_name, coalesce(status, 'UNKNOWN') AS status,
         coalesce(tier, 'UNKNOWN') AS tier, created_at, currency
  FROM merged_raw),
merged_hashed AS (
  SELECT *, {hash_of(CLIENT_COLS)} AS row_hash FROM merged_clients),
checked_clients AS (
  SELECT *, list_filter([
      CASE WHEN client_id IS NULL THEN 'missing_id' END,
      CASE WHEN client_id IS NOT NULL AND count(*) OVER (PARTITION BY client_id) > 1 THEN 'duplicate_id' END,
      CASE WHEN length(client_id) > 10 THEN 'long_id' END,
      CASE WHEN length(client_name) > 255 THEN 'long_name' END,
      CASE WHEN length(status) > 20 THEN 'long_status' END,
      CASE WHEN length(tier) > 20 THEN 'long_tier' END,
      CASE WHEN length(currency) > 3 THEN 'long_currency' END], lambda x: x IS NOT NULL) AS reasons
  FROM merged_hashed),
golden AS (
  SELECT {", ".join(CLIENT_COLS)}, row_hash FROM checked_clients WHERE len(reasons) = 0),
cleaned_invoices AS (
  SELECT source_file, line_no, layout, {upper_full('invoice_id')} AS invoice_id,
         {upper_full('client_id')} AS client_id, {match_name('client_name')} AS client_name,
         CAST(DATE '1970-01-01' + CAST(floor(p.secs / 86400) AS INTEGER) AS DATE) AS invoice_date,
         {amount('amount')} AS amount, coalesce({upper_full('currency')}, 'USD') AS currency,
         {shipment('shipment_type')} AS shipment_type, s.invoice_date AS raw_invoice_date
  FROM scan_invoices s LEFT JOIN parsed_dates p ON p.raw = s.invoice_date),
kept_invoices AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY source_file, line_no) AS rn
    FROM cleaned_invoices WHERE invoice_id IS NOT NULL) WHERE rn = 1),
checked_invoices AS (
  SELECT *, list_filter([
      CASE WHEN invoice_id IS NULL THEN 'missing_id' END,
      CASE WHEN length(invoice_id) > 50 THEN 'long_id' END,
      CASE WHEN length(client_id) > 10 THEN 'long_client_id' END,
      CASE WHEN length(client_name) > 255 THEN 'long_client_name' END,
      CASE WHEN length(currency) > 3 THEN 'long_currency' END,
      CASE WHEN length(shipment_type) > 20 THEN 'long_shipment_type' END], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT * FROM kept_invoices UNION ALL SELECT * FROM cleaned_invoices WHERE invoice_id IS NULL)),
valid_invoices AS (
  SELECT * FROM checked_invoices WHERE len(reasons) = 0),
invoices AS (
  SELECT {", ".join(INVOICE_COLS)}, {hash_of(INVOICE_COLS)} AS row_hash FROM valid_invoices),
matches AS (
  SELECT i.*, c.client_id AS c_client_id, c.client_name AS c_client_name, c.status AS c_status, c.tier AS c_tier
  FROM invoices i LEFT JOIN golden c ON i.client_id = c.client_id OR i.client_name = c.client_name),
facts AS (
  SELECT DISTINCT
    CASE WHEN c_client_id IS NOT NULL THEN c_client_id ELSE m.client_id END AS client_id,
    CASE WHEN c_client_id IS NOT NULL THEN c_client_name ELSE m.client_name END AS client_name,
    c_status AS client_status, c_tier AS client_tier, invoice_id, invoice_date,
    amount AS invoice_amount, m.shipment_type, r.rate_per_unit,
    CAST(amount * r.rate_per_unit AS DECIMAL(18,2)) AS calculated_cost,
    r.scenario_discount
  FROM matches m LEFT JOIN rate_sheet r ON r.shipment_type = m.shipment_type
  WHERE invoice_date IS NOT NULL),
billed AS (SELECT * FROM facts WHERE client_id IS NOT NULL)"""


def with_ctes(body: str) -> str:
    """A complete statement: the shared stages followed by ``body``."""
    return "WITH" + _ctes() + "\n" + body


_TOTALS = """SELECT client_id, client_name, client_status,
    CAST(sum(calculated_cost) AS DECIMAL(28,2)) AS total_invoice_cost, count(*) AS invoice_count,
    sum(calculated_cost)::DOUBLE / count(calculated_cost) AS avg_invoice_cost
  FROM billed GROUP BY client_id, client_name, client_status"""

_MONTHLY = """SELECT client_id, client_name, CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month,
    CAST(sum(calculated_cost) AS DECIMAL(28,2)) AS monthly_amount, count(*) AS monthly_invoices
  FROM billed WHERE invoice_date >= DATE '2024-01-01' AND invoice_date < DATE '2026-01-01'
  GROUP BY ALL"""

_GROWTH = f"""SELECT * FROM (
  SELECT client_id, client_name, invoice_month, monthly_amount,
    lag(monthly_amount) OVER w AS prev_month_amount, monthly_invoices,
    lag(monthly_invoices) OVER w AS prev_month_invoices
  FROM ({_MONTHLY})
  WINDOW w AS (PARTITION BY client_id ORDER BY invoice_month, client_name NULLS FIRST))
  WHERE prev_month_amount IS NOT NULL"""

_GROWTH_FULL = f"""SELECT *, CASE WHEN prev_month_amount <> 0
    THEN (monthly_amount - prev_month_amount)::DOUBLE / prev_month_amount::DOUBLE * 100 END AS growth_percentage
  FROM ({_GROWTH})"""

_SCENARIO = """SELECT client_id, client_name,
    CAST(sum(calculated_cost) AS DECIMAL(28,2)) AS total_original,
    CAST(sum(calculated_cost * (1 - CASE WHEN shipment_type = 'EXPRESS' THEN 0
                                         ELSE coalesce(scenario_discount, 0) END)) AS DECIMAL(38,4))
      AS total_discounted,
    count(*) AS total_shipments
  FROM billed GROUP BY client_id, client_name"""

_SCENARIO_FULL = f"""SELECT row_number() OVER (ORDER BY total_discounted DESC NULLS LAST, client_id,
      client_name NULLS FIRST)::INTEGER AS rank, client_id, client_name, total_original, total_discounted,
    CAST(total_original - total_discounted AS DECIMAL(38,4)) AS total_savings,
    CASE WHEN total_original <> 0 THEN (total_original - total_discounted)::DOUBLE / total_original::DOUBLE * 100
    END AS savings_percentage, total_shipments
  FROM ({_SCENARIO})
  ORDER BY total_discounted DESC NULLS LAST, client_id, client_name NULLS FIRST LIMIT 10"""

_RECLASS = """SELECT client_id, client_name, express_shipments, express_cost,
    CAST(express_cost * 0.1 AS DECIMAL(38,3)) AS ground_equivalent_cost,
    CAST(express_cost - express_cost * 0.1 AS DECIMAL(38,3)) AS total_savings,
    CASE WHEN total_cost <> 0 THEN (express_cost - express_cost * 0.1)::DOUBLE / total_cost::DOUBLE * 100 END
      AS savings_percentage,
    CASE WHEN total_cost > 0 AND (express_cost - express_cost * 0.1) * 2 > total_cost THEN 'YES'
         WHEN total_cost < 0 AND (express_cost - express_cost * 0.1) * 2 < total_cost THEN 'YES'
         ELSE 'NO' END AS over_50_percent_savings,
    CASE WHEN express_cost - express_cost * 0.1 > 500000 THEN 'YES' ELSE 'NO' END AS over_500k_savings,
    total_cost
  FROM (SELECT client_id, client_name,
          count(*) FILTER (WHERE shipment_type = 'EXPRESS') AS express_shipments,
          CAST(sum(calculated_cost) FILTER (WHERE shipment_type = 'EXPRESS') AS DECIMAL(28,2)) AS express_cost,
          CAST(sum(calculated_cost) AS DECIMAL(28,2)) AS total_cost
        FROM billed GROUP BY client_id, client_name)
  WHERE express_shipments > 0"""

_TOP = f"""SELECT row_number() OVER (ORDER BY total_invoice_cost DESC NULLS LAST, client_id,
    client_name NULLS FIRST)::INTEGER AS rank, *
  FROM ({_TOTALS}) ORDER BY total_invoice_cost DESC NULLS LAST, client_id, client_name NULLS FIRST LIMIT 5"""

REFERENCE_SQL = {
    "client_golden_load": with_ctes("SELECT * FROM golden"),
    "merge_clients": with_ctes("SELECT * FROM merged_hashed"),
    "client_rejects": with_ctes(
        f"SELECT merge_key, {', '.join(CLIENT_COLS)}, reasons FROM checked_clients WHERE len(reasons) > 0"),
    "normalize_clients": with_ctes(
        "SELECT source_file, line_no, client_id, client_name, status, tier, created_at, currency "
        "FROM normalized_clients"),
    "invoice_load": with_ctes("SELECT * FROM invoices"),
    "invoice_rejects": with_ctes(
        f"SELECT source_file, line_no, {', '.join(INVOICE_COLS)}, reasons FROM checked_invoices "
        "WHERE len(reasons) > 0"),
    "fact_rejects": with_ctes(
        "SELECT invoice_id, source_file, line_no, raw_invoice_date, 'bad_date' AS reason "
        "FROM valid_invoices WHERE invoice_date IS NULL"),
    "scan_invoices": with_ctes("SELECT * FROM scan_invoices"),
    "scan_clients": with_ctes("SELECT * FROM scan_clients"),
    "parse_feed_dates": with_ctes(
        "SELECT raw AS raw_date, CAST(DATE '1970-01-01' + CAST(floor(secs / 86400) AS INTEGER) AS DATE) "
        "AS parsed_date FROM parsed_dates"),
    "parse_invoice_amounts": with_ctes(
        f"SELECT raw_amount, {amount('raw_amount')} AS amount, {amount_failed('raw_amount')} AS failed "
        "FROM (SELECT DISTINCT amount AS raw_amount FROM scan_invoices)"),
    "fact_table_build": with_ctes(
        "SELECT client_id, client_name, client_status, client_tier, invoice_id, invoice_date, invoice_amount, "
        "shipment_type, rate_per_unit, calculated_cost FROM facts"),
    "top_clients": with_ctes(_TOP),
    "client_cost_totals": with_ctes(_TOTALS),
    "client_monthly_totals": with_ctes(_MONTHLY),
    "month_over_month_growth": with_ctes(_GROWTH_FULL),
    "discount_scenario": with_ctes(_SCENARIO_FULL),
    "express_reclassification": with_ctes(_RECLASS),
    "summary_statistics": with_ctes(
        "SELECT count(DISTINCT client_id) AS unique_clients, count(DISTINCT invoice_id) AS unique_invoices, "
        "CAST(sum(calculated_cost) AS DECIMAL(28,2)) AS total_costs, "
        "sum(calculated_cost)::DOUBLE / count(calculated_cost) AS avg_invoice_cost, "
        "min(invoice_date) AS earliest_invoice, max(invoice_date) AS latest_invoice, "
        "count(DISTINCT shipment_type) AS unique_shipment_types FROM facts"),
    "shipment_breakdown": with_ctes(
        "SELECT shipment_type, count(*) AS shipment_count, "
        "CAST(sum(calculated_cost) AS DECIMAL(28,2)) AS shipment_costs, "
        "sum(calculated_cost)::DOUBLE / count(calculated_cost) AS avg_shipment_cost "
        "FROM facts GROUP BY shipment_type"),
    "reconcile_costs": with_ctes(
        "SELECT shipment_type, count(*) AS fact_rows, CAST(sum(calculated_cost) AS DECIMAL(28,2)) AS stored_cost, "
        "CAST(sum(invoice_amount * coalesce(rate_per_unit, 1)) AS DECIMAL(28,2)) AS recomputed_cost, "
        "CAST(sum(invoice_amount * coalesce(rate_per_unit, 1)) - coalesce(sum(calculated_cost), 0) "
        "AS DECIMAL(28,2)) AS difference FROM facts GROUP BY shipment_type"),
    "top_client_insights": with_ctes(
        "SELECT max(client_id) FILTER (WHERE rank = 1) AS leader_client_id, "
        "max(client_name) FILTER (WHERE rank = 1) AS leader_client_name, "
        "max(total_invoice_cost) FILTER (WHERE rank = 1) AS leader_total, "
        f"CAST(sum(total_invoice_cost) AS DECIMAL(28,2)) AS top_total, avg(invoice_count::DOUBLE) AS avg_invoice_count "
        f"FROM ({_TOP})"),
    "reclassification_insights": with_ctes(
        "SELECT CAST(sum(total_savings) AS DECIMAL(38,3)) AS total_potential_savings, "
        "count(*) FILTER (WHERE over_50_percent_savings = 'YES') AS clients_over_50_percent, "
        "count(*) FILTER (WHERE over_500k_savings = 'YES') AS clients_over_500k, "
        "arg_min(client_id, (-total_savings, client_id)) AS biggest_client_id, "
        "arg_min(client_name, (-total_savings, client_id)) AS biggest_client_name, "
        "max(total_savings) AS biggest_savings "
        f"FROM ({_RECLASS})"),
    "currency_exposure": with_ctes(
        "SELECT currency, count(*) AS invoices, count(DISTINCT client_id) AS clients, "
        "CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, currency <> 'USD' AS non_usd "
        "FROM invoices GROUP BY currency"),
    "orphan_invoices": with_ctes(
        "SELECT invoice_id, client_id, client_name, invoice_date, amount, shipment_type, "
        "CASE WHEN client_id IS NULL AND client_name IS NULL THEN 'no_reference' "
        "WHEN client_id IS NOT NULL THEN 'unknown_id' ELSE 'unknown_name' END AS reason "
        "FROM matches WHERE c_client_id IS NULL"),
    "invoice_client_matches": with_ctes(
        "SELECT invoice_id, client_id AS invoice_client_id, client_name AS invoice_client_name, "
        "c_client_id AS client_id, CASE WHEN c_client_id IS NULL THEN 'none' "
        "WHEN client_id = c_client_id AND client_name = c_client_name THEN 'both' "
        "WHEN client_id = c_client_id THEN 'id' ELSE 'name' END AS matched_by FROM matches"),
    "price_invoices": with_ctes(
        "SELECT invoice_id, i.shipment_type, amount, rate_per_unit, "
        "CAST(amount * rate_per_unit AS DECIMAL(18,2)) AS calculated_cost "
        "FROM invoices i LEFT JOIN rate_sheet r ON r.shipment_type = i.shipment_type"),
    "invoice_date_buckets": with_ctes(
        "SELECT invoice_id, invoice_date AS invoice_day, CAST(date_trunc('month', invoice_date) AS DATE) "
        "AS month_start, strftime(invoice_date, '%Y-%m') AS year_month FROM invoices"),
    "client_activity_span": with_ctes(
        "SELECT client_id, min(invoice_date) AS first_invoice, max(invoice_date) AS last_invoice, "
        "count(DISTINCT date_trunc('month', invoice_date))::INTEGER AS active_months, count(*) AS invoices, "
        "CAST(sum(calculated_cost) AS DECIMAL(28,2)) AS total_cost FROM billed GROUP BY client_id"),
    "clients_without_invoices": with_ctes(
        "SELECT client_id, client_name, status, tier, created_at FROM golden g "
        "WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.client_id = g.client_id "
        "OR i.client_name = g.client_name)"),
    "stage_counts_facts": with_ctes("SELECT count(*) AS facts FROM facts"),
    "dashboard_cost_cube": with_ctes(
        """SELECT concat_ws(',', CASE WHEN grouping(invoice_month) = 0 THEN 'invoice_month' END,
             CASE WHEN grouping(shipment_type) = 0 THEN 'shipment_type' END,
             CASE WHEN grouping(client_tier) = 0 THEN 'client_tier' END,
             CASE WHEN grouping(client_status) = 0 THEN 'client_status' END) AS grouped_by,
             invoice_month, shipment_type, client_tier, client_status, count(*) AS facts,
             count(DISTINCT invoice_id) AS invoices, count(DISTINCT client_id) AS clients, sum(calculated_cost) AS total_cost
           FROM (SELECT *, CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month FROM facts)
           GROUP BY CUBE (invoice_month, shipment_type, client_tier, client_status)"""),
    "monthly_cost_bridge": with_ctes(
        """SELECT * FROM (
           WITH paid AS (SELECT client_id, CAST(date_trunc('month', invoice_date) AS DATE) AS m, coalesce(sum(calculated_cost), 0) AS cost
                         FROM billed GROUP BY ALL),
           months AS (SELECT CAST(range AS DATE) AS m, CAST(range - INTERVAL 1 MONTH AS DATE) AS p
                      FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH)),
           pairs AS (SELECT months.m, client_id, coalesce(max(cost) FILTER (WHERE paid.m = months.m), 0) AS now,
                       coalesce(max(cost) FILTER (WHERE paid.m = p), 0) AS before, bool_or(paid.m = months.m) AS in_m,
                       bool_or(paid.m = p) AS in_p, bool_or(paid.m < months.m) AS ever
                     FROM months JOIN paid ON paid.m <= months.m GROUP BY ALL)
           SELECT months.m AS invoice_month, coalesce(sum(before), 0) AS opening_cost,
             coalesce(sum(now) FILTER (WHERE in_m AND NOT ever), 0) AS new_cost,
             coalesce(sum(now) FILTER (WHERE in_m AND ever AND NOT in_p), 0) AS returned_cost,
             coalesce(sum(now - before) FILTER (WHERE in_m AND in_p AND now > before), 0) AS increased_cost,
             coalesce(sum(before - now) FILTER (WHERE in_m AND in_p AND now < before), 0) AS decreased_cost,
             coalesce(sum(before) FILTER (WHERE in_p AND NOT in_m), 0) AS lost_cost, coalesce(sum(now), 0) AS closing_cost,
             count(*) FILTER (WHERE in_m AND NOT ever) AS new_clients, count(*) FILTER (WHERE in_p AND NOT in_m) AS lost_clients
           FROM months LEFT JOIN pairs ON pairs.m = months.m GROUP BY months.m)"""),
    "suspected_double_billing": with_ctes(
        """SELECT client AS client_id, invoice_date, shipment_type, amount, count(*) AS invoices, list_sort(list(invoice_id)) AS invoice_ids,
             amount * any_value(rate_per_unit) * (count(*) - 1) AS excess_cost
           FROM (SELECT i.*, r.rate_per_unit, coalesce(
                   (SELECT client_id FROM golden g WHERE g.client_id = i.client_id),
                   (SELECT min(client_id) FROM golden g WHERE g.client_name = i.client_name)) AS client
                 FROM invoices i LEFT JOIN rate_sheet r ON r.shipment_type = i.shipment_type
                 WHERE invoice_date IS NOT NULL AND amount <> 0)
           WHERE client IS NOT NULL GROUP BY client, invoice_date, shipment_type, amount HAVING count(*) > 1"""),
    "fact_lineage": with_ctes(
        f"""SELECT i.invoice_id, coalesce(g.client_id, i.client_id) AS client_id, i.source_file AS invoice_file,
             i.line_no AS invoice_line, {", ".join(f"s.{c}.source_file AS {n}_file, s.{c}.line_no AS {n}_line" for n, c in
                                                   (("name", "client_name"), ("status", "status"), ("tier", "tier")))}
           FROM valid_invoices i
           LEFT JOIN (SELECT * FROM checked_clients WHERE len(reasons) = 0) g
             ON i.client_id = g.client_id OR i.client_name = g.client_name
           LEFT JOIN (SELECT merge_key, {", ".join(
               f"first({{'source_file': source_file, 'line_no': line_no}} ORDER BY created_at DESC NULLS LAST, "
               f"{status_rank('status')} DESC, source_file, line_no) FILTER (WHERE {usable(c)}) AS {c}"
               for c in ("client_name", "status", "tier"))}
                      FROM keyed_clients WHERE merge_key IS NOT NULL GROUP BY merge_key) s ON s.merge_key = g.merge_key
           WHERE i.invoice_date IS NOT NULL"""),
    "invoice_amount_outliers": with_ctes(
        """SELECT invoice_id, client_id, shipment_type, amount, CAST(middle AS DECIMAL(20,3)) AS median_amount,
             CASE WHEN amount >= 20 * middle THEN 'high' ELSE 'low' END AS direction, source_file, line_no, raw_amount
           FROM (SELECT b.*, (amounts[(len(amounts) + 1) // 2] + amounts[len(amounts) // 2 + 1]) * 0.5 AS middle
                 FROM (SELECT *, list_sort(list(amount) OVER (PARTITION BY client_id, shipment_type)) AS amounts FROM (
                   SELECT i.invoice_id, i.shipment_type, i.amount, i.source_file, i.line_no, s.amount AS raw_amount, coalesce(
                     (SELECT client_id FROM golden g WHERE g.client_id = i.client_id),
                     (SELECT min(client_id) FROM golden g WHERE g.client_name = i.client_name)) AS client_id
                   FROM valid_invoices i JOIN (SELECT DISTINCT source_file, line_no, amount FROM scan_invoices) s
                     ON s.source_file = i.source_file AND s.line_no = i.line_no
                   WHERE i.amount > 0) WHERE client_id IS NOT NULL) b
                 WHERE len(amounts) >= 20)
           WHERE amount >= 20 * middle OR 20 * amount <= middle"""),
    "feed_quality_alerts": with_ctes(
        f"""SELECT *, failed >= 10 AND earlier_rows > 0 AND failed * earlier_rows > 2 * earlier_failed * row_count AS alert FROM (
           WITH rows AS (
             SELECT 'client_feed_' || s.layout AS table_name, s.source_file, s.line_no, {upper_full('s.client_id')} AS id,
               [{{'name': 'missing_id', 'bad': s.client_id IS NULL}}, {{'name': 'bad_date', 'bad': p.secs IS NULL}}] AS checks
             FROM scan_clients s LEFT JOIN parsed_dates p ON p.raw = s.created_at
             UNION ALL
             SELECT 'invoice_feed_' || s.layout, s.source_file, s.line_no, {upper_full('s.invoice_id')},
               [{{'name': 'missing_id', 'bad': s.invoice_id IS NULL}}, {{'name': 'bad_date', 'bad': p.secs IS NULL}},
                {{'name': 'bad_amount', 'bad': s.amount IS NULL OR {amount_failed('s.amount')}}},
                {{'name': 'unknown_type', 'bad': s.shipment_type IS NULL OR {shipment('s.shipment_type')} = 'UNKNOWN'}},
                {{'name': 'unknown_client', 'bad': {upper_full('s.client_id')} NOT IN (SELECT client_id FROM golden) IS NOT FALSE
                   AND {match_name('s.client_name')} NOT IN (SELECT client_name FROM golden WHERE client_name IS NOT NULL) IS NOT FALSE}}]
             FROM scan_invoices s LEFT JOIN parsed_dates p ON p.raw = s.invoice_date),
           marked AS (SELECT table_name, source_file, unnest(list_append(checks, {{'name': 'repeated_id', 'bad':
                        id IS NOT NULL AND line_no > min(line_no) OVER (PARTITION BY table_name, source_file, id)}})) AS c FROM rows),
           files AS (SELECT table_name, source_file, c.name AS check_name, count(*) AS row_count,
                       count(*) FILTER (WHERE c.bad) AS failed, any_value(modified_at) AS arrived
                     FROM marked LEFT JOIN landing_files ON path = source_file GROUP BY ALL)
           SELECT f.table_name, f.source_file, f.check_name, any_value(f.row_count) AS row_count, any_value(f.failed) AS failed,
             coalesce(sum(e.row_count), 0)::BIGINT AS earlier_rows, coalesce(sum(e.failed), 0)::BIGINT AS earlier_failed
           FROM files f LEFT JOIN files e ON e.table_name = f.table_name AND e.check_name = f.check_name AND e.arrived < f.arrived
           GROUP BY f.table_name, f.source_file, f.check_name)"""),
}
