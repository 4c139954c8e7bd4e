"""Reference SQL (DuckDB dialect) for the pipeline stages and reports.

An independent statement of what each query returns, written directly in
SQL over the landing tables registered as views under their own names
(``txn_landing``, ``merchant_landing``, ``user_landing``, ``flow_events``,
``feed_descriptors``).  Tests run it in DuckDB and compare the result with
the Spark query of the same name.  Stages are common table expressions;
``reference_query(name)`` prefixes a stage with every stage it reads.
"""

from __future__ import annotations

from lakeledger import payments as P
from lakeledger.functions import cleaning as C
from lakeledger.functions import measures as M

# -- expression helpers ------------------------------------------------------


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _list(values) -> str:
    return "(" + ", ".join(_q(v) for v in values) + ")"


def _clean(c: str) -> str:
    tokens = _list([""] + [t.upper() for t in C.NULL_TOKENS])
    return f"(CASE WHEN upper(trim({c}, ' ')) IN {tokens} THEN NULL ELSE trim({c}, ' ') END)"


def _aliases(value: str, aliases) -> str:
    whens = " ".join(f"WHEN {value} IN {_list(v)} THEN {_q(k)}" for k, v in aliases.items())
    return f"(CASE {whens} ELSE {value} END)"


def _date(c: str) -> str:
    t = _clean(c)
    layouts = (("\\d{4}-\\d{2}-\\d{2}", "%Y-%m-%d"), ("\\d{2}/\\d{2}/\\d{4}", "%d/%m/%Y"),
               ("\\d{4}/\\d{2}/\\d{2}", "%Y/%m/%d"), ("\\d{2}-\\d{2}-\\d{4}", "%d-%m-%Y"))
    whens = " ".join(f"WHEN regexp_full_match({t}, '{p}') THEN CAST(try_strptime({t}, '{f}') AS DATE)"
                     for p, f in layouts)
    return f"(CASE {whens} END)"


def _amount(c: str) -> str:
    kept = f"regexp_replace({_clean(c)}, '[^0-9,.\\-]', '', 'g')"
    return (f"TRY_CAST(CASE WHEN regexp_full_match({kept}, '\\d{{1,3}}(,\\d{{3}})+(\\.\\d+)?') "
            f"THEN replace({kept}, ',', '') "
            f"WHEN regexp_full_match({kept}, '\\d+,\\d{{1,2}}') THEN replace({kept}, ',', '.') "
            f"ELSE {kept} END AS DECIMAL(18,2))")


def _phone(c: str) -> str:
    p = _clean(c)
    d = f"regexp_replace({p}, '[^0-9]', '', 'g')"
    return (f"(CASE WHEN {p} IS NULL THEN NULL WHEN starts_with({p}, '+') THEN '+' || {d} "
            f"WHEN starts_with({d}, '51') THEN '+' || {d} "
            f"WHEN length({d}) = 9 THEN '+51' || {d} ELSE {d} END)")


def _raw_record(cols) -> str:
    parts = ", ".join(f"CASE WHEN {c} IS NOT NULL THEN '\"{c}\":' || to_json({c}) END" for c in cols)
    return f"('{{' || concat_ws(',', {parts}) || '}}')"


def _errors(checks) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN {_q(msg)} END" for msg, cond in checks)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


def _not_match(c, pattern):
    return f"NOT coalesce(regexp_full_match({c}, '{pattern}'), false)"


def _not_in(c, values):
    return f"NOT coalesce({c} IN {_list(values)}, false)"


def _cols(cols, prefix="") -> str:
    return ", ".join(prefix + c for c in cols)


TXN = P.TRANSACTIONS.columns
MER = P.MERCHANTS.columns
USR = P.USERS.columns
TXN_T = P.TRANSACTIONS.typed_columns
MER_T = P.MERCHANTS.typed_columns
USR_T = P.USERS.typed_columns
AUDIT = "_source_file, _ingested_at, _load_date"

STAGES: dict[str, tuple[tuple[str, ...], str]] = {}


def _stage(name: str, deps: tuple[str, ...], sql: str) -> None:
    STAGES[name] = (deps, sql)


# -- descriptors ---------------------------------------------------------------
_stage("resolve_feed_descriptor", (), """
SELECT position, source_name, source_path,
  CASE WHEN file_format = 'text' AND source_name = 'users' THEN 'csv' ELSE file_format END AS file_format,
  CASE WHEN (CASE WHEN file_format = 'text' AND source_name = 'users' THEN 'csv' ELSE file_format END) = 'csv'
       AND delimiter IS NULL THEN ',' ELSE delimiter END AS delimiter,
  coalesce(header, true) AS header, coalesce(multiline, false) AS multiline,
  schema_location, checkpoint_path, partition_by, target_table
FROM (SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY position) AS rn
      FROM feed_descriptors WHERE active) d
WHERE rn = 1""")


def _path_of(feed: str) -> str:
    return f"(SELECT source_path FROM resolve_feed_descriptor WHERE source_name = {_q(feed)})"


# -- raw -------------------------------------------------------------------------
_stage("raw_transactions", ("resolve_feed_descriptor",), f"""
SELECT {_cols(TXN)},
  CASE WHEN bad_record IS NOT NULL THEN '{{"_corrupt_record":' || to_json(bad_record) || '}}' END AS _rescued_data,
  {_raw_record(TXN)} AS _raw_record,
  source_file AS _source_file, CAST(landed_at AS TIMESTAMP) AS _ingested_at,
  CAST(landed_at AS DATE) AS _load_date
FROM txn_landing WHERE starts_with(source_file, {_path_of('transactions')})""")

_merchant_fields = ", ".join(f"json_extract_string(record_json, '$.\"{c}\"') AS {c}" for c in MER)
_stage("raw_merchants", ("resolve_feed_descriptor",), f"""
SELECT {_cols(MER)},
  CASE WHEN NOT coalesce(json_valid(record_json), false) OR json_type(record_json) <> 'OBJECT'
         THEN '{{"_corrupt_record":' || to_json(record_json) || '}}'
       WHEN len(_extras) > 0
         THEN '{{' || array_to_string(list_transform(_extras,
                lambda k: to_json(k) || ':' || CAST(json_extract(record_json, '$."' || k || '"') AS VARCHAR)), ',') || '}}'
  END AS _rescued_data,
  {_raw_record(MER)} AS _raw_record,
  source_file AS _source_file, CAST(landed_at AS TIMESTAMP) AS _ingested_at,
  CAST(landed_at AS DATE) AS _load_date
FROM (SELECT *, {_merchant_fields},
        CASE WHEN coalesce(json_valid(record_json), false) AND json_type(record_json) = 'OBJECT'
             THEN list_filter(json_keys(record_json), lambda k: k NOT IN {_list(MER)}) END AS _extras
      FROM merchant_landing WHERE starts_with(source_file, {_path_of('merchants')})) m""")

_user_fields = ", ".join(f"_fields[list_position(_names, {_q(c)})] AS {c}" for c in USR)
_stage("raw_users", ("resolve_feed_descriptor",), f"""
SELECT {_cols(USR)},
  CASE WHEN len(_fields) <> len(_names)
       THEN '{{"_corrupt_record":' || to_json(line) || ',"_expected_fields":' || len(_names)
            || ',"_found_fields":' || len(_fields) || '}}' END AS _rescued_data,
  {_raw_record(USR)} AS _raw_record,
  source_file AS _source_file, CAST(landed_at AS TIMESTAMP) AS _ingested_at,
  CAST(landed_at AS DATE) AS _load_date
FROM (SELECT *, {_user_fields} FROM (
  SELECT l.*, string_split(coalesce(h.hdr, {_q('|'.join(USR))}), '|') AS _names,
         string_split(l.line, '|') AS _fields
  FROM (SELECT * FROM user_landing WHERE starts_with(source_file, {_path_of('users')})) l
  LEFT JOIN (SELECT source_file, max(line) AS hdr FROM user_landing WHERE line_no = 0
             GROUP BY source_file) h USING (source_file)
  WHERE l.line_no >= 1) s) u""")


# -- changes ---------------------------------------------------------------------
def _changes(raw: str, cols) -> str:
    return f"""
SELECT {_cols(cols)}, 'UPSERT' AS _cdc_operation, _ingested_at AS _sequence_ts,
  sha256(_raw_record) AS _record_hash, _rescued_data, _raw_record, {AUDIT}
FROM {raw}"""


_stage("transaction_changes", ("raw_transactions",), _changes("raw_transactions", TXN))
_stage("merchant_changes", ("raw_merchants",), _changes("raw_merchants", MER))
_stage("user_changes", ("raw_users",), _changes("raw_users", USR))

_CHANGE_TAIL = "_cdc_operation, _sequence_ts, _record_hash, _raw_record, " + AUDIT

_stage("typed_transactions", ("transaction_changes",), f"""
SELECT {_clean('transaction_id')} AS transaction_id, {_clean('user_id')} AS user_id,
  {_clean('merchant_id')} AS merchant_id, lower({_clean('channel')}) AS channel,
  lower({_clean('transaction_type')}) AS transaction_type, {_amount('amount')} AS amount,
  upper({_clean('currency')}) AS currency, {_date('transaction_date')} AS transaction_date,
  lower({_clean('status')}) AS status, {_clean('reference_id')} AS reference_id,
  lower({_clean('transaction_type')}) = 'reversa' AS is_reverse,
  {_CHANGE_TAIL}
FROM transaction_changes""")

_stage("typed_merchants", ("merchant_changes",), f"""
SELECT {_clean('merchant_id')} AS merchant_id, {_clean('merchant_name')} AS merchant_name,
  lower({_clean('category')}) AS category,
  {_aliases('upper(' + _clean('country') + ')', C.COUNTRY_ALIASES)} AS country,
  {_date('affiliation_date')} AS affiliation_date,
  {_aliases('lower(' + _clean('status') + ')', C.STATUS_ALIASES)} AS status,
  CASE WHEN lower({_clean('risk_level')}) IN {_list(C.RISK_NULL_TOKENS)} THEN NULL
       ELSE lower({_clean('risk_level')}) END AS risk_level,
  {_CHANGE_TAIL}
FROM merchant_changes""")

_stage("typed_users", ("user_changes",), f"""
SELECT {_clean('user_id')} AS user_id, {_clean('full_name')} AS full_name,
  {_clean('document_id')} AS document_id, lower({_clean('email')}) AS email,
  {_phone('phone')} AS phone,
  {_aliases('upper(' + _clean('country') + ')', C.COUNTRY_ALIASES)} AS country,
  {_aliases('lower(' + _clean('segment') + ')', C.SEGMENT_ALIASES)} AS segment,
  {_date('registration_date')} AS registration_date,
  {_CHANGE_TAIL}
FROM user_changes""")

# -- validation ------------------------------------------------------------------
_TXN_CHECKS = (
    ("transaction_id inválido o nulo", _not_match("transaction_id", P.TRANSACTION_ID_PATTERN[1:-1])),
    ("user_id inválido o nulo", _not_match("user_id", P.USER_ID_PATTERN[1:-1])),
    ("merchant_id inválido o nulo", _not_match("merchant_id", P.MERCHANT_ID_PATTERN[1:-1])),
    ("channel fuera de catálogo", _not_in("channel", P.CHANNELS)),
    ("transaction_type fuera de catálogo", _not_in("transaction_type", P.TRANSACTION_TYPES)),
    ("amount inválido", "NOT coalesce(amount > 0, false)"),
    ("currency fuera de catálogo", _not_in("currency", P.CURRENCIES)),
    ("transaction_date inválida", "transaction_date IS NULL"),
    ("status fuera de catálogo", _not_in("status", P.TRANSACTION_STATUSES)),
    ("reference_id obligatorio para reversa",
     "coalesce(transaction_type = 'reversa' AND reference_id IS NULL, false)"),
    ("reference_id debe ser nulo si no es reversa",
     "coalesce(transaction_type IS NOT NULL AND transaction_type <> 'reversa' "
     "AND reference_id IS NOT NULL, false)"),
)
_MER_CHECKS = (
    ("merchant_id inválido o nulo", _not_match("merchant_id", P.MERCHANT_ID_PATTERN[1:-1])),
    ("merchant_name vacío o nulo", "merchant_name IS NULL"),
    ("category fuera de catálogo", _not_in("category", P.MERCHANT_CATEGORIES)),
    ("affiliation_date inválida", "affiliation_date IS NULL"),
    ("status fuera de catálogo", _not_in("status", P.MERCHANT_STATUSES)),
    ("risk_level fuera de catálogo",
     f"coalesce(risk_level IS NOT NULL AND risk_level NOT IN {_list(P.RISK_LEVELS)}, false)"),
)
_USR_CHECKS = (
    ("user_id nulo", "user_id IS NULL"),
    ("full_name vacío o nulo", "full_name IS NULL"),
    ("registration_date inválida", "registration_date IS NULL"),
)


def _validated(typed: str, cols, checks) -> str:
    return f"""
SELECT {_cols(cols)}, _qe AS quality_errors, len(_qe) = 0 AS is_valid,
  _ingested_at AS _processed_at, _cdc_operation, _sequence_ts, _record_hash, _raw_record,
  _source_file, _ingested_at, CAST(_ingested_at AS DATE) AS _load_date
FROM (SELECT *, {_errors(checks)} AS _qe FROM {typed}) t"""


_stage("validated_transaction_changes", ("typed_transactions",),
       _validated("typed_transactions", TXN_T, _TXN_CHECKS))
_stage("validated_merchant_changes", ("typed_merchants",),
       _validated("typed_merchants", MER_T, _MER_CHECKS))
_stage("validated_user_changes", ("typed_users",), _validated("typed_users", USR_T, _USR_CHECKS))

_SPLIT_TAIL = "_cdc_operation, _sequence_ts, _record_hash"
_SPLIT_AUDIT = "_source_file, _ingested_at, _processed_at, _load_date"

for _feed, _cols_t in (("transaction", TXN_T), ("merchant", MER_T), ("user", USR_T)):
    _v = f"validated_{_feed}_changes"
    _stage(f"valid_{_feed}_changes", (_v,), f"""
SELECT {_cols(_cols_t)}, is_valid, quality_errors, {_SPLIT_TAIL}, {_SPLIT_AUDIT}
FROM {_v} WHERE is_valid""")
    _stage(f"invalid_{_feed}_changes", (_v,), f"""
SELECT {_cols(_cols_t)}, is_valid, quality_errors, {_SPLIT_TAIL}, _raw_record, {_SPLIT_AUDIT}
FROM {_v} WHERE NOT is_valid""")


# -- silver ----------------------------------------------------------------------
def _current(valid: str, key: str, cols) -> str:
    return f"""
SELECT {_cols(cols)}, {_SPLIT_AUDIT} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key}
     ORDER BY _sequence_ts DESC, _source_file DESC, _record_hash DESC) AS _rn
  FROM {valid}) v WHERE _rn = 1"""


_stage("current_transactions", ("valid_transaction_changes",),
       _current("valid_transaction_changes", "transaction_id", TXN_T))
_stage("current_merchants", ("valid_merchant_changes",),
       _current("valid_merchant_changes", "merchant_id", MER_T))
_stage("current_users", ("valid_user_changes",), _current("valid_user_changes", "user_id", USR_T))


def _quarantine_part(invalid: str, source: str) -> str:
    return (f"SELECT {_q(source)} AS source_name, 'silver.{source}' AS target_table, "
            f"array_to_string(quality_errors, '; ') AS rejection_reason, quality_errors, "
            f"_processed_at AS processed_at, _raw_record AS raw_record, "
            f"_source_file AS source_file, _load_date AS load_date FROM {invalid}")


_stage("quarantine_records",
       ("invalid_transaction_changes", "invalid_merchant_changes", "invalid_user_changes"),
       "\nUNION ALL ".join([_quarantine_part("invalid_transaction_changes", "transactions"),
                            _quarantine_part("invalid_merchant_changes", "merchants"),
                            _quarantine_part("invalid_user_changes", "users")]))

# -- gold ------------------------------------------------------------------------
_risk_base = " ".join(f"WHEN m.risk_level = {_q(k)} THEN {v}" for k, v in M.RISK_BASE.items())
_channel_id = " ".join(f"WHEN t.channel = {_q(k)} THEN {v[0]}" for k, v in M.CHANNELS.items())
_channel_name = " ".join(f"WHEN t.channel = {_q(k)} THEN {_q(v[1])}" for k, v in M.CHANNELS.items())
def _enriched(source: str) -> str:
    return f"""
SELECT t.transaction_id, t.transaction_date,
  CAST(strftime(t.transaction_date, '%Y%m%d') AS INTEGER) AS date_key,
  CAST(year(t.transaction_date) AS INTEGER) AS year,
  CAST(quarter(t.transaction_date) AS INTEGER) AS quarter,
  CAST(month(t.transaction_date) AS INTEGER) AS month,
  CAST(weekofyear(t.transaction_date) AS INTEGER) AS week_of_year,
  CAST(day(t.transaction_date) AS INTEGER) AS day_of_month,
  t.user_id, t.merchant_id,
  CAST(CASE {_channel_id} ELSE 0 END AS INTEGER) AS channel_id, t.channel,
  CASE {_channel_name} ELSE 'Unknown' END AS channel_name,
  t.amount, t.currency, 1 AS transaction_count,
  CASE WHEN t.status = 'aprobado' THEN 1 ELSE 0 END AS approved_transaction_count,
  CASE WHEN t.status = 'rechazado' THEN 1 ELSE 0 END AS rejected_transaction_count,
  CASE WHEN t.status = 'pendiente' THEN 1 ELSE 0 END AS pending_transaction_count,
  CASE WHEN t.is_reverse THEN 1 ELSE 0 END AS reverse_transaction_count,
  CAST(least((CASE {_risk_base} ELSE 25 END)
        + (CASE WHEN t.status = 'rechazado' THEN 25 ELSE 0 END)
        + (CASE WHEN t.is_reverse THEN 15 ELSE 0 END), 100) AS INTEGER) AS risk_score,
  t.transaction_type, t.status, t.reference_id, t.is_reverse,
  m.merchant_name, m.category AS merchant_category, m.country AS merchant_country,
  m.affiliation_date, m.status AS merchant_status, m.risk_level,
  u.full_name, u.document_id, u.email, u.phone, u.country AS user_country,
  u.segment AS user_segment, u.registration_date,
  t._source_file, t._ingested_at, t._processed_at, t._load_date
FROM {source} t
LEFT JOIN current_merchants m ON t.merchant_id = m.merchant_id
LEFT JOIN current_users u ON t.user_id = u.user_id"""


_stage("transactions_enriched", ("current_transactions", "current_merchants", "current_users"),
       _enriched("current_transactions"))

_stage("fact_transactions", ("transactions_enriched",), """
SELECT transaction_id, date_key, transaction_date, user_id, merchant_id, channel_id, channel,
  channel_name, currency, transaction_type, status, amount, transaction_count,
  approved_transaction_count, rejected_transaction_count, pending_transaction_count,
  reverse_transaction_count,
  CASE WHEN transaction_count = 0 THEN 0.0
       ELSE CAST(reverse_transaction_count AS DOUBLE) / transaction_count END AS reverse_rate,
  risk_score, is_reverse, reference_id, _source_file, _ingested_at, _processed_at, _load_date
FROM transactions_enriched WHERE transaction_id IS NOT NULL""")

_stage("dim_merchant", ("transactions_enriched",), """
SELECT DISTINCT merchant_id, merchant_name, merchant_category AS category,
  merchant_country AS country, affiliation_date, merchant_status AS affiliation_status, risk_level
FROM transactions_enriched WHERE merchant_id IS NOT NULL""")

_stage("dim_user", ("transactions_enriched",), """
SELECT a.user_id, full_name, document_id, email, phone, country, risk_segment,
  p.channel AS preferred_channel, registration_date
FROM (SELECT user_id, max(full_name) AS full_name, max(document_id) AS document_id,
        max(email) AS email, max(phone) AS phone, max(user_country) AS country,
        max(user_segment) AS risk_segment, max(registration_date) AS registration_date
      FROM transactions_enriched WHERE user_id IS NOT NULL GROUP BY user_id) a
LEFT JOIN (SELECT user_id, channel FROM (
    SELECT user_id, channel, row_number() OVER (PARTITION BY user_id
           ORDER BY count(*) DESC, channel ASC) AS rn
    FROM transactions_enriched WHERE user_id IS NOT NULL AND channel IS NOT NULL
    GROUP BY user_id, channel) c WHERE rn = 1) p ON a.user_id = p.user_id""")

_stage("dim_channel", ("transactions_enriched",), """
SELECT DISTINCT channel_id, channel AS channel_code, channel_name,
  CASE WHEN channel IN ('web', 'app') THEN 'Digital' WHEN channel = 'pos' THEN 'Physical'
       ELSE 'Unknown' END AS channel_group
FROM transactions_enriched WHERE channel_id IS NOT NULL""")

_stage("dim_date", ("transactions_enriched",), """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS calendar_date,
  CAST(day(d) AS INTEGER) AS day_of_month, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
  CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
  CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year
FROM (SELECT DISTINCT transaction_date AS d FROM transactions_enriched
      WHERE transaction_date IS NOT NULL) x""")

# -- reports ---------------------------------------------------------------------
_PROCESSED_PARTS = (
    ("bronze.transactions", "Bronze", "raw_transactions"),
    ("bronze.merchants", "Bronze", "raw_merchants"),
    ("bronze.users", "Bronze", "raw_users"),
    ("bronze.transactions_valid_changes", "Bronze", "valid_transaction_changes"),
    ("bronze.merchants_valid_changes", "Bronze", "valid_merchant_changes"),
    ("bronze.users_valid_changes", "Bronze", "valid_user_changes"),
    ("silver.transactions", "Silver", "current_transactions"),
    ("silver.merchants", "Silver", "current_merchants"),
    ("silver.users", "Silver", "current_users"),
    ("gold.transactions_enriched", "Gold", "transactions_enriched"),
)
_stage("processed_records_by_layer", tuple(p[2] for p in _PROCESSED_PARTS),
       "\nUNION ALL ".join(
           f"SELECT current_date AS event_date, '{layer}' AS layer, '{name}' AS flow_name, "
           f"'COMPLETED' AS flow_status, count(*) AS input_records, count(*) AS processed_records "
           f"FROM {src}" for name, layer, src in _PROCESSED_PARTS))

_stage("rejected_records", ("quarantine_records",), """
SELECT load_date AS event_date, 'Silver' AS layer, source_name, target_table, rejection_reason,
  count(*) AS rejected_records
FROM quarantine_records GROUP BY load_date, source_name, target_table, rejection_reason""")

_stage("rejection_rate_by_layer", ("processed_records_by_layer", "rejected_records"), """
SELECT coalesce(p.event_date, r.event_date) AS event_date, coalesce(p.layer, r.layer) AS layer,
  CAST(coalesce(p.n, 0) AS BIGINT) AS processed_records,
  CAST(coalesce(r.n, 0) AS BIGINT) AS rejected_records,
  CASE WHEN coalesce(p.n, 0) = 0 THEN 0.0
       ELSE CAST(coalesce(r.n, 0) AS DOUBLE) / p.n END AS rejection_rate
FROM (SELECT event_date, layer, sum(processed_records) AS n FROM processed_records_by_layer
      GROUP BY event_date, layer) p
FULL OUTER JOIN (SELECT event_date, layer, sum(rejected_records) AS n FROM rejected_records
      GROUP BY event_date, layer) r ON p.event_date = r.event_date AND p.layer = r.layer""")

_stage("observability_summary", ("processed_records_by_layer", "rejected_records"), """
SELECT event_date, layer, CAST(sum(processed_records) AS BIGINT) AS processed_records,
  CAST(0 AS BIGINT) AS rejected_records, CAST(0 AS DOUBLE) AS rejection_rate
FROM processed_records_by_layer GROUP BY event_date, layer
UNION ALL
SELECT event_date, layer, CAST(0 AS BIGINT), CAST(sum(rejected_records) AS BIGINT), CAST(0 AS DOUBLE)
FROM rejected_records GROUP BY event_date, layer""")

_stage("object_counts", ("processed_records_by_layer", "rejected_records",
                         "rejection_rate_by_layer"), """
SELECT 'v_processed_records_by_layer' AS object_name, count(*) AS total FROM processed_records_by_layer
UNION ALL SELECT 'v_rejected_records', count(*) FROM rejected_records
UNION ALL SELECT 'v_rejection_rate_by_layer', count(*) FROM rejection_rate_by_layer""")

_stage("processed_by_layer", ("processed_records_by_layer",), """
SELECT event_date, layer, CAST(sum(processed_records) AS BIGINT) AS processed_records
FROM processed_records_by_layer GROUP BY event_date, layer""")

_stage("rejected_by_source", ("rejected_records",), """
SELECT source_name, rejection_reason, CAST(sum(rejected_records) AS BIGINT) AS rejected_records
FROM rejected_records GROUP BY source_name, rejection_reason""")

_stage("rejection_rate_trend", ("rejection_rate_by_layer",), """
SELECT layer, event_date, avg(rejection_rate) AS rejection_rate
FROM rejection_rate_by_layer GROUP BY layer, event_date""")

_stage("processed_by_flow", ("processed_records_by_layer",), """
SELECT layer, flow_name, CAST(sum(processed_records) AS BIGINT) AS processed_records
FROM processed_records_by_layer GROUP BY layer, flow_name""")

_stage("overall_rejection_rate", ("rejection_rate_by_layer",), """
SELECT CASE WHEN sum(processed_records) IS NULL THEN NULL
            WHEN sum(processed_records) = 0 THEN 0.0
            ELSE CAST(sum(rejected_records) AS DOUBLE) / sum(processed_records) END
       AS overall_rejection_rate
FROM rejection_rate_by_layer""")

_stage("total_rejected", ("rejected_records",), """
SELECT CAST(sum(rejected_records) AS BIGINT) AS total_rejected FROM rejected_records""")

_stage("total_processed", ("processed_records_by_layer",), """
SELECT CAST(sum(processed_records) AS BIGINT) AS total_processed FROM processed_records_by_layer""")

_stage("filtered_layer_report", ("processed_by_layer",), """
SELECT * FROM processed_by_layer
WHERE event_date BETWEEN current_date AND current_date AND layer IN ('Bronze', 'Silver', 'Gold')""")

_stage("rejected_report", ("rejected_records",), """
SELECT event_date, layer, source_name, rejection_reason,
  CAST(sum(rejected_records) AS BIGINT) AS rejected_records
FROM rejected_records GROUP BY event_date, layer, source_name, rejection_reason""")

_stage("rejection_rate_report", ("rejection_rate_by_layer",), """
SELECT * FROM rejection_rate_by_layer""")

_stage("quality_rule_failures", ("quarantine_records",), """
SELECT source_name, load_date, rule, count(*) AS rejected_rows
FROM (SELECT source_name, load_date, unnest(list_distinct(quality_errors)) AS rule
      FROM quarantine_records) q
GROUP BY source_name, load_date, rule""")

_stage("file_quality", ("validated_transaction_changes", "validated_merchant_changes",
                        "validated_user_changes"),
       "\nUNION ALL ".join(
           f"SELECT '{name}' AS source_name, _source_file AS source_file, count(*) AS change_rows, "
           f"count(*) FILTER (WHERE is_valid) AS valid_rows, "
           f"count(*) FILTER (WHERE NOT is_valid) AS invalid_rows, "
           f"CAST(count(*) FILTER (WHERE NOT is_valid) AS DOUBLE) / count(*) AS invalid_share "
           f"FROM validated_{feed}_changes GROUP BY _source_file"
           for name, feed in (("transactions", "transaction"), ("merchants", "merchant"),
                              ("users", "user"))))

# -- event log -------------------------------------------------------------------
_FP = "json_extract_string(details, '$.flow_progress.{}')"
_LAYER = ("CASE WHEN starts_with({n}, 'bronze.') THEN 'Bronze' WHEN starts_with({n}, 'silver.') "
          "THEN 'Silver' WHEN starts_with({n}, 'gold.') THEN 'Gold' ELSE 'Other' END")
_stage("event_log_events", (), """
SELECT CAST(event_time AS TIMESTAMP) AS event_timestamp, CAST(event_time AS DATE) AS event_date,
  event_type, level, message, origin, details FROM flow_events""")

_stage("flow_progress", (), f"""
SELECT event_timestamp, event_date, event_type, flow_name, {_LAYER.format(n='flow_name')} AS layer,
  flow_status, input_rows, output_rows, metrics_json, data_quality_json
FROM (SELECT CAST(event_time AS TIMESTAMP) AS event_timestamp, CAST(event_time AS DATE) AS event_date,
        event_type, {_FP.format('name')} AS flow_name, {_FP.format('status')} AS flow_status,
        TRY_CAST({_FP.format('metrics.num_input_rows')} AS BIGINT) AS input_rows,
        TRY_CAST({_FP.format('metrics.num_output_rows')} AS BIGINT) AS output_rows,
        CASE WHEN json_type(details, '$.flow_progress.metrics') NOT IN ('NULL')
             THEN CAST(json_extract(details, '$.flow_progress.metrics') AS VARCHAR) END AS metrics_json,
        CASE WHEN json_type(details, '$.flow_progress.data_quality') NOT IN ('NULL')
             THEN CAST(json_extract(details, '$.flow_progress.data_quality') AS VARCHAR) END
             AS data_quality_json,
        id, event_time, origin, details
      FROM flow_events WHERE event_type = 'flow_progress') f""")

_stage("quality_expectations", (), """
SELECT CAST(event_time AS TIMESTAMP) AS event_timestamp, CAST(event_time AS DATE) AS event_date,
  json_extract_string(details, '$.flow_progress.name') AS flow_name,
  CASE WHEN starts_with(json_extract_string(details, '$.flow_progress.name'), 'bronze.') THEN 'Bronze'
       WHEN starts_with(json_extract_string(details, '$.flow_progress.name'), 'silver.') THEN 'Silver'
       WHEN starts_with(json_extract_string(details, '$.flow_progress.name'), 'gold.') THEN 'Gold'
       ELSE 'Other' END AS layer,
  CAST(json_extract(details, '$.flow_progress.data_quality.expectations') AS VARCHAR)
    AS expectations_json
FROM flow_events
WHERE event_type = 'flow_progress'
  AND json_type(details, '$.flow_progress.data_quality.expectations') NOT IN ('NULL')""")

_stage("expectation_results", (), """
SELECT event_date, flow_name, json_extract_string(e, '$.name') AS expectation_name,
  json_extract_string(e, '$.dataset') AS dataset, count(*) AS events,
  CAST(sum(coalesce(TRY_CAST(json_extract_string(e, '$.passed_records') AS BIGINT), 0)) AS BIGINT)
    AS passed_records,
  CAST(sum(coalesce(TRY_CAST(json_extract_string(e, '$.failed_records') AS BIGINT), 0)) AS BIGINT)
    AS failed_records
FROM (SELECT CAST(event_time AS DATE) AS event_date,
        json_extract_string(details, '$.flow_progress.name') AS flow_name,
        unnest(CAST(json_extract(details, '$.flow_progress.data_quality.expectations') AS JSON[])) AS e
      FROM flow_events WHERE event_type = 'flow_progress'
        AND json_type(details, '$.flow_progress.data_quality.expectations') = 'ARRAY') x
GROUP BY ALL""")

_stage("latest_flow_status", (), """
SELECT pipeline_name, flow_name, arg_max(flow_status, (event_time, id)) AS flow_status,
  CAST(max(event_time) AS TIMESTAMP) AS event_timestamp, arg_max(id, (event_time, id)) AS event_id,
  count(*) AS events
FROM (SELECT origin.pipeline_name AS pipeline_name, id, event_time,
        json_extract_string(details, '$.flow_progress.name') AS flow_name,
        json_extract_string(details, '$.flow_progress.status') AS flow_status
      FROM flow_events WHERE event_type = 'flow_progress') f
WHERE flow_name IS NOT NULL GROUP BY pipeline_name, flow_name""")

_stage("flow_output_by_day", ("flow_progress",), """
SELECT event_date, layer, flow_name, count(*) AS events,
  CAST(coalesce(sum(output_rows), 0) AS BIGINT) AS output_rows
FROM flow_progress WHERE flow_status = 'COMPLETED' GROUP BY event_date, layer, flow_name""")

_stage("flow_failures", (), """
SELECT CAST(event_time AS DATE) AS event_date,
  json_extract_string(details, '$.flow_progress.name') AS flow_name, count(*) AS failures,
  arg_max(json_extract_string(details, '$.flow_progress.error.message'), (event_time, id))
    AS last_error
FROM flow_events
WHERE event_type = 'flow_progress'
  AND json_extract_string(details, '$.flow_progress.status') = 'FAILED'
GROUP BY ALL""")

# -- analytics -------------------------------------------------------------------
_stage("orphan_transactions", ("current_transactions", "current_merchants", "current_users"), """
SELECT t.transaction_id, t.merchant_id, t.user_id, m.merchant_id IS NULL AS missing_merchant,
  u.user_id IS NULL AS missing_user
FROM current_transactions t
LEFT JOIN current_merchants m ON t.merchant_id = m.merchant_id
LEFT JOIN current_users u ON t.user_id = u.user_id
WHERE m.merchant_id IS NULL OR u.user_id IS NULL""")

_stage("unmatched_reversals", ("current_transactions",), """
SELECT transaction_id, reference_id, transaction_date, amount, currency
FROM current_transactions r
WHERE is_reverse AND NOT EXISTS (SELECT 1 FROM current_transactions t
                                 WHERE t.transaction_id = r.reference_id)""")

_stage("redelivered_transaction_changes", ("transaction_changes",), """
SELECT transaction_id, _record_hash, count(*) AS deliveries,
  count(DISTINCT _source_file) AS files, min(_ingested_at) AS first_ingested_at,
  max(_ingested_at) AS last_ingested_at
FROM transaction_changes GROUP BY transaction_id, _record_hash HAVING count(*) >= 2""")

_stage("superseded_transaction_changes", ("valid_transaction_changes",), """
SELECT v.transaction_id, v._sequence_ts, v._source_file, v._record_hash, v.status,
  w._sequence_ts AS winner_sequence_ts, w._source_file AS winner_source_file,
  w.status AS winner_status
FROM (SELECT DISTINCT ON (transaction_id, _sequence_ts, _source_file, _record_hash)
        transaction_id, _sequence_ts, _source_file, _record_hash, status
      FROM valid_transaction_changes) v
JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
        ORDER BY _sequence_ts DESC, _source_file DESC, _record_hash DESC) AS rn
      FROM valid_transaction_changes) x WHERE rn = 1) w
  ON v.transaction_id = w.transaction_id
WHERE (v._sequence_ts, v._source_file, v._record_hash)
   <> (w._sequence_ts, w._source_file, w._record_hash)""")

_stage("late_transaction_files", (), f"""
SELECT source_file, landed_at, rows, min_transaction_date, lag_days FROM (
  SELECT source_file, CAST(max(landed_at) AS TIMESTAMP) AS landed_at, count(*) AS rows,
    min({_date('transaction_date')}) AS min_transaction_date,
    CAST(date_diff('day', min({_date('transaction_date')}), CAST(max(landed_at) AS DATE)) AS INTEGER)
      AS lag_days
  FROM txn_landing GROUP BY source_file) f
WHERE lag_days > 2""")

_stage("user_activity_summary", ("transactions_enriched",), """
SELECT user_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
  count(*) AS transactions, count(DISTINCT merchant_id) AS merchants,
  CAST(sum(reverse_transaction_count) AS BIGINT) AS reversals,
  CAST(sum(rejected_transaction_count) AS BIGINT) AS rejected, max(risk_score) AS max_risk_score
FROM transactions_enriched WHERE user_id IS NOT NULL GROUP BY user_id""")

_stage("daily_transaction_summary", ("fact_transactions",), """
SELECT transaction_date, currency, channel, status, count(*) AS transactions,
  CAST(sum(amount) AS DECIMAL(28,2)) AS amount_total,
  CAST(sum(reverse_transaction_count) AS BIGINT) AS reversals,
  CAST(sum(approved_transaction_count) AS BIGINT) AS approved
FROM fact_transactions GROUP BY transaction_date, currency, channel, status""")

_stage("merchant_monthly_summary", ("transactions_enriched",), """
SELECT merchant_id, year, month, currency, max(merchant_name) AS merchant_name,
  count(*) AS transactions,
  CAST(coalesce(sum(amount) FILTER (WHERE status = 'aprobado'), 0) AS DECIMAL(28,2))
    AS approved_amount,
  CAST(sum(reverse_transaction_count) AS DOUBLE) / count(*) AS reverse_rate,
  avg(risk_score) AS avg_risk_score
FROM transactions_enriched GROUP BY merchant_id, year, month, currency""")

_stage("top_merchants_by_amount", ("transactions_enriched",), """
SELECT year, month, currency, CAST(rank AS INTEGER) AS rank, merchant_id, merchant_name,
  approved_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month, currency
           ORDER BY approved_amount DESC, merchant_id ASC NULLS LAST) AS rank
  FROM (SELECT year, month, currency, merchant_id, max(merchant_name) AS merchant_name,
          CAST(sum(amount) AS DECIMAL(28,2)) AS approved_amount
        FROM transactions_enriched WHERE status = 'aprobado'
        GROUP BY year, month, currency, merchant_id) s) r
WHERE rank <= 10""")

_stage("segment_channel_mix", ("transactions_enriched",), """
SELECT user_segment, channel, count(*) AS transactions, count(DISTINCT user_id) AS users,
  CAST(sum(reverse_transaction_count) AS BIGINT) AS reversals
FROM transactions_enriched GROUP BY user_segment, channel""")

_stage("risk_score_distribution", ("transactions_enriched",), """
SELECT risk_level, risk_score, count(*) AS transactions,
  CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM transactions_enriched) AS share
FROM transactions_enriched GROUP BY risk_level, risk_score""")

_stage("schema_drift_report", ("raw_transactions", "raw_merchants", "raw_users"), f"""
SELECT 'transactions' AS source_name, _source_file AS source_file, count(*) AS data_rows,
  count(_rescued_data) AS rescued_rows, CAST(NULL AS BOOLEAN) AS header_matches
FROM raw_transactions GROUP BY _source_file
UNION ALL
SELECT 'merchants', _source_file, count(*), count(_rescued_data), CAST(NULL AS BOOLEAN)
FROM raw_merchants GROUP BY _source_file
UNION ALL
SELECT 'users', f.source_file, coalesce(r.n, 0), coalesce(r.k, 0), f.header_matches
FROM (SELECT source_file, bool_or(line = {_q('|'.join(USR))}) FILTER (WHERE line_no = 0)
        AS header_matches FROM user_landing GROUP BY source_file) f
LEFT JOIN (SELECT _source_file, count(*) AS n, count(_rescued_data) AS k FROM raw_users
           GROUP BY _source_file) r ON f.source_file = r._source_file""")

# Queries whose SQL is exactly a stage.
ORACLE_STAGES = tuple(STAGES)


def _closure(name: str, seen: list[str]) -> None:
    for dep in STAGES[name][0]:
        if dep not in seen:
            _closure(dep, seen)
            seen.append(dep)


def reference_query(name: str) -> str:
    """The stage ``name`` as one statement, with every stage it reads as a CTE."""
    deps: list[str] = []
    _closure(name, deps)
    body = STAGES[name][1].strip()
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS ({STAGES[d][1].strip()})" for d in deps)
    return f"WITH {ctes}\n{body}"


ORACLES = {name: reference_query(name) for name in ORACLE_STAGES}

_stage("quarantine_recovery", ("validated_transaction_changes",), """
SELECT transaction_id, rejected_changes, first_rejected_at, first_rejection_reason,
  first_accepted_at, CAST(epoch(first_accepted_at) - epoch(first_rejected_at) AS BIGINT)
    AS delay_seconds
FROM (SELECT v.transaction_id,
        count(*) FILTER (WHERE NOT v.is_valid) AS rejected_changes,
        min(v._ingested_at) FILTER (WHERE NOT v.is_valid) AS first_rejected_at,
        arg_min(array_to_string(v.quality_errors, '; '), v._ingested_at)
          FILTER (WHERE NOT v.is_valid) AS first_rejection_reason,
        min(v._ingested_at) FILTER (WHERE v.is_valid AND v._ingested_at >= r.first_rejected)
          AS first_accepted_at
      FROM validated_transaction_changes v
      JOIN (SELECT transaction_id, min(_ingested_at) AS first_rejected
            FROM validated_transaction_changes WHERE NOT is_valid AND transaction_id IS NOT NULL
            GROUP BY transaction_id) r ON v.transaction_id = r.transaction_id
      GROUP BY v.transaction_id) k
WHERE first_accepted_at IS NOT NULL""")

_stage("merchant_risk_changes", ("valid_merchant_changes",), """
SELECT merchant_id, _sequence_ts AS changed_at, _source_file AS source_file,
  previous_risk_level, risk_level, previous_status, status
FROM (SELECT *, lag(risk_level) OVER w AS previous_risk_level,
        lag(status) OVER w AS previous_status, row_number() OVER w AS version
      FROM (SELECT DISTINCT ON (merchant_id, _sequence_ts, _source_file, _record_hash)
              merchant_id, _sequence_ts, _source_file, _record_hash, risk_level, status
            FROM valid_merchant_changes) d
      WINDOW w AS (PARTITION BY merchant_id ORDER BY _sequence_ts, _source_file, _record_hash)) x
WHERE version > 1 AND (risk_level IS DISTINCT FROM previous_risk_level
                       OR status IS DISTINCT FROM previous_status)""")

_stage("currency_daily_approval_rate", ("fact_transactions",), """
SELECT currency, transaction_date, count(*) AS transactions,
  CAST(sum(approved_transaction_count) AS BIGINT) AS approved,
  CAST(sum(approved_transaction_count) AS DOUBLE) / count(*) AS approval_rate
FROM fact_transactions GROUP BY ALL""")

_stage("user_contact_quality", ("current_users",), """
SELECT country, count(*) AS users, count(*) FILTER (WHERE bad_email) AS bad_email,
  count(*) FILTER (WHERE bad_phone) AS bad_phone,
  count(*) FILTER (WHERE email IS NULL) AS missing_email,
  count(*) FILTER (WHERE phone IS NULL) AS missing_phone,
  count(*) FILTER (WHERE bad_email OR bad_phone) AS bad_contact,
  CAST(count(*) FILTER (WHERE bad_email OR bad_phone) AS DOUBLE) / count(*) AS bad_contact_share
FROM (SELECT *, coalesce(NOT regexp_full_match(email, '[^@]*@[^@]*', 's'), false) AS bad_email,
        coalesce(left(phone, 1) <> '+', false) AS bad_phone FROM current_users) u
GROUP BY country""")

_stage("merchant_settlement_ledger", ("current_transactions",), """
SELECT merchant_id, currency, transaction_date, payments, reversals,
  CAST(payments - reversals AS DECIMAL(28,2)) AS net_amount,
  CAST(sum(payments - reversals) OVER (PARTITION BY merchant_id, currency ORDER BY transaction_date)
    AS DECIMAL(28,2)) AS balance
FROM (SELECT merchant_id, currency, transaction_date,
        CAST(sum(CASE transaction_type WHEN 'pago' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS payments,
        CAST(sum(CASE transaction_type WHEN 'reversa' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS reversals
      FROM current_transactions
      WHERE status = 'aprobado' AND transaction_type IN ('pago', 'reversa') GROUP BY ALL) d""")

_stage("month_close_restatement", ("valid_transaction_changes", "current_transactions"), """
SELECT * FROM (WITH months AS (
  SELECT DISTINCT date_trunc('month', transaction_date)::DATE AS month FROM valid_transaction_changes),
closed AS (
  SELECT DISTINCT ON (m.month, v.transaction_id) m.month, v.*
  FROM months m JOIN valid_transaction_changes v
    ON v._sequence_ts < m.month + INTERVAL 1 MONTH + INTERVAL 4 DAY
  ORDER BY m.month, v.transaction_id, v._sequence_ts DESC, v._source_file DESC, v._record_hash DESC),
both_states AS (
  SELECT month, currency, amount, 1 AS c, 0 AS l FROM closed
  WHERE status = 'aprobado' AND date_trunc('month', transaction_date) = month
  UNION ALL
  SELECT date_trunc('month', transaction_date)::DATE, currency, amount, 0, 1
  FROM current_transactions WHERE status = 'aprobado')
SELECT month, currency, CAST(sum(c) AS BIGINT) AS closed_transactions,
  CAST(sum(amount * c) AS DECIMAL(28,2)) AS closed_amount,
  CAST(sum(l) AS BIGINT) AS latest_transactions,
  CAST(sum(amount * l) AS DECIMAL(28,2)) AS latest_amount,
  CAST(sum(amount * (l - c)) AS DECIMAL(28,2)) AS restated_amount
FROM both_states GROUP BY month, currency)""")

_stage("star_sales_cube", ("fact_transactions", "dim_date", "dim_merchant", "dim_user", "dim_channel"), """
SELECT concat_ws(',', CASE WHEN grouping(d.year) = 0 THEN 'year' END,
    CASE WHEN grouping(m.category) = 0 THEN 'category' END,
    CASE WHEN grouping(u.country) = 0 THEN 'country' END,
    CASE WHEN grouping(c.channel_group) = 0 THEN 'channel_group' END) AS split_by,
  f.currency, d.year, m.category, u.country, c.channel_group, count(*) AS transactions,
  CAST(coalesce(sum(f.amount) FILTER (WHERE f.status = 'aprobado'), 0) AS DECIMAL(28,2)) AS approved_amount,
  CAST(sum(f.reverse_transaction_count) AS BIGINT) AS reversals, count(DISTINCT f.user_id) AS users
FROM fact_transactions f LEFT JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN dim_merchant m ON f.merchant_id = m.merchant_id LEFT JOIN dim_user u ON f.user_id = u.user_id
LEFT JOIN (SELECT DISTINCT channel_id, channel_group FROM dim_channel) c ON f.channel_id = c.channel_id
GROUP BY f.currency, CUBE (d.year, m.category, u.country, c.channel_group)""")

_stage("point_in_time_risk",
       ("transactions_enriched", "valid_merchant_changes", "valid_user_changes"), """
SELECT t.transaction_id, t.merchant_id, t.user_id, t._ingested_at,
  m._sequence_ts AS merchant_known_since, m.status AS merchant_status, m.risk_level,
  u._sequence_ts AS user_known_since, u.segment AS user_segment,
  CAST(least(100, CASE m.risk_level WHEN 'alto' THEN 60
      WHEN 'medio' THEN 35 WHEN 'bajo' THEN 15 ELSE 25 END
    + CASE WHEN t.status = 'rechazado' THEN 25 ELSE 0 END
    + CASE WHEN t.is_reverse THEN 15 ELSE 0 END) AS INTEGER) AS risk_score_then,
  t.risk_score AS risk_score_now
FROM transactions_enriched t
LEFT JOIN LATERAL (SELECT * FROM valid_merchant_changes v
  WHERE v.merchant_id = t.merchant_id AND v._sequence_ts <= t._ingested_at
  ORDER BY v._sequence_ts DESC, v._source_file DESC, v._record_hash DESC LIMIT 1) m ON true
LEFT JOIN LATERAL (SELECT * FROM valid_user_changes v
  WHERE v.user_id = t.user_id AND v._sequence_ts <= t._ingested_at
  ORDER BY v._sequence_ts DESC, v._source_file DESC, v._record_hash DESC LIMIT 1) u ON true""")

# Streaming and restartable jobs end in the same tables as the batch stages.
_stage("stream_current_transactions", ("current_transactions",),
       "SELECT * FROM current_transactions")
_stage("stream_quarantine", ("quarantine_records",), "SELECT * FROM quarantine_records")
_stage("incremental_transaction_ingest", ("raw_transactions",), "SELECT * FROM raw_transactions")
_stage("stream_enriched_transactions",
       ("valid_transaction_changes", "current_merchants", "current_users"),
       _enriched("valid_transaction_changes"))

_stage("stream_stalled_transactions", ("valid_transaction_changes",), """
SELECT transaction_id, pending_since, alert_at, settled_at, settled_status FROM (
  SELECT transaction_id, t AS pending_since, t + INTERVAL 168 HOUR AS alert_at, status,
    lag(status) OVER (PARTITION BY transaction_id ORDER BY t) AS status_before,
    min(CASE WHEN status <> 'pendiente' THEN t END) OVER later AS settled_at,
    arg_min(status, CASE WHEN status <> 'pendiente' THEN t END) OVER later AS settled_status,
    max(t) OVER () AS clock
  FROM (
    SELECT transaction_id, _sequence_ts AS t, status FROM valid_transaction_changes
    QUALIFY row_number() OVER (PARTITION BY transaction_id, _sequence_ts
      ORDER BY _source_file DESC, _record_hash DESC) = 1)
  WINDOW later AS (PARTITION BY transaction_id ORDER BY t ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
WHERE status = 'pendiente' AND status_before IS DISTINCT FROM 'pendiente'
  AND coalesce(settled_at, clock) > alert_at""")

_WRITTEN = (
    ("bronze.transactions", "raw_transactions"), ("bronze.merchants", "raw_merchants"),
    ("bronze.users", "raw_users"),
    ("bronze.transactions_changes", "transaction_changes"),
    ("bronze.merchants_changes", "merchant_changes"), ("bronze.users_changes", "user_changes"),
    ("bronze.transactions_valid_changes", "valid_transaction_changes"),
    ("bronze.transactions_invalid_changes", "invalid_transaction_changes"),
    ("bronze.merchants_valid_changes", "valid_merchant_changes"),
    ("bronze.merchants_invalid_changes", "invalid_merchant_changes"),
    ("bronze.users_valid_changes", "valid_user_changes"),
    ("bronze.users_invalid_changes", "invalid_user_changes"),
    ("silver.transactions", "current_transactions"), ("silver.merchants", "current_merchants"),
    ("silver.users", "current_users"), ("silver.quarantine", "quarantine_records"),
    ("gold.transactions_enriched", "transactions_enriched"),
)
_TABLE_COUNTS = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {stage}" for name, stage in _WRITTEN)
for _run in ("medallion_run", "medallion_restart", "medallion_full_refresh"):
    _stage(_run, tuple(stage for _, stage in _WRITTEN), _TABLE_COUNTS)

_STAR = (("fact_transactions", "fact_transactions"), ("dim_merchant", "dim_merchant"),
         ("dim_user", "dim_user"), ("dim_channel", "dim_channel"), ("dim_date", "dim_date"))
_stage("refresh_star_schema", tuple(stage for _, stage in _STAR), "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {stage}" for name, stage in _STAR))

ORACLES = {name: reference_query(name) for name in STAGES}
