"""Reference SQL for queries whose result plain SQL can state.

Each constant is a complete DuckDB query over the tables registered as views
under their own names (``extractions``, ``notices``, ``ledger`` ...), written
from the queries' definitions rather than from the Spark code, so the two
implementations check each other. Run date, look-back and targets are the
same fixed parameters the named queries use (run date 2026-03-31).
"""

from __future__ import annotations

# Full raw values of the three answerable notice types and the confirmed status.
_TYPES = ("'official_letter_type__block', 'official_letter_type__dismiss', "
          "'official_letter_type__transfer'")
_CONFIRMED = "'official_letter_extraction_status__confirmed'"

_LABEL = """CASE type
    WHEN 'official_letter_type__block' THEN 'BLOQUEIO'
    WHEN 'official_letter_type__dismiss' THEN 'DESBLOQUEIO'
    WHEN 'official_letter_type__transfer' THEN 'TRANSFERÊNCIA'
    ELSE type END"""

# One row per position of each notice's party list.
_POSITIONS = """positions AS (
    SELECT notice_id, submission_id, type, party_ids[party_seq + 1] AS party_id,
           CAST(party_seq AS INTEGER) AS party_seq, CAST(len(party_ids) AS INTEGER) AS party_count
    FROM (SELECT *, unnest(generate_series(0, len(party_ids) - 1)) AS party_seq
          FROM notices WHERE len(party_ids) > 0)
)"""

_JOINED = _POSITIONS + """,
joined AS (
    SELECT e.*, p.notice_id, p.type, p.party_id, p.party_seq, p.party_count
    FROM extractions e
    JOIN submissions s ON e.submission_id = s.submission_id
    JOIN positions p ON e.submission_id = p.submission_id
)"""

_ELIGIBLE = _JOINED + f""",
eligible AS (
    SELECT * FROM joined
    WHERE status = {_CONFIRMED} AND type IN ({_TYPES}) AND case_no IS NOT NULL
)"""

_PEOPLE = """people AS (
    SELECT pa.party_id, nv.name, tv.tax_id, pa.requested_amount, pa.is_customer, pa.customer_id
    FROM parties pa
    LEFT JOIN name_vault nv ON nv.hash = pa.name_hash
    LEFT JOIN tax_id_vault tv ON tv.hash = pa.tax_id_hash
)"""


def _pending(where: str, ctes: str = "") -> str:
    """Pending party rows: eligible, filtered, latest triage per (notice, party), people attached.

    ``ctes`` are extra common table expressions the filter may refer to.
    """
    extra = f",\n{ctes}" if ctes else ""
    return _ELIGIBLE + ",\n" + _PEOPLE + extra + f""",
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY notice_id, party_id
                                 ORDER BY triaged_at DESC NULLS LAST, extraction_id, party_seq) AS rn
    FROM eligible WHERE {where}
),
pending AS (
    SELECT r.notice_id, r.party_id, r.party_seq, r.party_count, r.extraction_id, r.received_at,
           {_LABEL} AS notice_type, r.case_no, r.court, r.organ, pe.name, pe.tax_id,
           pe.requested_amount, pe.is_customer, r.requests, r.triaged_at
    FROM ranked r LEFT JOIN people pe ON pe.party_id = r.party_id
    WHERE rn = 1
)"""


# Targets: case numbers received on 2026-02-14 plus one that matches nothing.
_TARGETS = """targets AS (
    SELECT DISTINCT case_no FROM extractions
    WHERE received_at >= TIMESTAMP '2026-02-14 00:00:00' AND received_at < TIMESTAMP '2026-02-15 00:00:00'
      AND case_no IS NOT NULL
    UNION SELECT '0000000-00.2026.8.00.0000'
)"""

PARTY_POSITIONS = "WITH " + _POSITIONS + """
SELECT notice_id, party_id, party_seq, party_count FROM positions"""

INTAKE_JOIN = "WITH " + _JOINED + """
SELECT extraction_id, notice_id, submission_id, party_id, party_seq, party_count FROM joined"""

ELIGIBLE_ROWS = "WITH " + _ELIGIBLE + """
SELECT extraction_id, notice_id, party_id, party_seq, type, case_no FROM eligible"""

RECENT_ELIGIBLE_ROWS = "WITH " + _ELIGIBLE + """
SELECT extraction_id, notice_id, party_id, received_at FROM eligible
WHERE received_at >= TIMESTAMP '2026-03-28 00:00:00'"""

TARGETED_ROWS = "WITH " + _ELIGIBLE + ",\n" + _TARGETS + """
SELECT extraction_id, notice_id, party_id, case_no FROM eligible
WHERE case_no IN (SELECT case_no FROM targets)"""

NOTICE_LABELS = f"SELECT notice_id, {_LABEL} AS notice_type FROM notices"

RECEIPT_AGES = """SELECT extraction_id, received_at,
       CAST(trunc(epoch(TIMESTAMP '2026-03-31 00:00:00' - received_at) / 86400) AS BIGINT) AS age_days
FROM extractions"""

PARTY_ROWS_WITH_PARTIES = "WITH " + _POSITIONS + """
SELECT p.notice_id, p.party_seq, p.party_id, pa.requested_amount, pa.customer_id, pa.is_customer
FROM positions p LEFT JOIN parties pa ON pa.party_id = p.party_id"""

CLEAR_NAMES_AND_IDS = "WITH " + _PEOPLE + " SELECT party_id, name, tax_id FROM people"

FIRST_PARTY_CASES = "WITH " + _JOINED + ",\n" + _PEOPLE + f"""
SELECT j.extraction_id, j.notice_id, j.case_no, {_LABEL} AS notice_type, j.party_id, pe.name, pe.tax_id,
       coalesce(pe.is_customer, false) AS is_customer, coalesce(j.is_repeat, false) AS is_repeat
FROM joined j LEFT JOIN people pe ON pe.party_id = j.party_id
WHERE j.party_seq = 0 AND j.status = {_CONFIRMED} AND j.type IN ({_TYPES})
  AND j.received_at >= TIMESTAMP '2026-03-19 00:00:00'"""

LATEST_TRIAGE = "WITH " + _ELIGIBLE + """
SELECT notice_id, party_id, extraction_id, party_seq, triaged_at FROM (
    SELECT *, row_number() OVER (PARTITION BY notice_id, party_id
                                 ORDER BY triaged_at DESC NULLS LAST, extraction_id, party_seq) AS rn
    FROM eligible) WHERE rn = 1"""

PENDING_CASES = "WITH " + _pending("received_at >= TIMESTAMP '2026-03-28 00:00:00'") + """
SELECT * FROM pending ORDER BY received_at DESC, case_no NULLS FIRST, party_seq, notice_id, party_id"""

DEDUPED_PARTIES = "WITH " + _pending("received_at >= TIMESTAMP '2025-12-31 00:00:00'") + """
SELECT notice_id, party_id, party_seq, name, tax_id FROM (
    SELECT *, row_number() OVER (PARTITION BY notice_id, name, tax_id ORDER BY party_seq) AS dn
    FROM pending) WHERE dn = 1"""

MISSING_TARGETS = "WITH " + _pending("case_no IN (SELECT case_no FROM targets)", _TARGETS) + """
SELECT case_no FROM targets WHERE case_no NOT IN (SELECT case_no FROM pending)"""

NOT_COMPLETED_PARTY_ROWS = "WITH " + _pending("received_at >= TIMESTAMP '2025-12-31 00:00:00'") + """,
done AS (SELECT DISTINCT notice_id FROM ledger WHERE status = 'success')
SELECT notice_id, party_id,
       (SELECT count(*) FROM pending WHERE notice_id IN (SELECT notice_id FROM done)) AS skipped_rows
FROM pending WHERE notice_id NOT IN (SELECT notice_id FROM done)"""

PENDING_TYPE_COUNTS = "WITH " + _pending("received_at >= TIMESTAMP '2025-12-31 00:00:00'") + """,
done AS (SELECT DISTINCT notice_id FROM ledger WHERE status = 'success'),
notices_ AS (SELECT DISTINCT notice_id, notice_type FROM pending)
SELECT notice_type, count(*) AS notices,
       count(*) FILTER (WHERE notice_id IN (SELECT notice_id FROM done)) AS skipped
FROM notices_ GROUP BY notice_type"""

# Run records of the ledger: one per ledger row.
_RECORDS = """records AS (
    SELECT try_cast(substr(started_at, 1, 10) AS DATE) AS run_date,
           coalesce(trace_id, '') AS trace_id, coalesce(notice_id, '') AS notice_id,
           coalesce(case_no, '') AS case_no, coalesce(notice_type, '') AS notice_type,
           coalesce(status, '') AS status, coalesce(error_category, '') AS error_category,
           coalesce(try_cast(duration_secs AS DOUBLE), 0.0) AS duration_secs,
           coalesce(list_filter(list_transform(string_split(coalesce(rule_source, ''), '|'), lambda x: trim(x)),
                                lambda x: x <> '')[1], '') AS source
    FROM ledger
)"""

RUN_RECORDS = "WITH " + _RECORDS + " SELECT * FROM records"

_TOTALS = _RECORDS + """,
totals AS (
    SELECT run_date, count(*) AS total,
           count(*) FILTER (WHERE status = 'success') AS success,
           count(*) FILTER (WHERE status = 'error') AS error,
           count(*) FILTER (WHERE status = 'certs_missing') AS certs_missing,
           count(*) FILTER (WHERE source = 'llm_fallback') AS fallbacks
    FROM records GROUP BY run_date
)"""

RUN_TOTALS = "WITH " + _TOTALS + """
SELECT run_date, total, success, error, certs_missing,
       CASE WHEN total = 0 THEN 0.0 ELSE (error + certs_missing) / total END AS error_rate,
       CASE WHEN total = 0 THEN 0.0 ELSE fallbacks / total END AS fallback_rate
FROM totals"""

DURATION_STATS = "WITH " + _RECORDS + """,
sorted AS (SELECT run_date, list_sort(list(duration_secs)) AS d, count(*) AS n FROM records GROUP BY run_date)
SELECT s.run_date, t.total_secs, t.mean_secs, t.max_secs,
       d[greatest(CAST(ceil(0.50 * n) AS BIGINT), 1)] AS p50,
       d[greatest(CAST(ceil(0.90 * n) AS BIGINT), 1)] AS p90,
       d[greatest(CAST(ceil(0.95 * n) AS BIGINT), 1)] AS p95,
       d[greatest(CAST(ceil(0.99 * n) AS BIGINT), 1)] AS p99
FROM sorted s JOIN (SELECT run_date, sum(duration_secs) AS total_secs, avg(duration_secs) AS mean_secs,
                           max(duration_secs) AS max_secs FROM records GROUP BY run_date) t
  ON s.run_date IS NOT DISTINCT FROM t.run_date"""

ERROR_COUNTS = "WITH " + _RECORDS + """
SELECT run_date, error_category, count(*) AS count
FROM records WHERE error_category NOT IN ('NONE', '') GROUP BY run_date, error_category"""

_GATE = _TOTALS + """,
gate AS (
    SELECT run_date, round(CASE WHEN total = 0 THEN 0.0 ELSE error / total END, 4) AS ratio,
           CASE WHEN total = 0 THEN 'skip'
                WHEN round(error / total, 4) > 0.5 THEN 'abort' ELSE 'proceed' END AS gate
    FROM totals
)"""

RETRY_GATE = "WITH " + _GATE + " SELECT run_date, ratio, gate FROM gate"

_RETRYABLE = "'DOC_GENERATION', 'LLM_TRANSIENT', 'ENRICHMENT_API', 'LLM_RATE_LIMIT', 'LEDGER_WRITE'"

RETRY_QUEUE = "WITH " + _GATE + f"""
SELECT DISTINCT r.run_date, trim(r.case_no) AS case_no
FROM records r JOIN gate g ON r.run_date IS NOT DISTINCT FROM g.run_date
WHERE g.gate = 'proceed' AND r.status = 'error' AND r.error_category IN ({_RETRYABLE})
  AND trim(r.case_no) <> ''"""

LATEST_RUN_RETRY_QUEUE = "WITH " + _GATE + f""",
latest AS (SELECT max(run_date) AS run_date FROM records)
SELECT DISTINCT r.run_date, trim(r.case_no) AS case_no, 'retry' AS decision
FROM records r JOIN gate g ON r.run_date = g.run_date JOIN latest l ON r.run_date = l.run_date
WHERE g.gate = 'proceed' AND r.status = 'error' AND r.error_category IN ({_RETRYABLE})
  AND trim(r.case_no) <> ''"""

LEDGER_TEXT = """SELECT coalesce(trace_id, '') AS trace_id, coalesce(notice_id, '') AS notice_id,
       coalesce(status, '') AS status, coalesce(code, '') AS code, coalesce(rule_code, '') AS rule_code,
       CAST([] AS VARCHAR[]) AS missing_columns
FROM ledger"""

MASKED_TAX_IDS = """SELECT hash, CASE WHEN tax_id IS NULL OR tax_id = '' THEN 'N/A'
                         ELSE substr(tax_id, 1, 3) || '***' END AS masked
FROM tax_id_vault"""

# Tax id without surrounding white space (no-break space too) and without '.', '-', '/'.
_DIGITS = r"regexp_replace(regexp_replace(tax_id, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g'), '[./-]', '', 'g')"
_KIND = "CASE WHEN length(digits) > 11 THEN 'CNPJ' ELSE 'CPF' END"

CLEAN_TAX_IDS = f"""WITH d AS (SELECT hash, {_DIGITS} AS digits FROM tax_id_vault)
SELECT hash, digits, {_KIND} AS id_kind,
       CASE length(digits)
           WHEN 11 THEN regexp_replace(digits, '^(.{{3}})(.{{3}})(.{{3}})(.{{2}})$', '\\1.\\2.\\3-\\4')
           WHEN 14 THEN regexp_replace(digits, '^(.{{2}})(.{{3}})(.{{3}})(.{{4}})(.{{2}})$', '\\1.\\2.\\3/\\4-\\5')
           ELSE digits END AS formatted
FROM d"""

_ROUTED = f"""clear_ids AS (
    SELECT pa.party_id, {_DIGITS} AS digits
    FROM parties pa LEFT JOIN tax_id_vault tv ON tv.hash = pa.tax_id_hash
),
kinds AS (SELECT *, {_KIND} AS entity_kind FROM clear_ids),
routed AS (
    SELECT k.party_id, k.digits, k.entity_kind,
           CASE WHEN k.digits IS NULL OR k.digits = '' THEN 'NO_TAX_ID'
                WHEN d.tax_id IS NULL THEN 'NOT_FOUND'
                WHEN d.error IS NOT NULL THEN 'ERROR'
                WHEN d.shard IS NULL THEN 'NOT_FOUND'
                ELSE 'OK' END AS routing_status,
           d.shard AS found_shard
    FROM kinds k LEFT JOIN directory d ON d.entity_kind = k.entity_kind AND d.tax_id = k.digits
),
resolved AS (
    SELECT r.party_id, r.routing_status,
           CASE WHEN r.routing_status <> 'OK' THEN r.routing_status
                WHEN g.tax_id IS NULL THEN 'NOT_CUSTOMER'
                WHEN g.error IS NOT NULL THEN 'ERROR'
                WHEN g.customer_id IS NULL THEN 'NOT_FOUND'
                ELSE 'OK' END AS customer_status,
           g.customer_id AS found_customer_id
    FROM routed r LEFT JOIN (SELECT DISTINCT * FROM registry) g
      ON r.routing_status = 'OK' AND g.shard = r.found_shard AND g.entity_kind = r.entity_kind
     AND g.tax_id = r.digits
),
accounted AS (
    SELECT v.party_id,
           CASE WHEN v.customer_status <> 'OK' THEN 'NOT_RUN'
                WHEN a.customer_id IS NULL THEN 'ABSENT'
                WHEN a.error IS NOT NULL THEN 'ERROR'
                ELSE 'OK' END AS account_lookup,
           a.account_id AS found_account_id, a.status AS found_status
    FROM resolved v LEFT JOIN accounts a ON v.customer_status = 'OK' AND a.customer_id = v.found_customer_id
)"""

ROUTED_PARTIES = "WITH " + _ROUTED + """
SELECT party_id, digits, entity_kind, routing_status,
       CASE WHEN routing_status = 'OK' THEN found_shard END AS shard
FROM routed"""

RESOLVED_CUSTOMERS = "WITH " + _ROUTED + """
SELECT party_id, customer_status, CASE WHEN customer_status = 'OK' THEN found_customer_id END AS customer_id
FROM resolved"""

PARTY_ACCOUNTS = "WITH " + _ROUTED + """
SELECT party_id, account_lookup,
       CASE WHEN account_lookup = 'OK' THEN found_account_id END AS account_id,
       CASE WHEN account_lookup = 'OK' THEN found_status END AS account_status
FROM accounted"""

PARTY_BALANCES = "WITH " + _ROUTED + """,
acc AS (SELECT party_id, CASE WHEN account_lookup = 'OK' THEN found_account_id END AS account_id FROM accounted),
day AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY loaded_at DESC) AS rn
        FROM balances WHERE balance_date = DATE '2026-03-31') WHERE rn = 1
)
SELECT a.party_id,
       CASE WHEN a.account_id IS NULL THEN 'NOT_RUN'
            WHEN b.account_id IS NULL THEN 'ABSENT'
            WHEN b.error IS NOT NULL THEN 'ERROR'
            ELSE 'OK' END AS balance_lookup,
       CASE WHEN b.error IS NULL THEN b.available END AS available,
       CASE WHEN b.error IS NULL THEN b.blocked END AS blocked,
       CASE WHEN b.error IS NULL THEN b.total END AS total
FROM acc a LEFT JOIN day b ON b.account_id = a.account_id"""

BANK_DETAILS = """SELECT customer_id, account_id, '999' AS bank, branch,
       CASE WHEN error IS NOT NULL OR number IS NULL THEN 'N/A'
            WHEN digit IS NULL THEN number ELSE number || '-' || digit END AS account_number
FROM accounts WHERE account_id IS NOT NULL"""

BRAZILIAN_AMOUNTS = """SELECT account_id, balance_date, available,
       translate(format('{:,.2f}', available), ',.', '.,') AS formatted
FROM balances WHERE available IS NOT NULL"""

_ONE_EXTRACTION = """one AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY extraction_id) AS rn FROM extractions) WHERE rn = 1
)"""

HEADER_PLACEHOLDERS = "WITH " + _ONE_EXTRACTION + """
SELECT extraction_id,
       CASE WHEN notice_no IS NULL OR notice_no IN ('', 'None', 'null') THEN 'S/N' ELSE notice_no END AS notice_no,
       CASE WHEN case_no IS NULL OR case_no IN ('', 'None', 'null') THEN 'S/N' ELSE case_no END AS case_no,
       CASE WHEN organ IS NULL OR organ IN ('', 'None', 'null') THEN 'S/N' ELSE organ END AS organ
FROM one"""

# White space squashed: lower case, runs of white space (no-break space too) as one space, trimmed.
_SQUASH = r"trim(regexp_replace(lower(coalesce({0}, '')), '[\s\p{{Zs}}]+', ' ', 'g'))"

DEDUPED_HEADERS = "WITH " + _ONE_EXTRACTION + f""",
cmp AS (SELECT extraction_id, court, organ, {_SQUASH.format('court')} AS c, {_SQUASH.format('organ')} AS o
        FROM one)
SELECT extraction_id,
       CASE WHEN c <> '' AND o <> '' AND contains(c, o) THEN court
            WHEN c <> '' AND o <> '' AND contains(o, c) THEN organ ELSE court END AS court,
       CASE WHEN c <> '' AND o <> '' AND (contains(c, o) OR contains(o, c)) THEN '' ELSE organ END AS organ
FROM cmp"""

LONG_RECEIPT_DATES = "WITH " + _ONE_EXTRACTION + """
SELECT extraction_id,
       CAST(day(received_at) AS VARCHAR) || ' de ' ||
       ['janeiro', 'fevereiro', 'março', 'abril', 'maio', 'junho', 'julho', 'agosto', 'setembro',
        'outubro', 'novembro', 'dezembro'][month(received_at)] || ' de ' ||
       CAST(year(received_at) AS VARCHAR) AS long_date
FROM one"""

# Party rows of the flat ledger: pipe-joined cells split and trimmed, padded to the longer code list.
_LEDGER_PARTIES = """lists AS (
    SELECT started_at,
           CASE WHEN coalesce(code, '') = '' THEN [] ELSE list_transform(string_split(code, ' | '), lambda x: trim(x)) END AS c,
           CASE WHEN coalesce(rule_code, '') = '' THEN [] ELSE list_transform(string_split(rule_code, ' | '), lambda x: trim(x)) END AS rc,
           CASE WHEN coalesce(rule_source, '') = '' THEN [] ELSE list_transform(string_split(rule_source, ' | '), lambda x: trim(x)) END AS rs,
           CASE WHEN coalesce(rule_confidence, '') = '' THEN [] ELSE list_transform(string_split(rule_confidence, ' | '), lambda x: trim(x)) END AS rf
    FROM ledger
),
items AS (
    SELECT *, unnest(generate_series(0, greatest(len(c), len(rc)) - 1)) AS i
    FROM lists WHERE greatest(len(c), len(rc)) > 0
),
party_rows AS (
    SELECT try_cast(substr(started_at, 1, 10) AS DATE) AS run_date,
           coalesce(c[i + 1], '') AS code, coalesce(rc[i + 1], '') AS rule_code,
           coalesce(rs[i + 1], 'skipped') AS rule_source, coalesce(rf[i + 1], 'N/A') AS rule_confidence
    FROM items
),
scored AS (
    SELECT *, rule_source NOT IN ('skipped', '', 'N/A') AND rule_code <> '' AS comparable FROM party_rows
)"""

AGREEMENT_BY_RUN = "WITH " + _LEDGER_PARTIES + """,
counts AS (
    SELECT run_date, count(*) AS total, count(*) FILTER (WHERE comparable) AS comparable,
           count(*) FILTER (WHERE comparable AND code = rule_code) AS matches,
           count(*) FILTER (WHERE comparable AND rule_confidence = 'LOW') AS low_count
    FROM scored GROUP BY run_date
)
SELECT run_date, total, comparable, total - comparable AS skipped, matches,
       CASE WHEN comparable = 0 THEN 0.0 ELSE 100.0 * matches / comparable END AS match_pct,
       CASE WHEN comparable = 0 THEN 0.0 ELSE 100.0 * matches / comparable END >= 98 AS passed,
       low_count
FROM counts"""

AGREEMENT_OVERALL = "WITH " + _LEDGER_PARTIES + """,
counts AS (
    SELECT count(*) AS total, count(*) FILTER (WHERE comparable) AS comparable,
           count(*) FILTER (WHERE comparable AND code = rule_code) AS matches,
           count(*) FILTER (WHERE comparable AND rule_confidence = 'LOW') AS low_count
    FROM scored
),
pct AS (SELECT *, CASE WHEN comparable = 0 THEN 0.0 ELSE round(100.0 * matches / comparable, 2) END AS match_pct
        FROM counts)
SELECT total, comparable, total - comparable AS skipped, matches, match_pct, match_pct >= 98 AS passed, low_count
FROM pct"""

DECISION_SHARES = "WITH " + _LEDGER_PARTIES + """,
comp AS (SELECT * FROM scored WHERE comparable),
dims AS (
    SELECT 'confidence' AS dimension, rule_confidence AS value FROM comp
    UNION ALL SELECT 'source', rule_source FROM comp
),
n AS (SELECT count(*) AS n FROM comp)
SELECT dimension, value, count(*) AS count, count(*) / any_value(n.n) AS share
FROM dims, n GROUP BY dimension, value
ORDER BY dimension, count DESC, value"""

CODE_CONFUSION = "WITH " + _LEDGER_PARTIES + """
SELECT code, rule_code, count(*) AS count FROM scored
WHERE comparable AND code <> rule_code
GROUP BY code, rule_code ORDER BY count DESC, code, rule_code"""

RUN_HEALTH = "WITH " + _TOTALS + """,
durations AS (
    SELECT run_date, sum(duration_secs) AS total_secs,
           list_sort(list(duration_secs))[greatest(CAST(ceil(0.95 * count(*)) AS BIGINT), 1)] AS p95
    FROM records GROUP BY run_date
),
stats AS (
    SELECT t.*, d.total_secs, d.p95,
           CASE WHEN total = 0 THEN 0.0 ELSE (error + certs_missing) / total END AS error_rate,
           CASE WHEN total = 0 THEN 0.0 ELSE fallbacks / total END AS fallback_rate,
           CAST(floor(d.total_secs) AS BIGINT) AS s
    FROM totals t JOIN durations d ON t.run_date IS NOT DISTINCT FROM d.run_date
)
SELECT run_date,
       CASE WHEN p95 > 60 OR error_rate > 0.10 OR fallback_rate > 0.30 THEN 'breached'
            WHEN error + certs_missing > 0 THEN 'issues' ELSE 'clean' END AS health,
       CASE WHEN s >= 60 THEN CAST(s // 60 AS VARCHAR) || 'm ' || lpad(CAST(s % 60 AS VARCHAR), 2, '0') || 's'
            ELSE CAST(s AS VARCHAR) || 's' END AS duration
FROM stats"""

BLOCK_BACKLOG = "WITH " + _JOINED + f""",
rows_ AS (
    SELECT j.*, pa.is_customer FROM joined j LEFT JOIN parties pa ON pa.party_id = j.party_id
    WHERE j.status = {_CONFIRMED} AND j.type IN ('official_letter_type__block', 'official_letter_type__dismiss')
      AND j.case_no IS NOT NULL AND j.received_at >= TIMESTAMP '2026-03-19 00:00:00' AND j.party_seq = 0
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY case_no
                                     ORDER BY triaged_at DESC NULLS LAST, extraction_id, notice_id) AS rn
        FROM rows_) WHERE rn = 1
)
SELECT {_LABEL} AS notice_type, count(*) AS cases,
       count(*) FILTER (WHERE is_customer) AS customers,
       count(*) FILTER (WHERE NOT coalesce(is_customer, false)) AS non_customers,
       count(*) FILTER (WHERE is_repeat) AS repeats,
       round(avg(trunc(epoch(TIMESTAMP '2026-03-31 00:00:00' - received_at) / 86400)), 1) AS mean_age_days
FROM latest GROUP BY 1 ORDER BY cases DESC, notice_type"""

GROUPED_NOTICES = "WITH " + _pending("received_at >= TIMESTAMP '2025-12-31 00:00:00'") + """,
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY notice_id, name, tax_id ORDER BY party_seq) AS dn
        FROM pending) WHERE dn = 1
)
SELECT notice_id, list(party_id ORDER BY party_seq) AS party_ids, list(name ORDER BY party_seq) AS names,
       arg_min(case_no, party_seq) AS case_no, arg_min(court, party_seq) AS court,
       arg_min(organ, party_seq) AS organ, arg_min(notice_type, party_seq) AS notice_type
FROM kept GROUP BY notice_id"""

INTAKE_COUNTS = """SELECT table_name, rows_read, rows_kept, rows_read - rows_kept AS duplicates FROM (
    SELECT 'extractions' AS table_name, (SELECT count(*) FROM extractions) AS rows_read,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM extractions)) AS rows_kept
    UNION ALL SELECT 'submissions', (SELECT count(*) FROM submissions),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM submissions))
    UNION ALL SELECT 'notices', (SELECT count(*) FROM notices),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM notices))
    UNION ALL SELECT 'parties', (SELECT count(*) FROM parties),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM parties))
    UNION ALL SELECT 'name_vault', (SELECT count(*) FROM name_vault),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM name_vault))
    UNION ALL SELECT 'tax_id_vault', (SELECT count(*) FROM tax_id_vault),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM tax_id_vault)))"""


def _product_elements(product: str, wrapper: str, prefix: str = "") -> str:
    """Reply in force per customer for one product, its status, and its list elements (empty unless OK).

    Defines ``<prefix>inforce``, ``<prefix>typed`` and ``<prefix>elements``.
    """
    return f"""{prefix}inforce AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY fetched_at DESC, reply_id DESC) AS rn
        FROM (SELECT DISTINCT * FROM product_replies WHERE product = '{product}')) WHERE rn = 1
),
{prefix}typed AS (
    SELECT customer_id,
           CASE WHEN error IS NOT NULL THEN 'ERROR' WHEN http_status = 404 THEN 'ABSENT' ELSE 'OK' END AS lookup,
           CASE WHEN NOT coalesce(json_valid(payload), false) THEN NULL
                WHEN json_type(payload) = 'OBJECT' AND json_exists(payload, '$.{wrapper}')
                    THEN json_extract(payload, '$.{wrapper}')
                ELSE CAST(payload AS JSON) END AS body
    FROM {prefix}inforce
),
{prefix}elements AS (
    SELECT customer_id, lookup, body,
           CASE WHEN lookup = 'OK' AND json_type(body) = 'ARRAY' THEN CAST(body AS JSON[])
                ELSE CAST([] AS JSON[]) END AS els
    FROM {prefix}typed
)"""


def _amount(field: str) -> str:
    return f"coalesce(try_cast(json_extract_string(e, '$.{field}') AS DECIMAL(18,2)), 0)"


ASSET_TOTALS = "WITH " + _product_elements("assets", "assets") + f"""
SELECT customer_id, lookup AS assets_lookup, CAST(len(els) AS INTEGER) AS asset_count,
       CAST(len(list_filter(els, lambda e: coalesce(list_contains(
           try_cast(json_extract(e, '$.categories') AS VARCHAR[]), 'seizable'), false))) AS INTEGER)
           AS seizable_count,
       CAST(coalesce(list_sum(list_transform(
           list_filter(els, lambda e: json_extract_string(e, '$.kind') = 'liquid_deposit'),
           lambda e: {_amount('available_amount')})), 0) AS DECIMAL(18,2)) AS pocket_total,
       CAST(coalesce(list_sum(list_transform(els, lambda e: {_amount('available_amount')})), 0)
           AS DECIMAL(18,2)) AS asset_total
FROM elements"""

FREEZE_EXPOSURE = "WITH " + _product_elements("freezes", "freezes") + f"""
SELECT customer_id,
       coalesce(len(list_filter(els, lambda e: coalesce(json_extract_string(e, '$.status') <> 'dismissed', false))) > 0,
                false) AS has_active_freeze,
       CAST(coalesce(list_sum(list_transform(
           list_filter(els, lambda e: json_extract_string(e, '$.status') = 'frozen'),
           lambda e: CASE WHEN json_exists(e, '$.frozen_amount') THEN {_amount('frozen_amount')}
                          ELSE {_amount('amount')} END)), 0) AS DECIMAL(18,2)) AS frozen_total
FROM elements"""

# Request items: a JSON array's truthy elements, a non-empty JSON string, or the raw text.
_ITEMS = """CASE WHEN requests IS NULL OR trim(requests) = '' THEN CAST([] AS VARCHAR[])
     WHEN NOT json_valid(requests) THEN [requests]
     WHEN json_type(requests) = 'ARRAY' THEN list_filter(
         list_transform(CAST(CAST(requests AS JSON) AS JSON[]),
                        lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$')
                                       ELSE CAST(x AS VARCHAR) END),
         lambda x: x IS NOT NULL AND x NOT IN ('', 'null', 'false', '0'))
     WHEN json_type(requests) = 'VARCHAR' THEN
         CASE WHEN json_extract_string(requests, '$') = '' THEN CAST([] AS VARCHAR[])
              ELSE [json_extract_string(requests, '$')] END
     WHEN json_type(requests) = 'NULL' THEN CAST([] AS VARCHAR[])
     ELSE [requests] END"""


def _any_item(*groups: tuple[str, ...]) -> str:
    """True when one item contains, for every group, one of the group's substrings (lower-cased)."""
    conds = " AND ".join("(" + " OR ".join(f"contains(lower(x), '{w}')" for w in g) + ")" for g in groups)
    return f"coalesce(len(list_filter(items, lambda x: {conds})) > 0, false)"


_DECISION_ROWS = _pending("received_at >= TIMESTAMP '2025-12-31 00:00:00'") + ",\n" + _ROUTED + """,
acc AS (
    SELECT a.party_id, v.routing_status, v.customer_status,
           CASE WHEN v.customer_status = 'OK' THEN v.found_customer_id END AS customer_id,
           a.account_lookup,
           CASE WHEN a.account_lookup = 'OK' THEN a.found_account_id END AS account_id,
           CASE WHEN a.account_lookup = 'OK' THEN a.found_status END AS account_status,
           raw.status AS raw_account_status
    FROM accounted a JOIN resolved v ON v.party_id = a.party_id
    LEFT JOIN accounts raw ON v.customer_status = 'OK' AND raw.customer_id = v.found_customer_id
),
day AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY loaded_at DESC) AS rn
        FROM balances WHERE balance_date = DATE '2026-03-31') WHERE rn = 1
),
""" + _product_elements("credit", "account", "c_") + ",\n" + _product_elements("assets", "assets", "a_") + ",\n" \
    + _product_elements("freezes", "freezes", "f_") + f""",
credit AS (
    SELECT customer_id, lookup AS credit_lookup,
           CASE WHEN lookup = 'OK' THEN coalesce(json_extract_string(body, '$.status'), 'unknown')
                ELSE 'unknown' END AS credit_status,
           CASE WHEN lookup = 'OK' AND json_type(json_extract(body, '$.cards')) = 'ARRAY'
                THEN CAST(json_extract(body, '$.cards') AS JSON[]) ELSE CAST([] AS JSON[]) END AS cards
    FROM c_elements
),
assets AS (
    SELECT customer_id, lookup AS assets_lookup,
           coalesce(list_sum(list_transform(
               list_filter(els, lambda e: json_extract_string(e, '$.kind') = 'liquid_deposit'),
               lambda e: {_amount('available_amount')})), 0) AS pocket_total,
           coalesce(list_sum(list_transform(els, lambda e: {_amount('available_amount')})), 0) AS asset_total
    FROM a_elements
),
freezes AS (
    SELECT customer_id, lookup AS freezes_lookup,
           len(list_filter(els, lambda e: coalesce(json_extract_string(e, '$.status') <> 'dismissed', false))) > 0
               AS has_active_freeze,
           coalesce(list_sum(list_transform(
               list_filter(els, lambda e: json_extract_string(e, '$.status') = 'frozen'),
               lambda e: CASE WHEN json_exists(e, '$.frozen_amount') THEN {_amount('frozen_amount')}
                              ELSE {_amount('amount')} END)), 0) AS frozen_total
    FROM f_elements
),
flat AS (
    SELECT p.notice_id, p.party_id, p.party_seq, p.case_no, p.name, p.tax_id, p.notice_type, p.received_at,
           {_ITEMS} AS items,
           x.customer_id, x.account_lookup, b.error AS balance_error, s.assets_lookup, f.freezes_lookup,
           x.routing_status, x.customer_status, x.account_status, x.raw_account_status,
           coalesce(c.credit_lookup, 'NOT_RUN') AS credit_lookup, c.credit_status,
           coalesce(len(c.cards), 0) AS card_count, c.cards,
           CASE WHEN b.account_id IS NOT NULL AND b.error IS NULL THEN coalesce(b.available, 0) ELSE 0 END
               AS available,
           CASE WHEN s.assets_lookup = 'OK' THEN s.asset_total ELSE 0 END AS asset_total,
           CASE WHEN s.assets_lookup = 'OK' THEN s.pocket_total ELSE 0 END AS pocket_total,
           CASE WHEN x.customer_status = 'OK' THEN coalesce(f.frozen_total, 0) ELSE 0 END AS frozen_total,
           CASE WHEN x.customer_status = 'OK' THEN coalesce(f.has_active_freeze, false) ELSE false END
               AS has_active_freeze
    FROM pending p
    LEFT JOIN acc x ON x.party_id = p.party_id
    LEFT JOIN day b ON b.account_id = x.account_id
    LEFT JOIN credit c ON c.customer_id = x.customer_id
    LEFT JOIN assets s ON s.customer_id = x.customer_id
    LEFT JOIN freezes f ON f.customer_id = x.customer_id
),
flags AS (
    SELECT *,
           CAST(greatest(asset_total, available + pocket_total) AS DECIMAL(18,2)) AS combined_balance,
           greatest(asset_total, available + pocket_total) < 10 AS negligible,
           coalesce(account_status NOT IN ('', 'N/A', 'not_found'), false) AS has_account,
           coalesce(credit_status NOT IN ('', 'N/A', 'not_found'), false) AS has_credit,
           card_count > 0 AS has_cards,
           coalesce(customer_status IN ('NOT_CUSTOMER', 'NOT_FOUND'), false) AS non_customer,
           coalesce(routing_status = 'ERROR', false) OR coalesce(customer_status = 'ERROR', false)
               OR credit_lookup = 'ERROR' AS guard,
           {_any_item(('desbloqueio',), ('conta',))} AS unblock_account,
           {_any_item(('desbloqueio',), ('valor',))} AS unblock_funds,
           {_any_item(('cartão', 'cartao'))} AS block_card,
           {_any_item(('valores',))} AS block_funds,
           {_any_item(('conta',), ('bloqueio',))} AS block_account,
           coalesce(contains(lower(raw_account_status), 'delinquent'), false)
               OR coalesce(contains(lower(credit_status), 'delinquent'), false)
               OR coalesce(len(list_filter(cards, lambda c:
                      coalesce(contains(lower(json_extract_string(c, '$.status')), 'late_blocked'), false)
                      OR coalesce(len(list_filter(try_cast(json_extract(c, '$.flags') AS VARCHAR[]),
                                                  lambda g: contains(lower(g), 'late_blocked'))) > 0, false))) > 0,
                   false) AS restricted
    FROM flat
),
decided AS (
    SELECT *,
           CASE WHEN guard THEN '0'
                WHEN notice_type = 'DESBLOQUEIO' THEN
                    CASE WHEN unblock_account AND NOT unblock_funds AND frozen_total > 0 THEN '1B' ELSE '1' END
                WHEN notice_type = 'TRANSFERÊNCIA' THEN
                    CASE WHEN non_customer THEN 'T2' WHEN negligible THEN 'T1' ELSE 'T3' END
                WHEN notice_type = 'BLOQUEIO' THEN
                    CASE WHEN block_card AND NOT block_funds AND has_cards THEN '8'
                         WHEN block_card AND NOT block_funds THEN '9'
                         WHEN block_account AND NOT block_funds AND NOT block_card THEN '6'
                         WHEN NOT has_account AND NOT has_credit AND has_cards THEN '7'
                         WHEN NOT has_account AND NOT has_credit THEN '2'
                         WHEN negligible THEN '3'
                         WHEN has_active_freeze THEN '5'
                         ELSE '4' END
                ELSE '0' END AS code
    FROM flags
)"""

UNBLOCK_CODES = "WITH " + _DECISION_ROWS + """
SELECT notice_id, party_id, code, code = '1' AND restricted AS restriction, 'HIGH' AS confidence
FROM decided WHERE notice_type = 'DESBLOQUEIO' AND NOT guard"""

TRANSFER_CODES = "WITH " + _DECISION_ROWS + """
SELECT notice_id, party_id, code, 'HIGH' AS confidence
FROM decided WHERE notice_type = 'TRANSFERÊNCIA' AND NOT guard"""

BLOCK_CODES = "WITH " + _DECISION_ROWS + """
SELECT notice_id, party_id, code, 'HIGH' AS confidence
FROM decided WHERE notice_type = 'BLOQUEIO' AND NOT guard"""

COMBINED_BALANCES = "WITH " + _DECISION_ROWS + """
SELECT notice_id, party_id, combined_balance, negligible FROM decided"""

PRODUCT_FLAGS = "WITH " + _DECISION_ROWS + """
SELECT notice_id, party_id, has_account, has_credit, has_cards, non_customer FROM decided"""

ENRICHMENT_GUARD = "WITH " + _DECISION_ROWS + """
SELECT notice_id, party_id, guard,
       substr(concat_ws(', ', CASE WHEN routing_status = 'ERROR' THEN 'routing' END,
                        CASE WHEN customer_status = 'ERROR' THEN 'customer' END,
                        CASE WHEN credit_lookup = 'ERROR' THEN 'credit' END), 1, 80) AS reason
FROM decided"""

_LATEST_PER_NOTICE = """latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY notice_id
                                     ORDER BY triaged_at DESC NULLS LAST, extraction_id, party_seq) AS rn
        FROM {0}) WHERE rn = 1
)"""

DEADLINES = "WITH " + _ELIGIBLE + """,
recent AS (SELECT * FROM eligible WHERE received_at >= TIMESTAMP '2025-12-31 00:00:00'),
""" + _LATEST_PER_NOTICE.format("recent") + f""",
dated AS (
    SELECT l.notice_id, l.case_no, {_LABEL.replace("CASE type", "CASE l.type").replace("ELSE type", "ELSE l.type")}
               AS notice_type, least(n.deadline, l.final_deadline) AS deadline
    FROM latest l JOIN notices n ON n.notice_id = l.notice_id
    WHERE l.notice_id NOT IN (SELECT notice_id FROM ledger WHERE status = 'success')
)
SELECT notice_id, case_no, notice_type, deadline,
       CAST(date_diff('day', DATE '2026-03-31', deadline) AS INTEGER) AS days_left,
       (SELECT count(*) FROM ledger g WHERE g.notice_id = dated.notice_id) AS attempts
FROM dated ORDER BY days_left NULLS LAST, notice_id"""

MISSED_NOTICES = "WITH " + _ELIGIBLE + """,
arrived AS (
    SELECT *, date_diff('day', CAST(received_at AS DATE), CAST(ingested_at AS DATE)) - 3 AS late
    FROM eligible WHERE CAST(ingested_at AS DATE) <= DATE '2026-03-31'
),
""" + _LATEST_PER_NOTICE.format("arrived") + """
SELECT notice_id, case_no, received_at,
       CAST((SELECT min(late) FROM arrived a WHERE a.notice_id = latest.notice_id) AS INTEGER) AS late_days
FROM latest
WHERE notice_id NOT IN (SELECT notice_id FROM arrived WHERE late <= 0)
  AND notice_id NOT IN (SELECT notice_id FROM ledger WHERE status = 'success')"""

SUPERSEDED_ANSWERS = "WITH " + _ELIGIBLE + ",\n" + _LATEST_PER_NOTICE.format("eligible") + """,
answered AS (
    SELECT notice_id, max(try_strptime(finished_at, '%Y-%m-%dT%H:%M:%SZ')) AS answered_at
    FROM ledger WHERE status = 'success' GROUP BY notice_id
)
SELECT notice_id, extraction_id, case_no, answered_at, triaged_at
FROM latest JOIN answered USING (notice_id) WHERE triaged_at > answered_at"""

INCOMPLETE_DECISIONS = "WITH " + _DECISION_ROWS + """,
gaps AS (
    SELECT notice_id, party_id, code, list_filter([
               CASE WHEN routing_status = 'NO_TAX_ID' THEN 'tax_id' END,
               CASE WHEN routing_status = 'NOT_FOUND' THEN 'routing' END,
               CASE WHEN account_lookup = 'ERROR' THEN 'account' END,
               CASE WHEN balance_error IS NOT NULL THEN 'balance' END,
               CASE WHEN assets_lookup = 'ERROR' THEN 'assets' END,
               CASE WHEN freezes_lookup = 'ERROR' THEN 'freezes' END], lambda g: g IS NOT NULL) AS gaps
    FROM decided WHERE code <> '0' AND party_id IN (SELECT party_id FROM parties)
)
SELECT * FROM gaps WHERE len(gaps) > 0"""

DOUBLE_BLOCKED_BALANCES = "WITH " + _DECISION_ROWS + """,
claims AS (
    SELECT customer_id, notice_id, min(received_at) AS received_at, max(combined_balance) AS balance
    FROM decided WHERE code IN ('4', '5', '6') AND customer_id IS NOT NULL AND combined_balance > 0
    GROUP BY customer_id, notice_id
)
SELECT customer_id, count(*) AS notices, max(balance) AS balance,
       CAST(count(*) * max(balance) AS DECIMAL(28,2)) AS claimed,
       first(notice_id ORDER BY received_at, notice_id) AS first_notice_id
FROM claims GROUP BY customer_id HAVING count(*) > 1"""


def _filled(column: str) -> str:
    return f"CASE WHEN {column} IS NULL OR {column} IN ('', 'None', 'null') THEN 'S/N' ELSE {column} END"


PLAIN_LETTERS = "WITH " + _DECISION_ROWS + f""",
kept AS (
    SELECT *, {_filled("name")} AS shown_name, {_filled("tax_id")} AS given,
           {_DIGITS} AS raw_digits,
           'código ' || code || ', saldo ' ||
               translate(format('{{:,.2f}}', CAST(combined_balance AS DOUBLE)), ',.', '.,') AS said
    FROM decided
    QUALIFY row_number() OVER (PARTITION BY notice_id, name, tax_id ORDER BY party_seq) = 1
),
named AS (
    SELECT *, CASE WHEN given = 'S/N' THEN given ELSE raw_digits END AS digits FROM kept
),
labelled AS (
    SELECT *, shown_name || ' - ' || {_KIND} || ' n.º ' || CASE length(digits)
               WHEN 11 THEN regexp_replace(digits, '^(...)(...)(...)(..)$', '\\1.\\2.\\3-\\4')
               WHEN 14 THEN regexp_replace(digits, '^(..)(...)(...)(....)(..)$', '\\1.\\2.\\3/\\4-\\5')
               ELSE digits END AS label,
           count(*) OVER n AS parties, count(DISTINCT code) OVER n AS codes,
           bool_or(non_customer) OVER n AND bool_or(NOT non_customer) OVER n AS both_kinds
    FROM named WINDOW n AS (PARTITION BY notice_id)
),
placed AS (
    SELECT *, CASE WHEN parties = 1 THEN 'single' WHEN codes = 1 THEN 'same_code'
                   WHEN both_kinds THEN 'mixed_customers' ELSE 'different_codes' END AS layout
    FROM labelled
),
listed AS (
    SELECT *, layout = 'mixed_customers' AND non_customer AS apart,
           row_number() OVER (PARTITION BY notice_id, layout = 'mixed_customers' AND non_customer
                              ORDER BY party_seq) AS place
    FROM placed
)
SELECT notice_id,
       'CR-' || first({_filled("case_no")}) || '-' || first(notice_type) AS letter_name, first(layout) AS layout,
       first(shown_name ORDER BY party_seq) FILTER (NOT apart) AS lead_name,
       string_agg(CASE WHEN place = 1 THEN said ELSE 'Sobre ' || label || ': ' || said END, chr(10) || chr(10)
                  ORDER BY party_seq) FILTER (NOT apart)
           || coalesce(chr(10) || chr(10) || 'Sem cadastro: ' ||
                       string_agg(label, ' e ' ORDER BY party_seq) FILTER (apart), '') AS body
FROM listed GROUP BY notice_id"""
