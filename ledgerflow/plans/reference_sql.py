"""Reference SQL (DuckDB dialect) that states what the core jobs return.

Each constant is a full query over views named after the stored tables
(``wallet_raw``, ``blocked_event_ids``, ...). The tests run them in DuckDB
and compare with the Spark jobs. They restate the rules in plain SQL, so a
reader can check the DataFrame code against them; they are not used by it.

DuckDB reads JSON numbers as doubles, so amounts are taken from the number
as written in the payload (the raw table stores one key per object).
"""

from __future__ import annotations

FIXED_COMPUTED_AT = "(SELECT max(loaded_at) FROM wallet_raw)"

TYPED_WITH_REJECTS = r"""
SELECT *,
  CASE
    WHEN NOT is_object THEN 'NOT_AN_OBJECT'
    WHEN amount_text IS NOT NULL AND amount IS NULL THEN 'BAD_AMOUNT'
    WHEN time_text IS NOT NULL AND transaction_at IS NULL THEN 'BAD_TIME'
  END AS reject_reason
FROM (
  SELECT *,
    TRY_CAST(amount_text AS DECIMAL(18,2)) AS amount,
    TRY_CAST(regexp_replace(time_text, '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP)
      AS transaction_at
  FROM (
    SELECT file_name, line_no, raw_payload, loaded_at,
      coalesce(json_valid(raw_payload) AND json_type(raw_payload) = 'OBJECT', false) AS is_object,
      substr(json_extract_string(raw_payload, '$.event_id'), 1, 50) AS transaction_id,
      substr(json_extract_string(raw_payload, '$.account_id'), 1, 50) AS account_id,
      substr(json_extract_string(raw_payload, '$.customer_id'), 1, 50) AS customer_id,
      substr(json_extract_string(raw_payload, '$.txn_type'), 1, 20) AS transaction_type,
      CASE json_type(raw_payload, '$.amount')
        WHEN 'VARCHAR' THEN json_extract_string(raw_payload, '$.amount')
        WHEN 'NULL' THEN NULL
        WHEN 'BIGINT' THEN regexp_extract(raw_payload, '"amount":\s*(-?[0-9][0-9.eE+-]*)', 1)
        WHEN 'UBIGINT' THEN regexp_extract(raw_payload, '"amount":\s*(-?[0-9][0-9.eE+-]*)', 1)
        WHEN 'DOUBLE' THEN regexp_extract(raw_payload, '"amount":\s*(-?[0-9][0-9.eE+-]*)', 1)
        ELSE json_extract_string(raw_payload, '$.amount')
      END AS amount_text,
      substr(json_extract_string(raw_payload, '$.direction'), 1, 10) AS direction,
      substr(json_extract_string(raw_payload, '$.ref_txn_id'), 1, 50) AS reference_transaction_id,
      substr(json_extract_string(raw_payload, '$.transfer_id'), 1, 50) AS transfer_id,
      json_extract_string(raw_payload, '$.event_time') AS time_text
    FROM wallet_raw
  )
)
"""

PARSE_EVENTS = f"""
SELECT transaction_id, account_id, customer_id, transaction_type, amount, direction,
       reference_transaction_id, transfer_id, transaction_at, loaded_at, file_name, line_no
FROM ({TYPED_WITH_REJECTS}) WHERE reject_reason IS NULL
"""

OCCURRENCE_RANK = f"""
SELECT transaction_id, file_name, line_no, transaction_at, loaded_at,
  CAST(row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_at ASC NULLS LAST,
       loaded_at ASC NULLS LAST, file_name, line_no) AS BIGINT) AS occurrence_rank,
  CAST(count(*) OVER (PARTITION BY transaction_id) AS BIGINT) AS total_occurrences
FROM ({PARSE_EVENTS})
"""

_SILVER_BODY = f"""
SELECT transaction_id, account_id, customer_id, transaction_type, amount, direction,
  reference_transaction_id, transfer_id, transaction_at, loaded_at,
  error_code = 'CLEAN' AS is_valid, error_code, file_name, line_no
FROM (
  SELECT *,
    CASE
      WHEN coalesce(transaction_id IN (SELECT event_id FROM blocked_event_ids
                                       WHERE event_id IS NOT NULL), false)
           OR occurrence_rank > 1 THEN 'DUP_TXN'
      WHEN amount <= 0 THEN 'NEG_AMOUNT'
      WHEN account_id IS NULL OR customer_id IS NULL THEN 'ORPHANED_TXN'
      ELSE 'CLEAN'
    END AS error_code
  FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_at ASC NULLS LAST,
              loaded_at ASC NULLS LAST, file_name, line_no) AS occurrence_rank
    FROM ({PARSE_EVENTS})
  )
)
"""

SILVER_TRANSACTIONS = _SILVER_BODY

VALID_TRANSACTIONS = f"""
SELECT transaction_id, account_id, customer_id, transaction_type, amount, direction,
       reference_transaction_id, transfer_id, transaction_at, loaded_at, file_name, line_no
FROM ({_SILVER_BODY}) WHERE is_valid
"""

LEDGER_ENTRIES = f"""
SELECT transaction_id AS entry_id, transaction_id, account_id,
  CAST(CASE WHEN direction = 'CREDIT' THEN amount WHEN direction = 'DEBIT' THEN -amount
       ELSE 0 END AS DECIMAL(18,2)) AS amount,
  direction, transfer_id, transaction_at AS event_time
FROM ({VALID_TRANSACTIONS})
"""

DAILY_NET_CHANGE = f"""
SELECT account_id, CAST(event_time AS DATE) AS snapshot_date,
       CAST(sum(amount) AS DECIMAL(38,2)) AS daily_net_change
FROM ({LEDGER_ENTRIES}) GROUP BY ALL
"""

BALANCE_SNAPSHOTS = f"""
SELECT account_id || '_' || coalesce(strftime(snapshot_date, '%Y-%m-%d'), '') AS snapshot_id,
  account_id, snapshot_date,
  CAST(sum(daily_net_change) OVER (PARTITION BY account_id ORDER BY snapshot_date ASC NULLS LAST
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS end_of_day_balance,
  CAST({FIXED_COMPUTED_AT} AS TIMESTAMP) AS computed_at
FROM ({DAILY_NET_CHANGE})
"""

TRANSFER_LEGS = f"""
SELECT CASE direction WHEN 'DEBIT' THEN 'debit' ELSE 'credit' END AS leg,
  transfer_id, transaction_id, account_id, customer_id, amount, transaction_at
FROM ({VALID_TRANSACTIONS})
WHERE transaction_type = 'TRANSFER' AND direction IN ('DEBIT', 'CREDIT')
"""

TRANSFER_RECONCILIATION = f"""
WITH legs AS ({TRANSFER_LEGS}),
d AS (SELECT * FROM legs WHERE leg = 'debit'),
c AS (SELECT * FROM legs WHERE leg = 'credit')
SELECT d.transfer_id, d.account_id AS sender_account, d.customer_id AS sender_customer,
  c.account_id AS receiver_account, c.customer_id AS receiver_customer,
  d.amount AS debit_amount, c.amount AS credit_amount,
  CAST(d.amount - c.amount AS DECIMAL(19,2)) AS balance_difference,
  CASE WHEN c.leg IS NULL THEN 'MISSING_CREDIT_SIDE'
       WHEN d.amount = c.amount THEN 'BALANCED' ELSE 'DISCREPANCY' END AS audit_status,
  d.transaction_at AS transfer_at
FROM d LEFT JOIN c ON d.transfer_id = c.transfer_id
"""

DAILY_SUMMARY = f"""
SELECT CAST(transaction_at AS DATE) AS report_date, transaction_type, direction,
  CAST(count(transaction_id) AS BIGINT) AS total_transactions,
  CAST(sum(amount) AS DECIMAL(38,2)) AS total_financial_volume,
  CASE WHEN count(amount) > 0 THEN CAST(
    CAST((2 * CAST(sum(CAST(amount AS DECIMAL(38,2)) * 100) AS HUGEINT) + count(amount)) // (2 * count(amount)) AS DECIMAL(38,0))
    / 100 AS DECIMAL(18,2)) END AS avg_transaction_value,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_active_customers
FROM ({VALID_TRANSACTIONS}) GROUP BY ALL
"""

SILVER_ALL = _SILVER_BODY

QUARANTINE = f"""
SELECT transaction_id, error_code, 'CRITICAL' AS severity,
  CASE error_code WHEN 'DUP_TXN' THEN 'EXCLUDE_FROM_LEDGER'
    WHEN 'NEG_AMOUNT' THEN 'FLAG_INVALID_AMOUNT' WHEN 'ORPHANED_TXN' THEN 'ALERT_ORPHAN' END AS action,
  file_name, line_no, loaded_at
FROM ({_SILVER_BODY}) WHERE NOT is_valid
"""

CHECK_UNIQUE = f"""
SELECT transaction_id AS value, CAST(count(*) AS BIGINT) AS n
FROM ({_SILVER_BODY}) WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

CHECK_NOT_NULL = f"""
WITH s AS ({_SILVER_BODY}), r AS ({TRANSFER_RECONCILIATION})
SELECT 'silver_transactions' AS table_name, 'transaction_id' AS column_name,
       CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS failures FROM s
UNION ALL
SELECT 'silver_transactions', 'amount', CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) FROM s
UNION ALL
SELECT 'transfer_reconciliation', 'transfer_id',
       CAST(count(*) FILTER (WHERE transfer_id IS NULL) AS BIGINT) FROM r
"""

DATA_QUALITY_TESTS = f"""
WITH s AS ({_SILVER_BODY}), r AS ({TRANSFER_RECONCILIATION}),
t AS (
  SELECT 'unique_silver_transaction_id' AS test_name, CAST(count(*) AS BIGINT) AS failures
  FROM (SELECT transaction_id FROM s WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'not_null_silver_transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM s
  UNION ALL SELECT 'not_null_silver_amount', count(*) FILTER (WHERE amount IS NULL) FROM s
  UNION ALL SELECT 'not_null_reconciliation_transfer_id', count(*) FILTER (WHERE transfer_id IS NULL) FROM r
)
SELECT test_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM t
"""

BALANCE_AS_OF = f"""
SELECT account_id, CAST(sum(amount) AS DECIMAL(38,2)) AS current_balance
FROM ({LEDGER_ENTRIES}) WHERE event_time <= TIMESTAMP '2026-03-01 00:00:00' GROUP BY 1
"""

DAILY_RECONCILIATION = f"""
SELECT recon_date, total_debit, total_credit, unresolved_difference, invalid_txns_count,
  CASE WHEN unresolved_difference = 0 THEN 'PASS' ELSE 'FAILED' END AS recon_status,
  transfer_difference,
  CASE WHEN transfer_difference = 0 THEN 'PASS' ELSE 'FAILED' END AS transfer_status
FROM (
  SELECT CAST(transaction_at AS DATE) AS recon_date,
    CAST(coalesce(sum(amount) FILTER (WHERE is_valid AND direction = 'DEBIT'), 0) AS DECIMAL(38,2)) AS total_debit,
    CAST(coalesce(sum(amount) FILTER (WHERE is_valid AND direction = 'CREDIT'), 0) AS DECIMAL(38,2)) AS total_credit,
    CAST(coalesce(sum(amount) FILTER (WHERE is_valid AND direction = 'CREDIT'), 0)
       - coalesce(sum(amount) FILTER (WHERE is_valid AND direction = 'DEBIT'), 0) AS DECIMAL(38,2))
       AS unresolved_difference,
    CAST(count(*) FILTER (WHERE NOT is_valid) AS BIGINT) AS invalid_txns_count,
    CAST(coalesce(sum(amount) FILTER (WHERE is_valid AND transaction_type = 'TRANSFER' AND direction = 'CREDIT'), 0)
       - coalesce(sum(amount) FILTER (WHERE is_valid AND transaction_type = 'TRANSFER' AND direction = 'DEBIT'), 0)
       AS DECIMAL(38,2)) AS transfer_difference
  FROM ({_SILVER_BODY}) GROUP BY 1
)
"""

NEGATIVE_BALANCE_DAILY = f"""
SELECT account_id, snapshot_date, end_of_day_balance AS balance, 'BAL_NEGATIVE' AS error_code
FROM ({BALANCE_SNAPSHOTS}) WHERE end_of_day_balance < 0
"""

NEGATIVE_BALANCE_INTRADAY = f"""
SELECT account_id, event_time, balance, 'BAL_NEGATIVE' AS error_code FROM (
  SELECT account_id, event_time,
    CAST(sum(net) OVER (PARTITION BY account_id ORDER BY event_time
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS balance
  FROM (SELECT account_id, event_time, sum(amount) AS net FROM ({LEDGER_ENTRIES})
        WHERE event_time IS NOT NULL GROUP BY 1, 2)
) WHERE balance < 0
"""

REFUND_LINKAGE = f"""
WITH v AS ({VALID_TRANSACTIONS}),
j AS (
  SELECT r.transaction_id, r.reference_transaction_id, r.amount AS ra, r.transaction_at AS rt,
         p.transaction_id AS pid, p.transaction_type AS pt, p.amount AS pa, p.transaction_at AS pat
  FROM (SELECT * FROM v WHERE transaction_type = 'REFUND') r
  LEFT JOIN (SELECT * FROM v WHERE transaction_id IS NOT NULL) p
    ON r.reference_transaction_id = p.transaction_id
)
SELECT transaction_id, reference_transaction_id,
  CASE WHEN reference_transaction_id IS NULL THEN 'NO_REFERENCE'
       WHEN pid IS NULL THEN 'NOT_FOUND'
       WHEN pt IS DISTINCT FROM 'PURCHASE' THEN 'NOT_PURCHASE'
       WHEN coalesce(rt < pat, false) THEN 'BEFORE_PURCHASE'
       WHEN coalesce(ra > pa, false) THEN 'EXCEEDS_PURCHASE'
       ELSE 'OK' END AS refund_status,
  CASE WHEN pid IS NOT NULL AND pt = 'PURCHASE' THEN CAST(sum(ra) OVER (
       PARTITION BY pid, pt = 'PURCHASE' ORDER BY rt ASC NULLS LAST, transaction_id ASC NULLS LAST
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) END AS refunded_to_date
FROM j
"""

TRANSFER_INTEGRITY = f"""
SELECT transfer_id, debit_legs, credit_legs, other_legs, net,
  CASE WHEN debit_legs = 1 AND credit_legs = 1 AND other_legs = 0 AND coalesce(net = 0, false)
       THEN 'PASS' ELSE 'FAILED' END AS status
FROM (
  SELECT transfer_id,
    CAST(count(*) FILTER (WHERE direction = 'DEBIT') AS BIGINT) AS debit_legs,
    CAST(count(*) FILTER (WHERE direction = 'CREDIT') AS BIGINT) AS credit_legs,
    CAST(count(*) FILTER (WHERE direction IS NULL OR direction NOT IN ('DEBIT', 'CREDIT')) AS BIGINT)
      AS other_legs,
    CAST(sum(amount) AS DECIMAL(38,2)) AS net
  FROM ({LEDGER_ENTRIES}) WHERE transfer_id IS NOT NULL GROUP BY 1
)
"""

TEMPORAL_CHECK = f"""
SELECT transaction_id, transaction_at, loaded_at,
  CAST(CASE WHEN transaction_at IS NOT NULL AND loaded_at IS NOT NULL THEN
    trunc((epoch_us(loaded_at) - epoch_us(transaction_at)) / 1000000.0) END AS BIGINT) AS lag_seconds,
  CASE WHEN transaction_at IS NULL OR loaded_at IS NULL THEN 'MISSING_TIME'
       WHEN loaded_at < transaction_at THEN 'LOADED_BEFORE_EVENT' END AS violation
FROM ({VALID_TRANSACTIONS})
"""

ACCOUNT_REFERENCE = f"""
SELECT v.transaction_id, v.account_id, v.customer_id,
  CASE WHEN v.account_id IN (SELECT account_id FROM account_registry WHERE account_id IS NOT NULL)
       THEN 'CUSTOMER_MISMATCH' ELSE 'UNKNOWN_ACCOUNT' END AS reason
FROM ({VALID_TRANSACTIONS}) v
WHERE NOT EXISTS (SELECT 1 FROM account_registry a
                  WHERE a.account_id = v.account_id AND a.customer_id = v.customer_id)
"""

ACCOUNT_LIFECYCLE_CHECK = f"""
SELECT * FROM (
  SELECT v.transaction_id, v.account_id, v.transaction_at, a.opened_at, a.closed_at,
    CASE WHEN v.transaction_at < a.opened_at THEN 'BEFORE_OPEN'
         WHEN a.closed_at IS NOT NULL AND v.transaction_at > a.closed_at THEN 'AFTER_CLOSE' END AS violation
  FROM ({VALID_TRANSACTIONS}) v JOIN account_registry a ON v.account_id = a.account_id
  WHERE v.transaction_at IS NOT NULL
) WHERE violation IS NOT NULL
"""

ACCOUNT_OWNERSHIP = f"""
SELECT customer_id, CAST(count(DISTINCT account_id) AS BIGINT) AS accounts
FROM ({VALID_TRANSACTIONS}) WHERE customer_id IS NOT NULL AND account_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT account_id) > 1
"""

ADJUSTMENT_AUDIT = f"""
SELECT transaction_id, file_name, line_no, has_admin, has_reason,
       NOT (has_admin AND has_reason) AS violation
FROM (
  SELECT *,
    coalesce(length(trim(json_extract_string(raw_payload, '$.admin_id'), ' \t\n\r')) > 0, false)
      AS has_admin,
    coalesce(length(trim(json_extract_string(raw_payload, '$.audit_reason'), ' \t\n\r')) > 0, false)
      AS has_reason,
    CASE
      WHEN coalesce(transaction_id IN (SELECT event_id FROM blocked_event_ids
                                       WHERE event_id IS NOT NULL), false)
           OR row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_at ASC NULLS LAST,
              loaded_at ASC NULLS LAST, file_name, line_no) > 1 THEN 'DUP_TXN'
      WHEN amount <= 0 THEN 'NEG_AMOUNT'
      WHEN account_id IS NULL OR customer_id IS NULL THEN 'ORPHANED_TXN'
      ELSE 'CLEAN'
    END AS error_code
  FROM ({TYPED_WITH_REJECTS}) WHERE reject_reason IS NULL
)
WHERE error_code = 'CLEAN' AND transaction_type = 'ADJUSTMENT'
"""

DIRECTION_RULES = f"""
SELECT * FROM (
  SELECT transaction_id, file_name, line_no, transaction_type, direction,
    CASE WHEN transaction_type IS NULL
              OR transaction_type NOT IN ('TOPUP', 'PURCHASE', 'REFUND', 'TRANSFER', 'ADJUSTMENT')
           THEN 'UNKNOWN_TYPE'
         WHEN direction IS NULL OR direction NOT IN ('CREDIT', 'DEBIT') THEN 'UNKNOWN_DIRECTION'
         WHEN transaction_type IN ('TOPUP', 'REFUND') AND direction <> 'CREDIT' THEN 'WRONG_DIRECTION'
         WHEN transaction_type = 'PURCHASE' AND direction <> 'DEBIT' THEN 'WRONG_DIRECTION'
    END AS violation
  FROM ({_SILVER_BODY})
) WHERE violation IS NOT NULL
"""

REQUIRED_FIELDS = f"""
WITH s AS ({_SILVER_BODY})
SELECT file_name, line_no, transaction_id, 'transaction_id' AS field FROM s WHERE transaction_id IS NULL
UNION ALL SELECT file_name, line_no, transaction_id, 'account_id' FROM s WHERE account_id IS NULL
UNION ALL SELECT file_name, line_no, transaction_id, 'customer_id' FROM s WHERE customer_id IS NULL
UNION ALL SELECT file_name, line_no, transaction_id, 'amount' FROM s WHERE amount IS NULL
UNION ALL SELECT file_name, line_no, transaction_id, 'direction' FROM s WHERE direction IS NULL
UNION ALL SELECT file_name, line_no, transaction_id, 'transaction_at' FROM s WHERE transaction_at IS NULL
"""

UNSIGNED_LEDGER = f"""
SELECT entry_id, account_id, direction, CAST(abs(amount) AS DECIMAL(18,2)) AS amount,
       amount AS signed_amount, event_time
FROM ({LEDGER_ENTRIES})
"""

REPLAY_CONFLICTS = f"""
SELECT transaction_id, copies, distinct_versions, accounts, distinct_versions > 1 AS conflicting
FROM (
  SELECT transaction_id, CAST(count(*) AS BIGINT) AS copies,
    CAST(count(DISTINCT struct_pack(a := account_id, c := customer_id, t := transaction_type,
         m := amount, d := direction, w := transaction_at)) AS BIGINT) AS distinct_versions,
    CAST(count(DISTINCT account_id) AS BIGINT) AS accounts
  FROM ({PARSE_EVENTS})
  WHERE transaction_id IS NOT NULL
    AND transaction_id NOT IN (SELECT event_id FROM blocked_event_ids WHERE event_id IS NOT NULL)
  GROUP BY 1 HAVING count(*) > 1
)
"""

LATE_ARRIVAL_PROFILE = f"""
SELECT CAST(transaction_at AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE loaded_at < transaction_at) AS BIGINT) AS loaded_before_event,
  CAST(count(*) FILTER (WHERE loaded_at - transaction_at > INTERVAL 24 HOURS) AS BIGINT) AS late_over_day,
  CAST(max(trunc((epoch_us(loaded_at) - epoch_us(transaction_at)) / 1000000.0)) AS BIGINT)
    AS max_delay_seconds
FROM ({VALID_TRANSACTIONS}) WHERE transaction_at IS NOT NULL AND loaded_at IS NOT NULL GROUP BY 1
"""

FILE_QUALITY = f"""
WITH r AS (SELECT file_name, CAST(count(*) AS BIGINT) AS rows FROM wallet_raw GROUP BY 1),
q AS (SELECT file_name, count(*) AS n FROM ({TYPED_WITH_REJECTS}) WHERE reject_reason IS NOT NULL GROUP BY 1),
s AS (SELECT file_name,
        count(*) FILTER (WHERE error_code = 'CLEAN') AS clean,
        count(*) FILTER (WHERE error_code = 'DUP_TXN') AS dup_txn,
        count(*) FILTER (WHERE error_code = 'NEG_AMOUNT') AS neg_amount,
        count(*) FILTER (WHERE error_code = 'ORPHANED_TXN') AS orphaned_txn
      FROM ({_SILVER_BODY}) GROUP BY 1)
SELECT r.file_name, r.rows, CAST(coalesce(q.n, 0) AS BIGINT) AS quarantined,
  CAST(coalesce(s.clean, 0) AS BIGINT) AS clean, CAST(coalesce(s.dup_txn, 0) AS BIGINT) AS dup_txn,
  CAST(coalesce(s.neg_amount, 0) AS BIGINT) AS neg_amount,
  CAST(coalesce(s.orphaned_txn, 0) AS BIGINT) AS orphaned_txn
FROM r LEFT JOIN q USING (file_name) LEFT JOIN s USING (file_name)
"""

BI_OVERVIEW = f"""
SELECT CAST(grouping(report_date, transaction_type) AS INTEGER) AS grouping_level, report_date,
  transaction_type, CAST(count(*) AS BIGINT) AS transactions,
  CAST(sum(amount) AS DECIMAL(38,2)) AS volume
FROM (SELECT CAST(transaction_at AS DATE) AS report_date, transaction_type, amount
      FROM ({VALID_TRANSACTIONS}))
GROUP BY CUBE (report_date, transaction_type)
"""

BI_QUALITY = f"""
SELECT report_date, error_code, rows,
  CAST(rows AS DOUBLE) / sum(rows) OVER (PARTITION BY report_date) AS share
FROM (SELECT CAST(transaction_at AS DATE) AS report_date, error_code, CAST(count(*) AS BIGINT) AS rows
      FROM ({_SILVER_BODY}) GROUP BY 1, 2)
"""

BI_LEDGER_MOVEMENT = f"""
SELECT day, debits, credits, net,
  CAST(sum(net) OVER (ORDER BY day ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS DECIMAL(38,2)) AS total_balance
FROM (
  SELECT CAST(event_time AS DATE) AS day,
    CAST(coalesce(sum(abs(amount)) FILTER (WHERE direction = 'DEBIT'), 0) AS DECIMAL(38,2)) AS debits,
    CAST(coalesce(sum(amount) FILTER (WHERE direction = 'CREDIT'), 0) AS DECIMAL(38,2)) AS credits,
    CAST(sum(amount) AS DECIMAL(38,2)) AS net
  FROM ({LEDGER_ENTRIES}) GROUP BY 1
)
"""

BI_RECONCILIATION = f"""
SELECT CAST(transfer_at AS DATE) AS day, audit_status, CAST(count(*) AS BIGINT) AS transfers,
       CAST(sum(balance_difference) AS DECIMAL(38,2)) AS difference
FROM ({TRANSFER_RECONCILIATION}) GROUP BY 1, 2
"""

ACCOUNT_ACTIVITY = f"""
SELECT account_id, min(event_time) AS first_event, max(event_time) AS last_event,
  CAST(count(*) AS BIGINT) AS entries,
  CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(38,2)) AS credits,
  CAST(coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(38,2)) AS debits,
  CAST(sum(amount) AS DECIMAL(38,2)) AS balance
FROM ({LEDGER_ENTRIES}) GROUP BY 1
"""

CUSTOMER_BALANCES = f"""
SELECT customer_id, CAST(count(DISTINCT account_id) AS BIGINT) AS accounts,
  CAST(sum(CASE WHEN direction = 'CREDIT' THEN amount WHEN direction = 'DEBIT' THEN -amount
           ELSE 0 END) AS DECIMAL(38,2)) AS balance
FROM ({VALID_TRANSACTIONS}) WHERE customer_id IS NOT NULL GROUP BY 1
"""

DENSE_DAILY_BALANCES = f"""
WITH s AS (SELECT * FROM ({BALANCE_SNAPSHOTS}) WHERE snapshot_date IS NOT NULL),
days AS (
  SELECT account_id, CAST(unnest(generate_series(min(snapshot_date),
         (SELECT max(snapshot_date) FROM s), INTERVAL 1 DAY)) AS DATE) AS balance_date
  FROM s GROUP BY 1
)
SELECT d.account_id, d.balance_date,
  CAST(last_value(s.end_of_day_balance IGNORE NULLS) OVER (PARTITION BY d.account_id
       ORDER BY d.balance_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
    AS balance,
  s.account_id IS NOT NULL AS is_active
FROM days d LEFT JOIN s ON d.account_id = s.account_id AND d.balance_date = s.snapshot_date
"""

MONTHLY_STATEMENTS = f"""
SELECT account_id, month, opening_balance, credits, debits,
  CAST(opening_balance + credits - debits AS DECIMAL(38,2)) AS closing_balance
FROM (
  SELECT account_id, month, credits, debits,
    CAST(coalesce(sum(credits - debits) OVER (PARTITION BY account_id ORDER BY month
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DECIMAL(38,2)) AS opening_balance
  FROM (
    SELECT account_id, CAST(date_trunc('month', event_time) AS DATE) AS month,
      CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(38,2)) AS credits,
      CAST(coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(38,2)) AS debits
    FROM ({LEDGER_ENTRIES}) WHERE event_time IS NOT NULL GROUP BY 1, 2
  )
)
"""

TOP_ACCOUNTS_BY_VOLUME = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY volume DESC NULLS LAST, account_id ASC) AS INTEGER) AS rank,
         account_id, volume, transactions
  FROM (SELECT account_id, CAST(sum(amount) AS DECIMAL(38,2)) AS volume,
               CAST(count(*) AS BIGINT) AS transactions
        FROM ({VALID_TRANSACTIONS}) WHERE account_id IS NOT NULL GROUP BY 1)
) WHERE rank <= 100
"""

TRANSFER_NETWORK_COMPONENTS = None  # iterative; checked by a brute-force test instead

LANDING_SCAN = r"""
SELECT object_key AS file_name, CAST(row_number() OVER (PARTITION BY object_key ORDER BY pos) AS BIGINT)
         AS line_no, line
FROM (
  SELECT object_key, generate_subscripts(parts, 1) AS pos, unnest(parts) AS line FROM (
    SELECT object_key, list_transform(string_split(body, chr(10)),
           lambda x: regexp_replace(x, chr(13) || '$', '')) AS parts
    FROM landing_files WHERE contains(object_key, 'wallet-transactions') AND suffix(object_key, '.json')
  )
) WHERE line <> ''
"""

MALFORMED_LINES = f"""
SELECT file_name, line_no, line FROM ({LANDING_SCAN}) WHERE NOT coalesce(json_valid(line), false)
"""

INGESTION_LOG_REBUILD = """
SELECT file_name, min(loaded_at) AS processed_at FROM wallet_raw GROUP BY 1
"""

UNSEEN_FILES = r"""
SELECT object_key, last_modified,
  CAST(len(list_filter(list_transform(string_split(body, chr(10)),
       lambda x: regexp_replace(x, chr(13) || '$', '')), lambda x: x <> '')) AS BIGINT) AS line_count
FROM landing_files
WHERE contains(object_key, 'wallet-transactions') AND suffix(object_key, '.json')
  AND object_key NOT IN (SELECT file_name FROM ingestion_log)
"""

LANDING_FILE_STATS = r"""
SELECT landing_date, CAST(count(*) AS BIGINT) AS objects,
  CAST(count(*) FILTER (WHERE is_data) AS BIGINT) AS data_files,
  CAST(coalesce(sum(n) FILTER (WHERE is_data), 0) AS BIGINT) AS lines,
  CAST(sum(size_bytes) AS BIGINT) AS bytes,
  CAST(max(n) FILTER (WHERE is_data) AS BIGINT) AS max_lines_per_file
FROM (
  SELECT TRY_CAST(nullif(regexp_replace(regexp_extract(object_key,
           'year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})', 0),
           'year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})', '\1-\2-\3'), '') AS DATE) AS landing_date,
    contains(object_key, 'wallet-transactions') AND suffix(object_key, '.json') AS is_data,
    len(list_filter(list_transform(string_split(body, chr(10)),
        lambda x: regexp_replace(x, chr(13) || '$', '')), lambda x: x <> '')) AS n,
    size_bytes
  FROM landing_files
) GROUP BY 1
"""

EVENT_DECODE = """
SELECT kafka_partition, kafka_offset, record_key AS key, record_value AS payload, record_ts
FROM topic_records
"""

ASSIGN_DIRECTION = """
SELECT request_id, txn_type,
  coalesce(direction, CASE WHEN txn_type IN ('TOPUP', 'REFUND') THEN 'CREDIT' ELSE 'DEBIT' END)
    AS direction
FROM wallet_requests
"""

EXPAND_TRANSFERS = """
SELECT request_id, 'debit' AS leg, request_id AS event_id, account_id, customer_id,
       'DEBIT' AS direction, amount, transfer_id, requested_at
FROM wallet_requests WHERE txn_type = 'TRANSFER'
UNION ALL
SELECT request_id, 'credit', request_id || '_CR', receiver_account_id, receiver_customer_id,
       'CREDIT', amount, transfer_id, requested_at
FROM wallet_requests WHERE txn_type = 'TRANSFER'
"""

TOPIC_PARTITION_STATS = """
SELECT kafka_partition, CAST(count(*) AS BIGINT) AS records,
  CAST(count(*) FILTER (WHERE record_value IS NULL) AS BIGINT) AS tombstones,
  CAST(count(*) FILTER (WHERE record_key IS NULL) AS BIGINT) AS null_keys,
  min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
  CAST(max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS BIGINT) AS offset_gaps,
  min(record_ts) AS first_ts, max(record_ts) AS last_ts
FROM topic_records GROUP BY 1
"""

STREAMING_ARRIVAL_COUNTS = """
SELECT date_trunc('hour', record_ts) AS window_start, CAST(count(*) AS BIGINT) AS records,
  CAST(count(DISTINCT record_key) AS BIGINT) AS distinct_keys, max(kafka_offset) AS max_offset
FROM topic_records GROUP BY 1
"""

# Raw rows loaded before the default cutoff: seven days before the latest load.
_CUTOFF = "((SELECT max(loaded_at) FROM wallet_raw) - INTERVAL 7 DAY)"
_RAW_SCAN = "    FROM wallet_raw\n  )\n)"


def _before_cutoff(query: str) -> str:
    """The same query over the raw rows loaded before the cutoff."""
    assert query.count(_RAW_SCAN) >= 1
    return query.replace(
        _RAW_SCAN, f"    FROM (SELECT * FROM wallet_raw WHERE loaded_at < {_CUTOFF})\n  )\n)")


_SNAPSHOT_PAIRS = f"""
SELECT coalesce(b.account_id, a.account_id) AS account_id,
  CASE WHEN b.account_id IS NOT NULL THEN b.snapshot_date ELSE a.snapshot_date END AS snapshot_date,
  b.end_of_day_balance AS before_balance, a.end_of_day_balance AS after_balance
FROM ({_before_cutoff(BALANCE_SNAPSHOTS)}) b
FULL OUTER JOIN ({BALANCE_SNAPSHOTS}) a
  ON b.account_id = a.account_id AND b.snapshot_date IS NOT DISTINCT FROM a.snapshot_date
"""

LATE_EVENT_RESTATEMENT = f"""
SELECT * FROM ({_SNAPSHOT_PAIRS}) WHERE before_balance IS DISTINCT FROM after_balance
"""

SNAPSHOT_REPLAY = f"""
SELECT account_id, snapshot_date, before_balance AS stored_balance,
  after_balance AS replayed_balance, before_balance IS NOT DISTINCT FROM after_balance AS matches
FROM ({_SNAPSHOT_PAIRS})
"""

LEDGER_IMMUTABILITY = f"""
WITH old AS ({_before_cutoff(LEDGER_ENTRIES)}), new AS ({LEDGER_ENTRIES}),
gone AS (SELECT * FROM old EXCEPT ALL SELECT * FROM new)
SELECT g.*, CASE WHEN EXISTS (SELECT 1 FROM new n WHERE n.entry_id IS NOT DISTINCT FROM g.entry_id)
                 THEN 'CHANGED' ELSE 'REMOVED' END AS change
FROM gone g
"""

INCREMENTAL_SNAPSHOTS = BALANCE_SNAPSHOTS

FULL_REFRESH = f"""
SELECT 'silver_transactions' AS table_name, CAST(count(*) AS BIGINT) AS row_count
FROM ({_SILVER_BODY})
UNION ALL SELECT 'ledger_entries', count(*) FROM ({LEDGER_ENTRIES})
UNION ALL SELECT 'balance_snapshots', count(*) FROM ({BALANCE_SNAPSHOTS})
UNION ALL SELECT 'transfer_reconciliation', count(*) FROM ({TRANSFER_RECONCILIATION})
UNION ALL SELECT 'daily_summary', count(*) FROM ({DAILY_SUMMARY})
"""

_INGESTED_LINES = f"""
SELECT s.file_name, s.line_no, s.line AS raw_payload,
  (SELECT max(last_modified) FROM landing_files) AS loaded_at
FROM ({LANDING_SCAN}) s
WHERE s.file_name NOT IN (SELECT file_name FROM ingestion_log)
  AND coalesce(json_valid(s.line), false)
"""

INCREMENTAL_INGEST = _INGESTED_LINES

INGEST_RESTART = f"SELECT file_name, line_no, raw_payload FROM ({_INGESTED_LINES})"

STATUS_NORMALIZATION = f"""
SELECT file_name, line_no, raw_status,
  CASE WHEN raw_status IS NULL THEN 'SUCCESS'
       WHEN upper(regexp_replace(raw_status, '^\\s+|\\s+$', '', 'g')) IN ('SUCCESS', 'FAILED')
         THEN upper(regexp_replace(raw_status, '^\\s+|\\s+$', '', 'g')) END AS status
FROM (SELECT file_name, line_no, json_extract_string(raw_payload, '$.status') AS raw_status
      FROM ({TYPED_WITH_REJECTS}) WHERE reject_reason IS NULL)
"""


def _with_ingested(query: str) -> str:
    """The same query over the raw rows plus the lines one ingest run adds."""
    source = (f"    FROM (SELECT file_name, line_no, raw_payload, loaded_at FROM wallet_raw "
              f"UNION ALL SELECT * FROM ({_INGESTED_LINES}))\n  )\n)")
    return query.replace(_RAW_SCAN, source)


DAILY_BATCH_RUN = f"""
SELECT 'ingest' AS step, 'SUCCESS' AS status,
       CAST((SELECT count(*) FROM ({_INGESTED_LINES})) AS BIGINT) AS rows
UNION ALL SELECT 'refresh', 'SUCCESS',
       CAST((SELECT count(*) FROM ({_with_ingested(_SILVER_BODY)})) AS BIGINT)
UNION ALL SELECT 'tests', 'SUCCESS',
       CAST((SELECT count(*) FROM ({_with_ingested(DATA_QUALITY_TESTS)}) WHERE status = 'FAIL') AS BIGINT)
"""

PARSE_REJECTS = f"""
SELECT file_name, line_no, raw_payload, loaded_at, reject_reason
FROM ({TYPED_WITH_REJECTS}) WHERE reject_reason IS NOT NULL
"""

ACCOUNT_DAILY_TURNOVER = f"""
SELECT account_id, CAST(transaction_at AS DATE) AS activity_date,
  CAST(count(*) AS BIGINT) AS transactions, CAST(sum(amount) AS DECIMAL(38,2)) AS volume,
  CAST(coalesce(sum(amount) FILTER (WHERE direction = 'CREDIT'), 0) AS DECIMAL(38,2)) AS credited,
  CAST(coalesce(sum(amount) FILTER (WHERE direction = 'DEBIT'), 0) AS DECIMAL(38,2)) AS debited
FROM ({VALID_TRANSACTIONS}) WHERE account_id IS NOT NULL GROUP BY 1, 2
"""

BALANCE_AUDIT_TRAIL = f"""
SELECT account_id, row_number() OVER entries AS entry_no, transaction_id, transaction_type,
  transaction_at AS event_time, signed AS amount,
  CAST(sum(signed) OVER (entries ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS balance_after,
  file_name, line_no, loaded_at
FROM (
  SELECT *, CAST(CASE direction WHEN 'CREDIT' THEN amount WHEN 'DEBIT' THEN -amount ELSE 0 END
                 AS DECIMAL(18,2)) AS signed
  FROM ({VALID_TRANSACTIONS})
)
WINDOW entries AS (PARTITION BY account_id ORDER BY transaction_at ASC NULLS LAST, transaction_id ASC NULLS LAST)
"""

_JSON_TYPE = """CASE {0} WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
  WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END"""

PAYLOAD_SCHEMA_PROFILE = f"""
SELECT json_key, value_type, count(*) AS payloads, min(loaded_at) AS first_loaded_at,
  max(loaded_at) AS last_loaded_at
FROM (
  SELECT json_key, {_JSON_TYPE.format("json_type(raw_payload, '$.' || json_key)")} AS value_type, loaded_at
  FROM (SELECT *, unnest(json_keys(raw_payload)) AS json_key FROM wallet_raw WHERE json_valid(raw_payload))
  UNION ALL
  SELECT NULL, CASE WHEN json_valid(raw_payload) THEN {_JSON_TYPE.format("json_type(raw_payload)")} ELSE 'invalid' END,
    loaded_at
  FROM wallet_raw WHERE NOT json_valid(raw_payload) OR json_type(raw_payload) <> 'OBJECT'
) GROUP BY 1, 2
"""


def _event_ids(text: str, arrival: str, source: str) -> str:
    """The text event_id of each JSON object in a column."""
    return f"""SELECT json_extract_string({text}, '$.event_id') AS event_id, {arrival} AS arrival
    FROM {source} WHERE json_valid({text}) AND json_type({text}) = 'OBJECT' AND json_type({text}, '$.event_id') = 'VARCHAR'"""


DELIVERY_AUDIT = f"""
WITH sent AS ({_event_ids("record_value", "record_ts", "topic_records")}),
landed AS ({_event_ids("line", "NULL", f"({LANDING_SCAN})")}),
loaded AS ({_event_ids("raw_payload", "NULL", "wallet_raw")})
SELECT *, CASE WHEN in_raw > 0 THEN 'LOADED' WHEN in_landing > 0 THEN 'LANDED' ELSE 'MISSING' END AS status
FROM (
  SELECT event_id, count(*) AS in_topic,
    (SELECT count(*) FROM landed l WHERE l.event_id = s.event_id) AS in_landing,
    (SELECT count(*) FROM loaded r WHERE r.event_id = s.event_id) AS in_raw,
    min(arrival) AS first_arrival
  FROM sent s GROUP BY event_id
)
"""

# The ledger of every load day, each compared with the one before.
APPEND_ONLY_JOURNAL = f"""
WITH typed AS ({PARSE_EVENTS}),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS day_before
         FROM (SELECT DISTINCT CAST(loaded_at AS DATE) AS day FROM wallet_raw)),
ledgers AS (
  SELECT day, transaction_id, account_id,
    CAST(CASE direction WHEN 'CREDIT' THEN amount WHEN 'DEBIT' THEN -amount ELSE 0 END AS DECIMAL(18,2)) AS amount,
    direction, transfer_id, transaction_at AS event_time
  FROM (
    SELECT * FROM days JOIN typed ON CAST(loaded_at AS DATE) <= day
    QUALIFY row_number() OVER (PARTITION BY day, transaction_id ORDER BY transaction_at ASC NULLS LAST,
                               loaded_at, file_name, line_no) = 1
  )
  WHERE NOT coalesce(amount <= 0, false) AND account_id IS NOT NULL AND customer_id IS NOT NULL
    AND (transaction_id IS NULL OR transaction_id NOT IN (SELECT event_id FROM blocked_event_ids WHERE event_id IS NOT NULL))
),
pairs AS (
  SELECT d.day, n AS new, CASE WHEN o.day IS NOT NULL THEN o END AS old
  FROM days d JOIN ledgers n ON n.day = d.day
  LEFT JOIN ledgers o ON o.day = d.day_before AND o.transaction_id IS NOT DISTINCT FROM n.transaction_id
  UNION ALL
  SELECT d.day, NULL, o FROM days d JOIN ledgers o ON o.day = d.day_before
  WHERE NOT EXISTS (SELECT 1 FROM ledgers n WHERE n.day = d.day AND n.transaction_id IS NOT DISTINCT FROM o.transaction_id)
),
changes AS (
  SELECT * FROM pairs WHERE new IS NULL OR old IS NULL
    OR (new.account_id, new.amount, new.direction, new.transfer_id, new.event_time)
       IS DISTINCT FROM (old.account_id, old.amount, old.direction, old.transfer_id, old.event_time)
)
SELECT day AS booked_on, new.transaction_id AS transaction_id, 'POSTING' AS entry_kind, new.account_id AS account_id,
  new.amount AS amount, new.direction AS direction, new.transfer_id AS transfer_id, new.event_time AS event_time
FROM changes WHERE new IS NOT NULL
UNION ALL
SELECT day, old.transaction_id, 'REVERSAL', old.account_id, CAST(-old.amount AS DECIMAL(18,2)),
  CASE old.direction WHEN 'CREDIT' THEN 'DEBIT' WHEN 'DEBIT' THEN 'CREDIT' ELSE old.direction END,
  old.transfer_id, old.event_time
FROM changes WHERE old IS NOT NULL
"""

_TOPIC_AS_RAW = """SELECT 'wallet-transactions+' || kafka_partition || '+' || kafka_offset AS file_name, 1 AS line_no,
  record_value AS raw_payload, record_ts AS loaded_at FROM topic_records WHERE record_value IS NOT NULL"""


def _over(query: str, source: str) -> str:
    """The same query over other raw rows."""
    return query.replace(_RAW_SCAN, f"    FROM ({source})\n  )\n)")


_LOADED_AND_SENT = _over(
    LEDGER_ENTRIES, f"SELECT file_name, line_no, raw_payload, loaded_at FROM wallet_raw UNION ALL {_TOPIC_AS_RAW}")

LIVE_BALANCES = f"""
WITH stored AS (SELECT account_id, CAST(sum(amount) AS DECIMAL(38,2)) AS balance FROM ({LEDGER_ENTRIES}) GROUP BY 1),
live AS (SELECT account_id, CAST(sum(amount) AS DECIMAL(38,2)) AS balance FROM ({_LOADED_AND_SENT}) GROUP BY 1)
SELECT account_id, stored.balance AS stored_balance, live.balance AS live_balance
FROM stored FULL JOIN live USING (account_id)
"""

STREAM_TRANSFER_ALERTS = f"""
SELECT transfer_id, first_debit_at, first_credit_at,
  CASE WHEN first_debit_at IS NOT NULL AND first_credit_at IS NOT NULL THEN
         CASE WHEN abs(epoch_us(first_debit_at) - epoch_us(first_credit_at)) <= 600000000 THEN 'MATCHED' ELSE 'LATE' END
       WHEN (SELECT max(record_ts) FROM topic_records) - coalesce(first_debit_at, first_credit_at) <= INTERVAL 10 MINUTE
         THEN 'WAITING'
       WHEN first_debit_at IS NULL THEN 'MISSING_DEBIT' ELSE 'MISSING_CREDIT' END AS status
FROM (
  SELECT transfer_id, min(loaded_at) FILTER (WHERE direction = 'DEBIT') AS first_debit_at,
    min(loaded_at) FILTER (WHERE direction = 'CREDIT') AS first_credit_at
  FROM ({_over(PARSE_EVENTS, _TOPIC_AS_RAW)})
  WHERE transaction_type = 'TRANSFER' AND transfer_id IS NOT NULL AND direction IN ('DEBIT', 'CREDIT') AND amount > 0
    AND (transaction_id IS NULL OR transaction_id NOT IN (SELECT event_id FROM blocked_event_ids WHERE event_id IS NOT NULL))
  GROUP BY 1
)
"""

REQUESTS_TO_BALANCES = f"""
SELECT account_id, snapshot_date, CAST(sum(net) OVER (PARTITION BY account_id ORDER BY snapshot_date) AS DECIMAL(38,2))
  AS end_of_day_balance
FROM (
  SELECT account_id, CAST(requested_at AS DATE) AS snapshot_date,
    sum(CASE direction WHEN 'CREDIT' THEN amount WHEN 'DEBIT' THEN -amount ELSE 0 END) AS net
  FROM (
    SELECT event_id AS id, account_id, customer_id, direction, amount, requested_at FROM ({EXPAND_TRANSFERS})
    UNION ALL
    SELECT request_id, account_id, customer_id, d.direction, amount, requested_at
    FROM wallet_requests JOIN ({ASSIGN_DIRECTION}) d USING (request_id) WHERE wallet_requests.txn_type <> 'TRANSFER'
  )
  WHERE amount > 0 AND account_id IS NOT NULL AND customer_id IS NOT NULL
    AND id NOT IN (SELECT event_id FROM blocked_event_ids WHERE event_id IS NOT NULL)
  GROUP BY 1, 2
)
"""

INVARIANT_AUDIT = f"""
SELECT 'INVALID' AS rule, 'CRITICAL' AS severity, transaction_id AS subject, error_code AS detail FROM ({QUARANTINE})
UNION ALL SELECT 'BALANCE', 'HIGH', account_id, error_code FROM ({NEGATIVE_BALANCE_INTRADAY})
UNION ALL SELECT 'TIME', NULL, transaction_id, violation FROM ({TEMPORAL_CHECK}) WHERE violation IS NOT NULL
UNION ALL SELECT 'ACCOUNT', NULL, transaction_id, reason FROM ({ACCOUNT_REFERENCE})
UNION ALL SELECT 'LIFECYCLE', NULL, transaction_id, violation FROM ({ACCOUNT_LIFECYCLE_CHECK})
UNION ALL SELECT 'OWNERSHIP', NULL, customer_id, NULL FROM ({ACCOUNT_OWNERSHIP})
UNION ALL SELECT 'DIRECTION', NULL, transaction_id, violation FROM ({DIRECTION_RULES})
UNION ALL SELECT 'FIELD', NULL, transaction_id, field FROM ({REQUIRED_FIELDS})
UNION ALL SELECT 'REFUND', NULL, transaction_id, refund_status FROM ({REFUND_LINKAGE}) WHERE refund_status <> 'OK'
UNION ALL SELECT 'TRANSFER', NULL, transfer_id, NULL FROM ({TRANSFER_INTEGRITY}) WHERE status = 'FAILED'
UNION ALL SELECT 'ADJUSTMENT', NULL, transaction_id, NULL FROM ({ADJUSTMENT_AUDIT}) WHERE violation
"""

_COUNTER_ID = "'CTR_' || substr(sha256(coalesce('=' || transaction_id, '')), 1, 40)"

COUNTER_TRANSACTIONS = f"""
WITH valid AS ({VALID_TRANSACTIONS}),
settled AS (
  SELECT transfer_id FROM valid GROUP BY 1 HAVING max(loaded_at) <= {FIXED_COMPUTED_AT} - INTERVAL 7 DAY
)
SELECT transaction_id AS countered_id, {_COUNTER_ID} AS event_id, account_id, customer_id, 'ADJUSTMENT' AS txn_type,
  amount, CASE direction WHEN 'DEBIT' THEN 'CREDIT' ELSE 'DEBIT' END AS direction
FROM valid
WHERE transfer_id IN (SELECT transfer_id FROM ({TRANSFER_INTEGRITY}) WHERE net <> 0)
  AND transfer_id IN (FROM settled) AND direction IN ('DEBIT', 'CREDIT') AND amount IS NOT NULL
  AND {_COUNTER_ID} NOT IN (SELECT transaction_id FROM ({PARSE_EVENTS}) WHERE transaction_id IS NOT NULL)
"""
