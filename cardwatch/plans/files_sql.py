"""Reference SQL (DuckDB dialect) for loading and validating the delivered text files.

Views: ``trx_file_lines`` and ``atm_file_lines``.
"""

_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

# Split at ';' after dropping trailing ';' characters (so trailing empty fields disappear).
_TRX_CHECKED = rf"""
trx_split AS (
  SELECT file_name, line_no, value, received_at, string_split(regexp_replace(value, ';+$', ''), ';') AS f
  FROM trx_file_lines
),
trx_checked AS (
  SELECT *,
         CASE WHEN len(f) >= 7
               AND regexp_full_match(f[6], '[0-9]{{1,2}}:[0-9]{{1,2}}')
               AND regexp_full_match(f[7], '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}')
              THEN try_strptime(f[7] || ' ' || f[6], '%Y/%m/%d %H:%M') END AS ts
  FROM trx_split
),
trx_reason AS (
  SELECT *, CASE WHEN len(f) < 7 THEN 'too_few_fields'
                 WHEN NOT regexp_full_match(f[5], '{_NUMBER}') THEN 'bad_amount'
                 WHEN ts IS NULL THEN 'bad_time' END AS reason
  FROM trx_checked
)"""

_ATM_CHECKED = rf"""
atm_split AS (
  SELECT file_name, line_no, value, string_split(regexp_replace(value, ';+$', ''), ';') AS f FROM atm_file_lines
),
atm_reason AS (
  SELECT *, CASE WHEN len(f) < 6 THEN 'too_few_fields'
                 WHEN NOT regexp_full_match(f[5], '{_NUMBER}') THEN 'bad_latitude'
                 WHEN NOT regexp_full_match(f[6], '{_NUMBER}') THEN 'bad_longitude' END AS reason
  FROM atm_split
)"""

LOAD_TRANSACTIONS_SQL = f"""
WITH {_TRX_CHECKED}
SELECT file_name, line_no, f[1] AS trx_id, f[2] AS atm_id, f[3] AS card_id, f[4] AS card_type,
       f[5]::DOUBLE AS amount, timezone('UTC', ts) AS trx_time
FROM trx_reason
WHERE file_name NOT IN (SELECT file_name FROM trx_reason WHERE reason IS NOT NULL)
"""

LOAD_TRANSACTIONS_LENIENT_SQL = f"""
WITH trx_split AS (
  SELECT file_name, line_no, string_split(regexp_replace(value, ';+$', ''), ';') AS f FROM trx_file_lines
),
parts AS (
  SELECT *, CASE WHEN len(f) >= 7 AND regexp_full_match(f[6], '[0-9]+:[0-9]+') AND regexp_full_match(f[7], '[0-9]+/[0-9]+/[0-9]+')
                 THEN make_timestamp(split_part(f[7], '/', 1)::BIGINT, 1, 1, 0, 0, 0)
                      + to_months(split_part(f[7], '/', 2)::INTEGER - 1) + to_days(split_part(f[7], '/', 3)::INTEGER - 1)
                      + to_hours(split_part(f[6], ':', 1)::BIGINT) + to_minutes(split_part(f[6], ':', 2)::BIGINT) END AS ts
  FROM trx_split
),
judged AS (
  SELECT *, len(f) < 7 OR NOT regexp_full_match(f[5], '{_NUMBER}') OR ts IS NULL AS bad FROM parts
)
SELECT file_name, line_no, f[1] AS trx_id, f[2] AS atm_id, f[3] AS card_id, f[4] AS card_type,
       f[5]::DOUBLE AS amount, timezone('UTC', ts) AS trx_time
FROM judged WHERE file_name NOT IN (SELECT file_name FROM judged WHERE bad)
"""

LOAD_ATMS_SQL = f"""
WITH {_ATM_CHECKED}
SELECT file_name, line_no, f[1] AS atm_id, f[2] AS name, f[3] AS town, f[4] AS address,
       f[5]::DOUBLE AS latitude, f[6]::DOUBLE AS longitude
FROM atm_reason
WHERE file_name NOT IN (SELECT file_name FROM atm_reason WHERE reason IS NOT NULL)
"""

VALIDATE_TRANSACTION_LINES_SQL = f"""
WITH {_TRX_CHECKED}
SELECT file_name, line_no, value, reason FROM trx_reason WHERE reason IS NOT NULL
"""

VALIDATE_ATM_LINES_SQL = f"""
WITH {_ATM_CHECKED}
SELECT file_name, line_no, value, reason FROM atm_reason WHERE reason IS NOT NULL
"""

TRANSACTION_FILE_REPORT_SQL = f"""
WITH {_TRX_CHECKED}
SELECT file_name, count(*)::BIGINT AS lines, count(reason)::BIGINT AS malformed,
       min(line_no) FILTER (WHERE reason IS NOT NULL) AS first_bad_line, count(reason) = 0 AS accepted,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM trx_reason GROUP BY file_name
"""

STREAM_TRANSACTIONS_SQL = f"""
WITH {_TRX_CHECKED}
SELECT file_name, line_no, f[1] AS trx_id, f[2] AS atm_id, f[3] AS card_id, f[4] AS card_type,
       f[5]::DOUBLE AS amount, timezone('UTC', ts) AS trx_time, received_at AS arrival_time
FROM trx_reason WHERE reason IS NULL
"""

PARSE_TRANSACTION_TIME_SQL = f"""
WITH parts AS (
  SELECT file_name, line_no, string_split(regexp_replace(value, ';+$', ''), ';') AS f FROM trx_file_lines
)
SELECT file_name, line_no, f[6] AS time_text, f[7] AS date_text,
       CASE WHEN regexp_full_match(f[6], '[0-9]{{1,2}}:[0-9]{{1,2}}') AND regexp_full_match(f[7], '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}')
            THEN timezone('UTC', try_strptime(f[7] || ' ' || f[6], '%Y/%m/%d %H:%M')) END AS trx_time,
       CASE WHEN regexp_full_match(f[6], '[0-9]+:[0-9]+') AND regexp_full_match(f[7], '[0-9]+/[0-9]+/[0-9]+')
            THEN timezone('UTC', make_timestamp(split_part(f[7], '/', 1)::BIGINT, 1, 1, 0, 0, 0)
                 + to_months(split_part(f[7], '/', 2)::INTEGER - 1) + to_days(split_part(f[7], '/', 3)::INTEGER - 1)
                 + to_hours(split_part(f[6], ':', 1)::BIGINT) + to_minutes(split_part(f[6], ':', 2)::BIGINT)) END AS lenient_time
FROM parts
"""

FILE_DELIVERY_LAG_SQL = f"""
WITH {_TRX_CHECKED.replace("trx_file_lines", "trx_feed_lines")},
files AS (
  SELECT file_name, timezone('UTC', max(ts) FILTER (WHERE reason IS NULL)) AS latest_trx_time, max(received_at) AS last_received
  FROM trx_reason GROUP BY file_name
)
SELECT *, floor((epoch_us(last_received) - epoch_us(latest_trx_time)) / 1000000)::BIGINT AS lag_s FROM files
"""

# Tables that the alert queries can read in place of ``card_trx`` and ``atm_sites``.
FEED_TABLES_CTE = f"""
{_TRX_CHECKED.replace("trx_file_lines", "trx_feed_lines")},
feed_trx AS (
  SELECT f[1] AS trx_id, f[2] AS atm_id, f[3] AS card_id, f[4] AS card_type, f[5]::DOUBLE AS amount,
         timezone('UTC', ts) AS trx_time, received_at AS arrival_time
  FROM trx_reason WHERE reason IS NULL
),
file_atms AS ({LOAD_ATMS_SQL})"""
