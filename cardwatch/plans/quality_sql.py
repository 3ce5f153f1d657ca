"""Reference SQL (DuckDB dialect) for the data-quality reports, over ``card_trx`` and ``atm_sites``."""



UNKNOWN_ATM_TRANSACTIONS_SQL = """
SELECT atm_id, count(*)::BIGINT AS trx_rows, count(DISTINCT card_id)::BIGINT AS cards,
       min(trx_time) AS first_trx, max(trx_time) AS last_trx
FROM card_trx t WHERE NOT EXISTS (SELECT 1 FROM atm_sites a WHERE a.atm_id = t.atm_id)
GROUP BY atm_id
"""

CONFLICTING_ATM_RECORDS_SQL = """
WITH numbered AS (SELECT *, row_number() OVER () AS i FROM atm_sites),
dup AS (
  SELECT atm_id, count(*)::BIGINT AS records,
         count(DISTINCT {'a': atm_id, 'n': name, 't': town, 'd': address, 'x': latitude, 'y': longitude})::BIGINT AS distinct_records
  FROM atm_sites GROUP BY atm_id HAVING count(*) >= 2
),
pts AS (SELECT * FROM numbered WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
h AS (
  SELECT x.atm_id,
         sin(radians(y.latitude - x.latitude) / 2) * sin(radians(y.latitude - x.latitude) / 2)
           + cos(radians(x.latitude)) * cos(radians(y.latitude))
             * sin(radians(y.longitude - x.longitude) / 2) * sin(radians(y.longitude - x.longitude) / 2) AS h
  FROM pts x JOIN pts y ON x.atm_id = y.atm_id AND x.i < y.i
),
shift AS (
  SELECT atm_id, max(CASE WHEN h >= 0 AND h <= 1 THEN 6371 * (2 * atan2(sqrt(h), sqrt(1 - h))) END) AS max_shift_km
  FROM h GROUP BY atm_id
)
SELECT d.atm_id, d.records, d.distinct_records, s.max_shift_km FROM dup d LEFT JOIN shift s USING (atm_id)
"""

DUPLICATE_TRANSACTIONS_SQL = """
SELECT trx_id, count(*)::BIGINT AS rows,
       count(DISTINCT {'a': atm_id, 'c': card_id, 't': card_type, 'm': amount, 'x': trx_time, 'r': arrival_time})::BIGINT AS distinct_rows,
       count(DISTINCT {'a': atm_id, 'c': card_id, 't': card_type, 'm': amount, 'x': trx_time})::BIGINT AS distinct_content
FROM card_trx GROUP BY trx_id HAVING count(*) >= 2
"""

ATM_COORDINATE_CHECK_SQL = """
SELECT atm_id, latitude, longitude,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
            WHEN latitude = 0 AND longitude = 0 THEN 'placeholder'
            WHEN latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 THEN 'out_of_range' END AS issue
FROM atm_sites
WHERE latitude IS NULL OR longitude IS NULL OR (latitude = 0 AND longitude = 0)
   OR latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH lags AS (
  SELECT (trx_time AT TIME ZONE 'UTC')::DATE AS day,
         floor((epoch_us(arrival_time) - epoch_us(trx_time)) / 1000000.0)::BIGINT AS lag
  FROM card_trx
)
SELECT day, count(*)::BIGINT AS rows, count(*) FILTER (WHERE lag > 3600)::BIGINT AS late_1h,
       count(*) FILTER (WHERE lag > 21600)::BIGINT AS late_6h, max(lag)::BIGINT AS max_lag_s,
       count(*) FILTER (WHERE lag < 0)::BIGINT AS early
FROM lags GROUP BY day
"""
