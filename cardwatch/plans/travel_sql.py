"""Reference SQL (DuckDB dialect) for the impossible-travel reports.

Each constant computes the same rows as the report of the same name, over tables registered as
views named ``card_trx`` and ``atm_sites``. The pairs are formed the plain way: every enriched row
of a card is ranked by the orientation order and every two ranks ``i < j`` form a pair. Tests
compare the Spark reports with these queries.
"""

from cardwatch.plans.files_sql import LOAD_ATMS_SQL

# Enriched rows ranked per card by (time, id, other fields), NULLs first, then by row identity.
ENRICHED_ROWS_CTE = """
atm AS (SELECT atm_id, latitude, longitude, row_number() OVER () AS atm_row FROM atm_sites),
trx AS (SELECT *, row_number() OVER () AS trx_row FROM card_trx),
enriched AS (
  SELECT t.trx_id, t.atm_id, t.card_id, t.card_type, t.amount, t.trx_time, t.arrival_time,
         a.latitude, a.longitude,
         row_number() OVER (PARTITION BY t.card_id ORDER BY t.trx_time, t.trx_id, t.atm_id,
           t.card_type NULLS FIRST, t.amount NULLS FIRST, a.latitude NULLS FIRST, a.longitude NULLS FIRST,
           t.trx_row, a.atm_row) AS seq
  FROM trx t LEFT JOIN atm a ON t.atm_id = a.atm_id
)"""

# Haversine term, minutes and pair columns for every pair x.seq < y.seq of one card.
PAIRS_CTE = (
    ENRICHED_ROWS_CTE
    + """,
raw_pairs AS (
  SELECT x.trx_id || '-' || y.trx_id AS pair_id,
         {'trx_id': x.trx_id, 'atm_id': x.atm_id, 'card_id': x.card_id, 'card_type': x.card_type,
          'amount': x.amount, 'trx_time': x.trx_time} AS t1,
         {'trx_id': y.trx_id, 'atm_id': y.atm_id, 'card_id': y.card_id, 'card_type': y.card_type,
          'amount': y.amount, 'trx_time': y.trx_time} AS t2,
         abs(epoch_us(x.trx_time) - epoch_us(y.trx_time)) // 60000000 AS time_diff_min,
         sin(radians(y.latitude - x.latitude) / 2) * sin(radians(y.latitude - x.latitude) / 2)
           + cos(radians(x.latitude)) * cos(radians(y.latitude))
             * sin(radians(y.longitude - x.longitude) / 2) * sin(radians(y.longitude - x.longitude) / 2) AS h,
         x.arrival_time AS x_arrival, y.arrival_time AS y_arrival, x.seq AS i, y.seq AS j,
         (x.latitude IS NULL OR x.longitude IS NULL OR y.latitude IS NULL OR y.longitude IS NULL) AS unlocated
  FROM enriched x JOIN enriched y ON x.card_id = y.card_id AND x.seq < y.seq
),
km_pairs AS (
  SELECT * EXCLUDE (h),
         CASE WHEN h >= 0 AND h <= 1 THEN 6371 * (2 * atan2(sqrt(h), sqrt(1 - h))) END AS distance_km
  FROM raw_pairs
),
scored AS (
  SELECT pair_id, t1, t2, time_diff_min::BIGINT AS time_diff_min, distance_km,
         CASE WHEN time_diff_min > 0 THEN distance_km / (time_diff_min::DOUBLE / 60.0)
              WHEN distance_km > 0 THEN 'Infinity'::DOUBLE END AS speed_kmh,
         x_arrival, y_arrival, i, j, unlocated
  FROM km_pairs
)"""
)

PAIR_COLS = "pair_id, t1, t2, time_diff_min, distance_km, speed_kmh"

SCORE_PAIRS_SQL = f"WITH {PAIRS_CTE} SELECT {PAIR_COLS} FROM scored"

IMPOSSIBLE_TRAVEL_SQL = f"WITH {PAIRS_CTE} SELECT {PAIR_COLS} FROM scored WHERE speed_kmh > 10"

FILTER_SUSPICIOUS_PAIRS_SQL = f"WITH {PAIRS_CTE} SELECT {PAIR_COLS} FROM scored WHERE speed_kmh > 100"

ENRICH_WITH_ATM_SQL = """
SELECT t.trx_id, t.atm_id, t.card_id, t.card_type, t.amount, t.trx_time, t.arrival_time,
       a.name, a.town, a.address, a.latitude, a.longitude
FROM card_trx t LEFT JOIN atm_sites a ON t.atm_id = a.atm_id
"""

GROUP_BY_CARD_SQL = f"""
WITH {ENRICHED_ROWS_CTE}
SELECT card_id, count(*)::BIGINT AS n,
       list({{'trx_id': trx_id, 'atm_id': atm_id, 'card_type': card_type, 'amount': amount,
              'trx_time': trx_time, 'latitude': latitude, 'longitude': longitude}} ORDER BY seq) AS transactions
FROM enriched GROUP BY card_id
"""

_CARD_COUNTS = f"""
WITH {ENRICHED_ROWS_CTE}
SELECT card_id, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL)::BIGINT AS located
FROM enriched GROUP BY card_id
"""

MULTI_TRANSACTION_CARDS_SQL = f"SELECT card_id, n FROM ({_CARD_COUNTS}) WHERE n >= 2"

CARD_PAIR_LOAD_SQL = f"""
SELECT card_id, n, (n * (n - 1) // 2)::BIGINT AS pairs, located,
       (located * (located - 1) // 2)::BIGINT AS scorable_pairs
FROM ({_CARD_COUNTS})
"""

ALERT_COUNTS_BY_LIMIT_SQL = f"""
WITH {PAIRS_CTE}, limits(limit_kmh) AS (VALUES (-1.0::DOUBLE), (0.0), (10.0), (100.0), (400.0), (900.0))
SELECT l.limit_kmh, (SELECT count(*) FROM scored s WHERE s.speed_kmh > l.limit_kmh)::BIGINT AS alerts
FROM limits l
"""

CARD_ALERT_SUMMARY_SQL = f"""
WITH {PAIRS_CTE}, alerts AS (SELECT * FROM scored WHERE speed_kmh > 10),
base AS (
  SELECT t1.card_id AS card_id, count(*)::BIGINT AS alerts, max(speed_kmh) AS max_speed_kmh,
         min(t2.trx_time) AS first_alert_time
  FROM alerts GROUP BY 1
),
machines AS (
  SELECT card_id, count(DISTINCT atm_id)::BIGINT AS atms
  FROM (SELECT t1.card_id AS card_id, unnest([t1.atm_id, t2.atm_id]) AS atm_id FROM alerts) GROUP BY 1
)
SELECT b.card_id, b.alerts, b.max_speed_kmh, b.first_alert_time, m.atms
FROM base b JOIN machines m USING (card_id)
"""

ATM_ROUTE_ALERTS_SQL = f"""
WITH {PAIRS_CTE}, alerts AS (SELECT * FROM scored WHERE speed_kmh > 10)
SELECT least(t1.atm_id, t2.atm_id) AS atm_a, greatest(t1.atm_id, t2.atm_id) AS atm_b,
       count(*)::BIGINT AS alerts, count(DISTINCT t1.card_id)::BIGINT AS cards, min(time_diff_min)::BIGINT AS min_minutes
FROM alerts GROUP BY 1, 2
"""

ATM_ALERT_INVOLVEMENT_SQL = f"""
WITH {PAIRS_CTE}, alerts AS (SELECT *, row_number() OVER () AS alert_no FROM scored WHERE speed_kmh > 10),
sides AS (
  SELECT DISTINCT alert_no, t1.card_id AS card_id, unnest([t1.atm_id, t2.atm_id]) AS atm_id FROM alerts
)
SELECT atm_id, count(*)::BIGINT AS alerts, count(DISTINCT card_id)::BIGINT AS cards FROM sides GROUP BY atm_id
"""

DAILY_ALERT_COUNTS_SQL = f"""
WITH {PAIRS_CTE}, alerts AS (SELECT * FROM scored WHERE speed_kmh > 10)
SELECT (t2.trx_time AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS alerts,
       count(DISTINCT t1.card_id)::BIGINT AS cards,
       count(*) FILTER (WHERE speed_kmh = 'Infinity'::DOUBLE)::BIGINT AS infinite
FROM alerts GROUP BY 1
"""

TOP_SPEED_ALERTS_SQL = f"""
WITH {PAIRS_CTE}
SELECT (row_number() OVER (ORDER BY speed_kmh DESC, distance_km DESC, pair_id,
          t1.trx_id, t1.atm_id, t1.card_id, t1.card_type NULLS FIRST, t1.amount NULLS FIRST, t1.trx_time,
          t2.trx_id, t2.atm_id, t2.card_id, t2.card_type NULLS FIRST, t2.amount NULLS FIRST, t2.trx_time))::INTEGER AS rank,
       {PAIR_COLS}
FROM scored WHERE speed_kmh > 10
ORDER BY rank LIMIT 100
"""

SAME_MINUTE_DISTANT_PAIRS_SQL = f"WITH {PAIRS_CTE} SELECT {PAIR_COLS} FROM scored WHERE time_diff_min = 0 AND distance_km > 0"

UNSCORABLE_PAIRS_SQL = f"""
WITH {PAIRS_CTE},
r AS (
  SELECT CASE WHEN unlocated THEN 'unknown_location'
              WHEN time_diff_min = 0 AND distance_km = 0 THEN 'same_time_same_place' END AS reason,
         t1.card_id AS card_id
  FROM scored
),
reasons(reason) AS (VALUES ('unknown_location'), ('same_time_same_place'))
SELECT reasons.reason, count(r.card_id)::BIGINT AS pairs, count(DISTINCT r.card_id)::BIGINT AS cards
FROM reasons LEFT JOIN r ON r.reason = reasons.reason GROUP BY reasons.reason
"""

# Rows ranked by (time, id, other fields) for the next-row comparison.
ADJACENT_PAIR_ALERTS_SQL = f"""
WITH {ENRICHED_ROWS_CTE},
nxt AS (
  SELECT x.*, lead(trx_id) OVER w AS n_trx_id, lead(atm_id) OVER w AS n_atm_id, lead(card_type) OVER w AS n_card_type,
         lead(amount) OVER w AS n_amount, lead(trx_time) OVER w AS n_trx_time, lead(latitude) OVER w AS n_latitude,
         lead(longitude) OVER w AS n_longitude, lead(seq) OVER w AS n_seq
  FROM enriched x WINDOW w AS (PARTITION BY card_id ORDER BY seq)
),
raw AS (
  SELECT trx_id || '-' || n_trx_id AS pair_id,
         {{'trx_id': trx_id, 'atm_id': atm_id, 'card_id': card_id, 'card_type': card_type, 'amount': amount, 'trx_time': trx_time}} AS t1,
         {{'trx_id': n_trx_id, 'atm_id': n_atm_id, 'card_id': card_id, 'card_type': n_card_type, 'amount': n_amount, 'trx_time': n_trx_time}} AS t2,
         (abs(epoch_us(trx_time) - epoch_us(n_trx_time)) // 60000000)::BIGINT AS time_diff_min,
         sin(radians(n_latitude - latitude) / 2) * sin(radians(n_latitude - latitude) / 2)
           + cos(radians(latitude)) * cos(radians(n_latitude))
             * sin(radians(n_longitude - longitude) / 2) * sin(radians(n_longitude - longitude) / 2) AS h
  FROM nxt WHERE n_seq IS NOT NULL
),
km AS (SELECT * EXCLUDE (h), CASE WHEN h >= 0 AND h <= 1 THEN 6371 * (2 * atan2(sqrt(h), sqrt(1 - h))) END AS distance_km FROM raw),
scored AS (
  SELECT *, CASE WHEN time_diff_min > 0 THEN distance_km / (time_diff_min::DOUBLE / 60.0)
                 WHEN distance_km > 0 THEN 'Infinity'::DOUBLE END AS speed_kmh FROM km
)
SELECT {PAIR_COLS} FROM scored WHERE speed_kmh > 10
"""

INCREMENTAL_DAILY_ALERTS_SQL = f"""
WITH {PAIRS_CTE.replace("FROM card_trx)", "FROM card_trx WHERE (arrival_time AT TIME ZONE 'UTC')::DATE <= DATE '2024-03-15')")}
SELECT {PAIR_COLS} FROM scored
WHERE speed_kmh > 10 AND (greatest(x_arrival, y_arrival) AT TIME ZONE 'UTC')::DATE = DATE '2024-03-15'
"""

ALERT_BUDGET_LIMIT_SQL = f"""
WITH {PAIRS_CTE},
inf AS (SELECT count(*) AS n FROM scored WHERE speed_kmh = 'Infinity'::DOUBLE),
cand AS (
  SELECT 0.0::DOUBLE AS limit_kmh UNION ALL
  SELECT DISTINCT speed_kmh FROM scored WHERE speed_kmh > 0 AND speed_kmh < 'Infinity'::DOUBLE
),
counted AS (SELECT c.limit_kmh, (SELECT count(*) FROM scored s WHERE s.speed_kmh > c.limit_kmh) AS alerts FROM cand c)
SELECT (SELECT min(limit_kmh) FROM counted WHERE alerts <= 1000) AS limit_kmh,
       coalesce((SELECT min_by(alerts, limit_kmh) FROM counted WHERE alerts <= 1000), (SELECT n FROM inf))::BIGINT AS alerts
"""

CARD_TRANSACTION_PAIRS_SQL = f"SELECT t1.card_id AS card_id, t1, t2 FROM (WITH {PAIRS_CTE} SELECT t1, t2 FROM scored)"


ALERT_ROUTE_DAILY_TREND_SQL = f"""
WITH {PAIRS_CTE}
SELECT least(t1.atm_id, t2.atm_id) AS atm_a, greatest(t1.atm_id, t2.atm_id) AS atm_b,
       (t2.trx_time AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS alerts, count(DISTINCT t1.card_id)::BIGINT AS cards
FROM scored WHERE speed_kmh > 10 GROUP BY 1, 2, 3
"""

# An incident starts at each alert that no alert of the card that started earlier reaches.
CARD_ALERT_INCIDENTS_SQL = f"""
WITH {PAIRS_CTE},
alerts AS (
  SELECT t1.card_id AS card_id, t1.trx_time AS s, t2.trx_time AS e, t1, t2, speed_kmh FROM scored WHERE speed_kmh > 100
),
firsts AS (
  SELECT DISTINCT card_id, s FROM alerts a
  WHERE NOT EXISTS (SELECT 1 FROM alerts b WHERE b.card_id = a.card_id AND b.s < a.s AND b.e >= a.s)
),
placed AS (SELECT a.*, f.s AS incident_start FROM alerts a ASOF JOIN firsts f ON a.card_id = f.card_id AND a.s >= f.s),
used AS (
  SELECT card_id, incident_start, count(DISTINCT trx_id)::BIGINT AS transactions, count(DISTINCT atm_id)::BIGINT AS atms
  FROM (SELECT card_id, incident_start, unnest([t1.trx_id, t2.trx_id]) AS trx_id, unnest([t1.atm_id, t2.atm_id]) AS atm_id FROM placed)
  GROUP BY 1, 2
)
SELECT card_id, incident_start, max(e) AS incident_end, count(*)::BIGINT AS alerts,
       any_value(transactions) AS transactions, any_value(atms) AS atms, max(speed_kmh) AS max_speed_kmh
FROM placed JOIN used USING (card_id, incident_start) GROUP BY 1, 2
"""

ATM_COMPROMISE_CANDIDATES_SQL = f"""
WITH {PAIRS_CTE},
onsets AS (SELECT t1.card_id AS card_id, min(t1.trx_time) AS onset FROM scored WHERE speed_kmh > 100 GROUP BY 1)
SELECT atm_id, count(DISTINCT card_id)::BIGINT AS cards,
       count(DISTINCT card_id) FILTER (WHERE trx_time < onset)::BIGINT AS exposed_cards,
       count(DISTINCT card_id) FILTER (WHERE trx_time < onset) / count(DISTINCT card_id) AS share
FROM card_trx LEFT JOIN onsets USING (card_id) GROUP BY atm_id
"""

# Every located row, in order of arrival, against the row before it with the greatest time.
STREAM_CARD_VELOCITY_STATE_SQL = f"""
WITH {PAIRS_CTE},
arrived AS (
  SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY arrival_time, trx_time, trx_id, atm_id,
              card_type NULLS FIRST, amount NULLS FIRST, latitude, longitude, seq) AS n
  FROM enriched WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
before AS (
  SELECT card_id, seq, max({{'t': trx_time, 'n': n}}) OVER (PARTITION BY card_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
  FROM arrived
),
partners AS (SELECT b.card_id, least(b.seq, a.seq) AS i, greatest(b.seq, a.seq) AS j FROM before b JOIN arrived a ON a.card_id = b.card_id AND a.n = b.p.n)
SELECT {PAIR_COLS} FROM scored s JOIN partners p ON s.t1.card_id = p.card_id AND s.i = p.i AND s.j = p.j
WHERE speed_kmh > 10
"""

_BEFORE_UPDATE = PAIRS_CTE.replace("FROM atm_sites", f"FROM ({LOAD_ATMS_SQL})")

REGISTRY_UPDATE_ALERT_CHANGES_SQL = f"""
WITH before AS (WITH {_BEFORE_UPDATE} SELECT DISTINCT pair_id, t1, t2 FROM scored WHERE speed_kmh > 10),
after AS (WITH {PAIRS_CTE} SELECT DISTINCT pair_id, t1, t2 FROM scored WHERE speed_kmh > 10)
SELECT 'raised' AS change, * FROM (FROM after EXCEPT FROM before) UNION ALL
SELECT 'withdrawn' AS change, * FROM (FROM before EXCEPT FROM after)
"""
