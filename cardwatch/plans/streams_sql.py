"""Reference SQL (DuckDB dialect) for the streaming reports, computed over the whole table at once.

A pair with arrival times ``lo <= hi`` (microseconds) belongs to the sliding windows starting at
``k * slide`` for ``k`` from ``floor((hi - size) / slide) + 1`` to ``floor(lo / slide)``.
"""

from cardwatch.plans.files_sql import FEED_TABLES_CTE
from cardwatch.plans.travel_sql import ENRICHED_ROWS_CTE, PAIR_COLS, PAIRS_CTE


def _window_alerts(size_s: int, slide_s: int, time: str = "arrival", pairs_cte: str = PAIRS_CTE) -> str:
    lo = "least(epoch_us(x_arrival), epoch_us(y_arrival))" if time == "arrival" else "epoch_us(t1.trx_time)"
    hi = "greatest(epoch_us(x_arrival), epoch_us(y_arrival))" if time == "arrival" else "epoch_us(t2.trx_time)"
    size, slide = size_s * 1_000_000, slide_s * 1_000_000
    return f"""
WITH {pairs_cte},
spans AS (SELECT *, {lo} AS lo, {hi} AS hi FROM scored WHERE speed_kmh > 10),
windows AS (
  SELECT *, unnest(range(floor((hi - {size}) / {slide})::BIGINT + 1, floor(lo / {slide})::BIGINT + 1)) AS k
  FROM spans WHERE hi - lo < {size}
)
SELECT to_timestamp(k * {slide_s}) AS window_start, to_timestamp(k * {slide_s} + {size_s}) AS window_end, {PAIR_COLS}
FROM windows
"""


STREAM_IMPOSSIBLE_TRAVEL_SQL = _window_alerts(300, 8)

STREAM_ALERT_SINK_RESTART_SQL = STREAM_IMPOSSIBLE_TRAVEL_SQL

STREAM_TUMBLING_IMPOSSIBLE_TRAVEL_SQL = _window_alerts(300, 300)

STREAM_EVENT_TIME_IMPOSSIBLE_TRAVEL_SQL = _window_alerts(
    300,
    8,
    time="event",
    pairs_cte=PAIRS_CTE.replace(
        "FROM card_trx)",
        "FROM card_trx WHERE floor((epoch_us(arrival_time) - epoch_us(trx_time)) / 1000000.0) <= 3600)",
    ),
)

STREAM_FIRST_ALERTS_SQL = f"""
SELECT {PAIR_COLS}, min(window_start) AS first_window_start, count(DISTINCT window_start)::BIGINT AS windows
FROM ({STREAM_IMPOSSIBLE_TRAVEL_SQL}) GROUP BY ALL
"""

STREAM_INTERVAL_PAIRS_SQL = f"""
WITH {PAIRS_CTE}
SELECT {PAIR_COLS} FROM scored
WHERE speed_kmh > 10 AND abs(epoch_us(x_arrival) - epoch_us(y_arrival)) < 300000000
"""

_ROW_WINDOWS = """
row_windows AS (
  SELECT *, unnest(range(floor((epoch_us(arrival_time) - 300000000) / 8000000)::BIGINT + 1,
                         floor(epoch_us(arrival_time) / 8000000)::BIGINT + 1)) AS k
  FROM {rows}
)"""

STREAM_WINDOW_CARD_GROUPS_SQL = f"""
WITH {ENRICHED_ROWS_CTE}, {_ROW_WINDOWS.format(rows="enriched")}
SELECT to_timestamp(k * 8) AS window_start, to_timestamp(k * 8 + 300) AS window_end, card_id,
       count(*)::BIGINT AS n, (count(*) * (count(*) - 1) // 2)::BIGINT AS pairs
FROM row_windows GROUP BY k, card_id HAVING count(*) >= 2
"""

STREAM_WINDOW_ALERT_COUNTS_SQL = f"""
WITH {ENRICHED_ROWS_CTE}, {_ROW_WINDOWS.format(rows="enriched")},
trx_windows AS (
  SELECT k, count(*)::BIGINT AS rows, count(DISTINCT card_id)::BIGINT AS cards
  FROM (SELECT *, unnest(range(floor((epoch_us(arrival_time) - 300000000) / 8000000)::BIGINT + 1,
                               floor(epoch_us(arrival_time) / 8000000)::BIGINT + 1)) AS k FROM card_trx)
  GROUP BY k
),
card_windows AS (SELECT k, card_id, count(*) AS n FROM row_windows GROUP BY k, card_id),
pair_windows AS (SELECT k, sum(n * (n - 1) // 2)::BIGINT AS pairs FROM card_windows GROUP BY k),
alert_windows AS (
  SELECT epoch(window_start)::BIGINT // 8 AS k, count(*)::BIGINT AS alerts FROM ({STREAM_IMPOSSIBLE_TRAVEL_SQL}) GROUP BY 1
)
SELECT to_timestamp(t.k * 8) AS window_start, to_timestamp(t.k * 8 + 300) AS window_end, t.rows, t.cards,
       coalesce(p.pairs, 0)::BIGINT AS pairs, coalesce(a.alerts, 0)::BIGINT AS alerts
FROM trx_windows t LEFT JOIN pair_windows p USING (k) LEFT JOIN alert_windows a USING (k)
"""

STREAM_FILES_IMPOSSIBLE_TRAVEL_SQL = _window_alerts(
    300, 8, pairs_cte=FEED_TABLES_CTE + "," + PAIRS_CTE.replace("FROM card_trx", "FROM feed_trx").replace("FROM atm_sites", "FROM file_atms")
)
