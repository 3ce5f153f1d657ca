"""Streaming jobs over the transaction stream.

Every micro-batch is first stored under the output folder. It gets back the stored rows that can share a
window with its own, and what its rows add to the output is written to a folder named after the batch id. So

- an alert is reported by the batch that brings the second of its two transactions,
- rows count in whatever order they arrive, however late, and
- a batch that is replayed after a failure replaces its own rows and output, and a restart without
  new input writes nothing.

Earlier output is never read again, and of earlier rows only those near the new ones (see ``store``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.functions.render import alert_text
from cardwatch.operators.pairs import above_limit, located, score_pairs
from cardwatch.schemas import PAIR_COLUMNS
from cardwatch.session import ensure_utc
from cardwatch.sources import lines as L
from cardwatch.streaming import sources as S
from cardwatch.streaming import windows as W
from cardwatch.streaming.store import RowStore

DEFAULT_LIMIT_KMH = 10.0
# Event-time windows count a row only if it arrived at most this long after it happened.
MAX_LAG_SECONDS = 3600


Build = Callable[[DataFrame], DataFrame]


def _start(df: DataFrame, checkpoint: str, foreach_batch, interval_s: int | None = None) -> StreamingQuery:
    """Starts a query: one pass over what is there or, with ``interval_s``, a run until it is stopped."""
    trigger = {"processingTime": f"{interval_s} seconds"} if interval_s else {"availableNow": True}
    query = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(foreach_batch).trigger(**trigger).start()
    if not interval_s:
        query.awaitTermination()
    return query


def run_to_table(df: DataFrame, checkpoint: str, path: str) -> StreamingQuery:
    """Append a stream to a Parquet table at ``path`` (exactly-once file sink) until input runs out."""
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.format("parquet").option("path", path).start()
    query.awaitTermination()
    return query


def windowed_writer(atms: DataFrame, out_dir: str, build: Build, time_col: str, size_s: int, then=None):
    """The ``foreachBatch`` function of a windowed job.

    ``build`` turns enriched rows, the new ones and all less than ``size_s`` seconds of ``time_col`` away from
    them, into the output that the new ones bring. ``then`` is called with each batch's output.
    """
    store = RowStore(f"{out_dir}/rows", time_col, size_s)

    def write(batch: DataFrame, batch_id: int) -> None:
        built = build(W.enrich_stream(store.add(batch, batch_id), atms))
        target = f"{out_dir}/stream/batch={batch_id}"
        built.write.mode("overwrite").parquet(target)
        if then:
            then(batch.sparkSession.read.schema(built.schema).parquet(target))

    return write


def run_windowed(
    spark: SparkSession,
    source_path: str,
    atms: DataFrame,
    out_dir: str,
    build: Build,
    time_col: str = "arrival_time",
    size_s: int = W.WINDOW_SECONDS,
    row_filter=None,
    keys: tuple[str, ...] = (),
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    interval_s: int | None = None,
    then=None,
) -> DataFrame | StreamingQuery:
    """Run a windowed job on the transaction stream at ``source_path`` and return its output.

    Output rows are final unless ``keys`` names columns that identify a row: then later batches can
    correct it, and its last version counts. With ``interval_s`` the job keeps running and the query
    is returned; ``read_windowed`` gives its output so far.
    """
    ensure_utc(spark)
    stream = S.transaction_stream(spark, source_path, max_files_per_trigger)
    if row_filter is not None:
        stream = stream.where(row_filter)
    query = _start(stream, checkpoint or f"{out_dir}/_checkpoint", windowed_writer(atms, out_dir, build, time_col, size_s, then), interval_s)
    return query if interval_s else read_windowed(spark, out_dir, keys)


def read_windowed(spark: SparkSession, out_dir: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """What a windowed job has reported, each row in its last version."""
    out = spark.read.parquet(f"{out_dir}/stream")
    if not keys:
        return out.drop("batch")
    batches = out.agg(F.min("batch"), F.max("batch")).first()
    if batches[0] == batches[1]:  # nothing has been corrected yet
        return out.drop("batch")
    values = [c for c in out.columns if c not in (*keys, "batch")]
    return out.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_last")).select(*keys, "_last.*")


# ---------------------------------------------------------------- output builders


def _bounds(size_s: int, slide_s: int) -> list[Column]:
    start = F.col("k") * slide_s
    return [F.timestamp_seconds(start).alias("window_start"), F.timestamp_seconds(start + size_s).alias("window_end")]


def _alert_windows(rows: DataFrame, time_col: str, limit_kmh: float, size_s: int, slide_s: int, only_new: bool = True) -> DataFrame:
    """The pairs above the limit, each scored once and repeated for every window ``k`` that holds both rows."""
    pairs = W.near_pairs(located(rows), time_col, size_s, only_new)
    spans = pairs.withColumns({"first": F.floor((F.col("hi") - size_s) / slide_s) + 1, "last": F.floor(F.col("lo") / slide_s)})
    alerts = above_limit(score_pairs(spans.where("first <= last"), keep=("first", "last")), limit_kmh)
    return alerts.select(F.explode(F.sequence("first", "last")).alias("k"), *PAIR_COLUMNS)


def card_groups_of(size_s: int, slide_s: int) -> Build:
    """Builder: per sliding window and card with at least two enriched rows, rows and pairs."""

    def build(rows: DataFrame) -> DataFrame:
        counted = W.card_windows(rows, "arrival_time", size_s, slide_s).where("_new and n >= 2")
        counted = counted.withColumn("k", F.explode(F.sequence("first", "last")))
        return counted.select(*_bounds(size_s, slide_s), "card_id", "n", F.expr("n * (n - 1) div 2").alias("pairs"))

    return build


def window_counts_of(limit_kmh: float, size_s: int, slide_s: int) -> Build:
    """Builder: per sliding window, transaction rows, cards, pairs and alerts."""

    def build(rows: DataFrame) -> DataFrame:
        ranges = W.card_windows(rows, "arrival_time", size_s, slide_s).groupBy("first", "last").agg(
            F.sum("trx").alias("rows"), F.count("*").alias("cards"), F.sum(F.expr("n * (n - 1) div 2")).alias("pairs"), F.max("_new").alias("_new")
        )
        windows = ranges.withColumn("k", F.explode(F.sequence("first", "last"))).groupBy("k").agg(
            *[F.sum(c).alias(c) for c in ("rows", "cards", "pairs")], F.max("_new").alias("_new")
        )
        # a new row changes the totals of its windows, so their earlier alerts count again
        alerts = _alert_windows(rows, "arrival_time", limit_kmh, size_s, slide_s, only_new=False).groupBy("k").agg(F.count("*").alias("alerts"))
        return windows.where("_new").join(alerts, "k", "left").select(*_bounds(size_s, slide_s), "rows", "cards", "pairs", F.coalesce("alerts", F.lit(0).cast("long")).alias("alerts"))

    return build


INTERVAL_SECONDS = 300


def interval_pairs_of(limit_kmh: float, interval_s: int = INTERVAL_SECONDS) -> Build:
    """Builder: alerts of pairs arriving less than ``interval_s`` seconds apart, each once."""

    def build(rows: DataFrame) -> DataFrame:
        return above_limit(score_pairs(W.near_pairs(located(rows), "arrival_time", interval_s)), limit_kmh)

    return build


# ---------------------------------------------------------------- jobs


def sliding_alerts_of(limit_kmh: float, size_s: int, slide_s: int, time_col: str) -> Build:
    """Builder: the alerts of every sliding window."""

    def build(rows: DataFrame) -> DataFrame:
        return _alert_windows(rows, time_col, limit_kmh, size_s, slide_s).select(*_bounds(size_s, slide_s), *PAIR_COLUMNS)

    return build


def run_sliding_alerts(
    spark: SparkSession,
    source_path: str,
    atms: DataFrame,
    out_dir: str,
    limit_kmh: float = DEFAULT_LIMIT_KMH,
    time_col: str = "arrival_time",
    size_s: int = W.WINDOW_SECONDS,
    slide_s: int = W.SLIDE_SECONDS,
    **options,
) -> DataFrame | StreamingQuery:
    """Per-window alerts of ``size_s``/``slide_s`` sliding windows on ``time_col``; ``options`` go to ``run_windowed``."""
    if slide_s > size_s:
        raise ValueError("the slide must not exceed the window size")
    build = sliding_alerts_of(limit_kmh, size_s, slide_s, time_col)
    return run_windowed(spark, source_path, atms, out_dir, build, time_col, size_s, **options)


def run_stream_alerts(
    spark: SparkSession,
    source_path: str,
    atms: DataFrame,
    out_dir: str,
    limit_kmh: float = DEFAULT_LIMIT_KMH,
    batch_s: int = W.BATCH_SECONDS,
    window_s: int = W.WINDOW_SECONDS,
    keep_running: bool = False,
    **options,
) -> DataFrame | StreamingQuery:
    """Sliding arrival-time windows (slide = 4 batches): every same-card pair in a window above the limit.

    ``window_s`` must be a multiple of ``batch_s``, as for the live socket job. With ``keep_running``
    the job looks for new files every ``batch_s`` seconds until it is stopped.
    """
    if window_s % batch_s:
        raise ValueError("the window must be a multiple of the batch interval")
    return run_sliding_alerts(
        spark, source_path, atms, out_dir, limit_kmh, "arrival_time", window_s, 4 * batch_s,
        interval_s=batch_s if keep_running else None, **options,
    )


def run_tumbling_alerts(
    spark: SparkSession, source_path: str, atms: DataFrame, out_dir: str,
    limit_kmh: float = DEFAULT_LIMIT_KMH, window_s: int = W.WINDOW_SECONDS,
) -> DataFrame:
    """Non-overlapping arrival windows: each pair is judged in at most one window."""
    return run_sliding_alerts(spark, source_path, atms, out_dir, limit_kmh, "arrival_time", window_s, window_s)


def late_filter(max_lag_s: int = MAX_LAG_SECONDS):
    """Rows that arrived at most ``max_lag_s`` seconds after they happened."""
    return F.unix_micros("arrival_time") - F.unix_micros("trx_time") <= F.lit(max_lag_s * 1_000_000)


def run_event_time_alerts(
    spark: SparkSession, source_path: str, atms: DataFrame, out_dir: str,
    limit_kmh: float = DEFAULT_LIMIT_KMH, max_lag_s: int = MAX_LAG_SECONDS,
) -> DataFrame:
    """Sliding windows on the transaction time, leaving out rows that arrived too late.

    Rows arriving more than ``max_lag_s`` after their time are written to ``out_dir/late``;
    ``late_rows`` returns them, and so their number.
    """
    ensure_utc(spark)
    keep = late_filter(max_lag_s)
    late = S.transaction_stream(spark, source_path).where(~keep)
    run_to_table(late, f"{out_dir}/_late_checkpoint", f"{out_dir}/late")
    return run_sliding_alerts(spark, source_path, atms, out_dir, limit_kmh, "trx_time", row_filter=keep)


def late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows an event-time job left out as late, and so their number."""
    return spark.read.parquet(f"{out_dir}/late")


def run_window_card_groups(
    spark: SparkSession, source_path: str, atms: DataFrame, out_dir: str,
    size_s: int = W.WINDOW_SECONDS, slide_s: int = W.SLIDE_SECONDS,
) -> DataFrame:
    """Per sliding arrival window, the cards with at least two enriched rows."""
    build = card_groups_of(size_s, slide_s)
    return run_windowed(spark, source_path, atms, out_dir, build, size_s=size_s, keys=("window_start", "window_end", "card_id"))


def run_window_alert_counts(
    spark: SparkSession, source_path: str, atms: DataFrame, out_dir: str, limit_kmh: float = DEFAULT_LIMIT_KMH,
    size_s: int = W.WINDOW_SECONDS, slide_s: int = W.SLIDE_SECONDS,
) -> DataFrame:
    """Per sliding arrival window: rows, cards, pairs and alerts."""
    build = window_counts_of(limit_kmh, size_s, slide_s)
    return run_windowed(spark, source_path, atms, out_dir, build, size_s=size_s, keys=("window_start", "window_end"))


def run_interval_pairs(
    spark: SparkSession, source_path: str, atms: DataFrame, out_dir: str,
    limit_kmh: float = DEFAULT_LIMIT_KMH, interval_s: int = INTERVAL_SECONDS,
) -> DataFrame:
    """Alerts for same-card pairs that arrived less than ``interval_s`` apart, each once.

    The rows at hand are bounded: those of twice the interval before the newest one.
    """
    return run_windowed(spark, source_path, atms, out_dir, interval_pairs_of(limit_kmh, interval_s), size_s=interval_s)


def first_alerts(window_alerts: DataFrame) -> DataFrame:
    """Each alerting pair once: its first window and the number of distinct windows raising it."""
    return window_alerts.groupBy(*PAIR_COLUMNS).agg(
        F.min("window_start").alias("first_window_start"),
        F.count_distinct("window_start").alias("windows"),
    )


def print_lines(lines: DataFrame) -> None:
    """Prints every ``value`` where it lies, to the console of the executor that holds it."""

    def write(rows) -> None:
        for row in rows:
            print(f"{row['value']}\n", end="", flush=True)  # in one piece, as tasks share the console

    lines.foreachPartition(write)


def alert_line_builder(limit_kmh: float, size_s: int, slide_s: int) -> Build:
    """Builder: ``window_start`` and ``value``, the window bounds and the alert in the batch job's text layout."""
    sliding = sliding_alerts_of(limit_kmh, size_s, slide_s, "arrival_time")

    def build(rows: DataFrame) -> DataFrame:
        bounds = [F.col(c).cast("string") for c in ("window_start", "window_end")]
        return sliding(rows).select("window_start", F.concat_ws(" ", *bounds, alert_text()).alias("value"))

    return build


def run_alert_console(
    spark: SparkSession, source_path: str, atms: DataFrame, out_dir: str, limit_kmh: float = DEFAULT_LIMIT_KMH, **options
) -> DataFrame | StreamingQuery:
    """Print all alerts of each batch as text lines, and keep them durably."""
    build = alert_line_builder(limit_kmh, W.WINDOW_SECONDS, W.SLIDE_SECONDS)
    return run_windowed(spark, source_path, atms, out_dir, build, then=print_lines, **options)


def run_transaction_lines(
    spark: SparkSession, lines_path: str, out_dir: str, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest raw transaction lines: typed rows to ``out_dir/transactions``, malformed lines to
    ``out_dir/quarantine`` (file name, line number and text), one folder per batch id."""
    ensure_utc(spark)
    typed = S.typed_line_stream(S.line_stream(spark, lines_path, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good = batch.where(F.col("reason").isNull()).drop("value", "reason")
        bad = batch.where(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason")
        good.write.mode("overwrite").parquet(f"{out_dir}/transactions/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        batch.unpersist()

    _start(typed, checkpoint or f"{out_dir}/_checkpoint", write)
    return spark.read.schema(_TYPED_LINE_SCHEMA).parquet(f"{out_dir}/transactions").drop("batch")


_TYPED_LINE_SCHEMA = "file_name string, line_no bigint, trx_id string, atm_id string, card_id string, card_type string, amount double, trx_time timestamp, arrival_time timestamp, batch bigint"


def run_live_socket_alerts(
    spark: SparkSession, host: str, port: int, atms: DataFrame, out_dir: str,
    limit_kmh: float = DEFAULT_LIMIT_KMH, batch_s: int = W.BATCH_SECONDS, window_s: int = W.WINDOW_SECONDS,
) -> StreamingQuery:
    """The deployed form: lines from a live socket, stamped on receipt, alerts per sliding window
    printed every batch interval. Returns the running query.

    Rows, printed lines and malformed lines are kept under ``out_dir``.
    """
    ensure_utc(spark)
    typed = S.typed_line_stream(S.socket_lines(spark, host, port))
    return _start(typed, f"{out_dir}/_checkpoint", line_alert_writer(atms, out_dir, limit_kmh, batch_s, window_s), batch_s)


def line_alert_writer(atms: DataFrame, out_dir: str, limit_kmh: float, batch_s: int, window_s: int):
    """The ``foreachBatch`` function of the socket job: malformed lines are set aside, alerts printed."""
    return judged_line_writer(atms, out_dir, alert_line_builder(limit_kmh, window_s, 4 * batch_s), window_s, print_lines)


def judged_line_writer(atms: DataFrame, out_dir: str, build: Build, window_s: int, then=None):
    """The ``foreachBatch`` function of jobs on judged lines: malformed lines go to ``out_dir/quarantine``,
    transactions to the windows."""
    alerts = windowed_writer(atms, out_dir, build, "arrival_time", window_s, then)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        bad = F.col("reason").isNotNull()
        batch.where(bad).select("value", "reason", "arrival_time").write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        alerts(batch.where(~bad).drop("value", "reason"), batch_id)
        batch.unpersist()

    return write


def run_file_alerts(
    spark: SparkSession,
    lines_path: str,
    atms: DataFrame,
    out_dir: str,
    limit_kmh: float = DEFAULT_LIMIT_KMH,
    batch_s: int = W.BATCH_SECONDS,
    window_s: int = W.WINDOW_SECONDS,
    keep_running: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame | StreamingQuery:
    """Alerts per sliding arrival window from a folder where tables of transaction lines arrive.

    A delivery's alerts are written before the next one is read, and a restart goes on where the job
    stopped. With ``keep_running`` it looks for deliveries every ``batch_s`` seconds until it is stopped.
    """
    if window_s % batch_s:
        raise ValueError("the window must be a multiple of the batch interval")
    ensure_utc(spark)
    typed = S.typed_line_stream(S.line_stream(spark, lines_path, max_files_per_trigger))
    build = sliding_alerts_of(limit_kmh, window_s, 4 * batch_s, "arrival_time")
    query = _start(typed, f"{out_dir}/_checkpoint", judged_line_writer(atms, out_dir, build, window_s), batch_s if keep_running else None)
    return query if keep_running else read_windowed(spark, out_dir)


def run_replayed_line_alerts(
    spark: SparkSession, lines_path: str, atm_lines: DataFrame, out_dir: str, limit_kmh: float = DEFAULT_LIMIT_KMH
) -> DataFrame:
    """The socket job's pipeline on stored lines: parse each line, stamp it with its receipt time,
    and report per sliding arrival window. Malformed lines are left out, as a stream must."""
    ensure_utc(spark)
    typed_dir = f"{out_dir}/typed"
    run_transaction_lines(spark, lines_path, typed_dir)
    atms = L.load_atms(atm_lines)
    return run_sliding_alerts(spark, f"{typed_dir}/transactions", atms, f"{out_dir}/alerts", limit_kmh)
