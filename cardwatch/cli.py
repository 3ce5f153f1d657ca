"""Command-line entry points for the jobs.

    python -m cardwatch.cli travel --atms ATMS.parquet --transactions TRX.parquet --out DIR [--limit 10]
    python -m cardwatch.cli travel-files --atms ATM_TXT --transactions TRX_TXT --out DIR [--limit 10]
    python -m cardwatch.cli words --text TEXT_FILES [--threshold 2] --out DIR
    python -m cardwatch.cli stream --transactions TRX_FOLDER --atms ATMS.parquet --out DIR \
        [--batch 2] [--window 300] [--limit 10] [--once]
    python -m cardwatch.cli stream-files --lines LINES_FOLDER --atm-lines ATM_LINES.parquet --out DIR \
        [--batch 2] [--window 300] [--limit 10] [--once]
    python -m cardwatch.cli socket --host HOST --port PORT --atms ATMS.parquet --out DIR

Submit with ``spark-submit`` on a cluster; the session's own settings (master, memory, shared
checkpoint folder) are used as given.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cardwatch import schemas
from cardwatch.operators.travel import DEFAULT_LIMIT_KMH
from cardwatch.plans import files, text, travel
from cardwatch.sources.lines import load_atms
from cardwatch.streaming import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cardwatch")
    sub = parser.add_subparsers(dest="cmd", required=True)

    p = sub.add_parser("travel", help="impossible-travel alerts from typed tables")
    p.add_argument("--atms", required=True)
    p.add_argument("--transactions", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--limit", type=float, default=DEFAULT_LIMIT_KMH)

    p = sub.add_parser("travel-files", help="impossible-travel alert lines from raw ';' text files")
    p.add_argument("--atms", required=True)
    p.add_argument("--transactions", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--limit", type=float, default=DEFAULT_LIMIT_KMH)

    p = sub.add_parser("words", help="word counts and characters of the frequent vocabulary")
    p.add_argument("--text", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--threshold", type=int, default=2)

    p = sub.add_parser("stream", help="sliding-window alerts over a folder of transaction files")
    p.add_argument("--transactions", required=True)
    p.add_argument("--atms", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--batch", type=int, default=2)
    p.add_argument("--window", type=int, default=300)
    p.add_argument("--limit", type=float, default=DEFAULT_LIMIT_KMH)
    p.add_argument("--once", action="store_true", help="handle the files that are there and stop, instead of waiting for more")

    p = sub.add_parser("stream-files", help="sliding-window alerts over a folder where tables of raw transaction lines arrive")
    p.add_argument("--lines", required=True)
    p.add_argument("--atm-lines", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--batch", type=int, default=2)
    p.add_argument("--window", type=int, default=300)
    p.add_argument("--limit", type=float, default=DEFAULT_LIMIT_KMH)
    p.add_argument("--once", action="store_true", help="handle the files that are there and stop, instead of waiting for more")

    p = sub.add_parser("socket", help="the live socket job, printing alerts per window")
    p.add_argument("--host", required=True)
    p.add_argument("--port", type=int, required=True)
    p.add_argument("--atms", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--batch", type=int, default=2)
    p.add_argument("--window", type=int, default=300)
    p.add_argument("--limit", type=float, default=DEFAULT_LIMIT_KMH)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cardwatch-{args.cmd}").getOrCreate()
    if args.cmd == "travel":
        travel.run_impossible_travel(spark, args.atms, args.transactions, args.out, args.limit)
    elif args.cmd == "travel-files":
        rejected = files.run_impossible_travel_from_files(spark, args.atms, args.transactions, args.out, args.limit)
        rejected.write.mode("errorifexists").parquet(f"{args.out.rstrip('/')}_rejected_files")
    elif args.cmd == "words":
        chars, counts = text.run_frequent_word_chars(spark, args.text, args.threshold)
        counts.write.mode("errorifexists").parquet(f"{args.out}/word_counts")
        chars.write.mode("errorifexists").parquet(f"{args.out}/char_counts")
    elif args.cmd == "stream":
        atms = spark.read.schema(schemas.ATM_SITES).parquet(args.atms)
        run = jobs.run_stream_alerts(spark, args.transactions, atms, args.out, args.limit, args.batch, args.window, keep_running=not args.once)
        if not args.once:
            run.awaitTermination()
    elif args.cmd == "stream-files":
        atms = load_atms(spark.read.schema(schemas.TEXT_LINES).parquet(args.atm_lines))
        run = jobs.run_file_alerts(spark, args.lines, atms, args.out, args.limit, args.batch, args.window, keep_running=not args.once)
        if not args.once:
            run.awaitTermination()
    elif args.cmd == "socket":
        atms = spark.read.schema(schemas.ATM_SITES).parquet(args.atms)
        query = jobs.run_live_socket_alerts(
            spark, args.host, args.port, atms, args.out, args.limit, args.batch, args.window
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
