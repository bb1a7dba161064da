"""Command-line entry points, for ``spark-submit`` or ``python -m emberline``.

    python -m emberline char-count <input> <output> [--threshold 2]
    python -m emberline auctions <input> <output> [--price 100]
    python -m emberline sales <input> <output>
    python -m emberline fire-calls <input> <output> [--year 2016] [--from-day 359]
    python -m emberline quarantine <input> <clean> <quarantine>
    python -m emberline stream-word-count <input> <output> <checkpoint> [--top-output P]
                                          [--watermark D] [--once] [--text]
    python -m emberline report <name> <tables_dir> <output>

The master and resources come from ``spark-submit`` (or ``--master``).
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from emberline import reports
from emberline.plans import jobs
from emberline.session import build_session
from emberline.streaming import feed


def report_names() -> list[str]:
    """Names accepted by the ``report`` command: every table-bound analysis."""
    return sorted(name for name, fn in inspect.getmembers(reports, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == reports.__name__)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="emberline", description=__doc__.split("\n")[0])
    p.add_argument("--master", default=None, help="Spark master, when not launched by spark-submit")
    sub = p.add_subparsers(dest="command", required=True)

    c = sub.add_parser("char-count", help="character counts over the distinct frequent words")
    c.add_argument("input")
    c.add_argument("output")
    c.add_argument("--threshold", type=int, default=2)

    a = sub.add_parser("auctions", help="the auction questions over bid CSV files")
    a.add_argument("input")
    a.add_argument("output")
    a.add_argument("--price", type=float, default=100)

    s = sub.add_parser("sales", help="total paid and the item listing over JSON-lines files")
    s.add_argument("input")
    s.add_argument("output")

    f = sub.add_parser("fire-calls", help="the service-call exploration over call CSV files")
    f.add_argument("input")
    f.add_argument("output")
    f.add_argument("--year", type=int, default=2016)
    f.add_argument("--from-day", type=int, default=359)

    q = sub.add_parser("quarantine", help="split JSON-lines files into records and bad lines")
    q.add_argument("input")
    q.add_argument("clean")
    q.add_argument("quarantine")

    w = sub.add_parser("stream-word-count", help="word counts per 10-second arrival window")
    w.add_argument("input")
    w.add_argument("output")
    w.add_argument("checkpoint")
    w.add_argument("--top-output", default=None)
    w.add_argument("--watermark", default=None)
    w.add_argument("--once", action="store_true", help="process what is there, then stop")
    w.add_argument("--text", action="store_true",
                   help="input is plain text files; a line arrives when its file lands")

    r = sub.add_parser("report", help="run one table-bound analysis and write it as Parquet")
    r.add_argument("name", choices=report_names())
    r.add_argument("tables_dir")
    r.add_argument("output")
    return p


def main(argv: Sequence[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session(f"emberline-{args.command}", master=args.master)
    if args.command == "char-count":
        jobs.char_count_job(spark, args.input, args.output, args.threshold)
    elif args.command == "auctions":
        jobs.auction_csv_job(spark, args.input, args.output, args.price)
    elif args.command == "sales":
        jobs.sales_json_job(spark, args.input, args.output)
    elif args.command == "fire-calls":
        jobs.fire_calls_job(spark, args.input, args.output, args.year, args.from_day)
    elif args.command == "quarantine":
        jobs.quarantine_json_files(spark, args.input, args.clean, args.quarantine)
    elif args.command == "stream-word-count":
        trigger = {"availableNow": True} if args.once else None
        source = feed.text_line_stream(spark, args.input) if args.text else feed.line_stream(spark, args.input)
        query = feed.start_window_word_counts(source, args.output,
                                              args.checkpoint, trigger, top_output=args.top_output,
                                              watermark=args.watermark)
        query.awaitTermination()
    elif args.command == "report":
        getattr(reports, args.name)(spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)
