"""Command-line entry point: start one named application over landed logs.

    python -m keyflow.apps orders   --log ORDERS_LOG --out OUT_DIR
    python -m keyflow.apps greetings --log GREETINGS_LOG --log SPANISH_LOG --out OUT_DIR [--max-rejects 2]
    python -m keyflow.apps words    --log WORD_EVENTS_LOG --out OUT_DIR
    python -m keyflow.apps words-table --log WORD_UPDATES_LOG --out OUT_DIR
    python -m keyflow.apps joins    --log ABBREVIATIONS_LOG --log DESCRIPTIONS_LOG --out OUT_DIR [--join window]

Add ``--stream`` to run the continuous version (it processes what is
available and stops; add ``--every 5s`` to keep running on that trigger).
Streaming tables publish the changes of each trigger interval, so ``--every``
also coalesces updates per key to one per interval.  The session is named
after the application; ``spark.checkpoint.dir`` must
name a folder every executor can reach.
"""

from __future__ import annotations

import argparse

from keyflow.session import build_session


def _run(args: argparse.Namespace) -> None:
    spark = build_session(f"keyflow-{args.app}")
    available_now = args.every is None
    extra = {} if available_now else {"available_now": False, "every": args.every}
    if args.app == "orders":
        from keyflow.plans.orders import run_orders_application
        from keyflow.streaming.orders import run_orders_revenue_stream
        if args.stream:
            run_orders_revenue_stream(spark, args.log[0], args.out, **extra)
        else:
            run_orders_application(spark, args.log[0], args.out)
    elif args.app == "greetings":
        from keyflow.plans.greetings import run_greetings_application
        from keyflow.streaming.greetings import run_greetings_stream
        if args.stream:
            run_greetings_stream(spark, args.log, args.out, max_rejects=args.max_rejects, **extra)
        else:
            run_greetings_application(spark, args.log, args.out, max_rejects=args.max_rejects)
    elif args.app == "words":
        from keyflow.plans.words import run_word_stats_application
        from keyflow.streaming.words import run_word_stats_stream
        if args.stream:
            run_word_stats_stream(spark, args.log[0], args.out, **extra)
        else:
            run_word_stats_application(spark, args.log[0], args.out)
    elif args.app == "words-table":
        from keyflow.plans.word_table import run_word_table_application
        from keyflow.streaming.words import run_word_table_stream
        if args.stream:
            run_word_table_stream(spark, args.log[0], args.out, **extra)
        else:
            run_word_table_application(spark, args.log[0], args.out)
    elif args.app == "joins":
        from keyflow.plans.abbreviations import JOINS
        from keyflow.sources.logs import read_log
        from keyflow.streaming.abbreviations import JOIN_STREAMS
        if args.stream:
            JOIN_STREAMS[args.join](spark, args.log[0], args.log[1], args.out, **extra)
        else:
            JOINS[args.join](read_log(spark, args.log[0]), read_log(spark, args.log[1])).write.mode(
                "overwrite").parquet(f"{args.out}/abbreviation_{args.join}_pairs")
    if not available_now:
        spark.streams.awaitAnyTermination()


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen application."""
    parser = argparse.ArgumentParser(prog="keyflow.apps", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("app", choices=["orders", "greetings", "words", "words-table", "joins"])
    parser.add_argument("--log", action="append", required=True, help="landed log (parquet file or folder)")
    parser.add_argument("--out", required=True, help="folder for published tables and progress")
    parser.add_argument("--stream", action="store_true", help="run the continuous version")
    parser.add_argument("--every", default=None, help="keep streaming on this processing-time trigger")
    parser.add_argument("--join", choices=["asof", "lookup", "table", "window"], default="window",
                        help="how the joins application pairs its logs")
    parser.add_argument("--max-rejects", type=int, default=2, help="error budget of the greetings application")
    _run(parser.parse_args(argv))


if __name__ == "__main__":
    main()
