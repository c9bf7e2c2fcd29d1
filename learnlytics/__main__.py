"""Command line: run a daily warehouse job or start a stream job.

    python -m learnlytics daily member --base RAW --out WAREHOUSE [--day 20240319]
    python -m learnlytics refresh --base RAW --folder JOBDIR
    python -m learnlytics stream page_jumps --source LANDING --folder JOBDIR [--until-drained]

On a cluster, submit ``learnlytics/__main__.py`` with the package shipped
(``spark-submit --py-files learnlytics.zip learnlytics/__main__.py daily ...``).

Daily jobs clean, widen and report one load day (or every day) and print
the rows written per table.  Stream jobs run until stopped, or until the
source is drained with ``--until-drained``.  ``refresh`` reads what is new in all
four topics since its last run in the same folder, and prints the size of each
serving table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from learnlytics.plans import daily
from learnlytics.session import configure
from learnlytics.sources.tables import read_table
from learnlytics.streaming import archive, page, quiz, refresh, register, video
from learnlytics.streaming.feeds import read_kafka_topic
from learnlytics.streaming.runner import JobPaths, run_until_drained

# Columns with running watch-time totals; each is a stream job of its own.
WATCH_TOTALS = ["chapterid", "cwareid", "edutypeid", "sourcetype_learn", "subjectid"]
DAILY = {"member": daily.run_member_day, "quiz": daily.run_quiz_day, "sales": daily.run_sales_day}


def _streams(spark: SparkSession, args):
    def ranges():
        return read_table(spark, args.ranges, "ip_ranges")

    return {
        "register_sliding": lambda src, p, **kw: register.start_sliding(spark, src, p, lateness=args.lateness, **kw),
        "register_totals": lambda src, p, **kw: register.start_totals(spark, src, p, **kw),
        "quiz_points": lambda src, p, **kw: quiz.start_point_state(spark, src, p, **kw),
        "wrong_questions": lambda src, p, **kw: quiz.start_wrong_questions(spark, src, p, **kw),
        "page_jumps": lambda src, p, **kw: page.start_jumps(spark, src, p, **kw),
        "page_funnel": lambda src, p, **kw: page.start_funnel(spark, src, p, **kw),
        "page_provinces": lambda src, p, **kw: page.start_provinces(spark, src, ranges(), p, **kw),
        "page_top3": lambda src, p, **kw: page.start_top3(spark, src, ranges(), p, **kw),
        "video_state": lambda src, p, **kw: video.start_video_state(spark, src, p, **kw),
        **{key: lambda src, p, key=key, **kw: video.start_attribute(spark, src, key, p, **kw)[0] for key in WATCH_TOTALS},
        "archive": lambda src, p, **kw: archive.start_archive(spark, {args.topic: src}, p, **kw),
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="learnlytics")
    sub = parser.add_subparsers(dest="command", required=True)
    d = sub.add_parser("daily", help="run a daily warehouse job")
    d.add_argument("domain", choices=sorted(DAILY))
    d.add_argument("--base", required=True, help="folder of raw <table>.parquet inputs")
    d.add_argument("--out", required=True, help="warehouse folder to write")
    d.add_argument("--day", default=None, help="load day yyyyMMdd; every day when omitted")
    r = sub.add_parser("refresh", help="bring all stream tables up to date")
    r.add_argument("--base", required=True, help="folder of the feeds and ip_ranges.parquet")
    r.add_argument("--folder", required=True, help="shared folder that holds the tables from run to run")
    s = sub.add_parser("stream", help="start a stream job")
    s.add_argument("job", choices=["register_sliding", "register_totals", "quiz_points", "wrong_questions", "page_jumps", "page_funnel",
                                   "page_provinces", "page_top3", "video_state", "archive", *WATCH_TOTALS])
    s.add_argument("--topic", default=None, help="topic name of the source (archive, Kafka)")
    s.add_argument("--servers", default=None, help="Kafka servers; reads --topic instead of a landing folder")
    s.add_argument("--source", default=None, help="landing folder of the topic's Parquet files")
    s.add_argument("--folder", required=True, help="shared folder for checkpoint and serving table")
    s.add_argument("--ranges", default=None, help="folder holding ip_ranges.parquet (province jobs)")
    s.add_argument("--lateness", default=register.DEFAULT_LATENESS)
    s.add_argument("--max-files-per-trigger", type=int, default=None)
    s.add_argument("--until-drained", action="store_true")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"learnlytics-{args.command}").getOrCreate())
    if args.command == "daily":
        DAILY[args.domain](spark, args.base, args.out, args.day).show(100, truncate=False)
        return
    if args.command == "refresh":
        refresh.stream_serving_refresh(spark, args.base, args.folder).show(100, truncate=False)
        return
    source = read_kafka_topic(spark, args.servers, args.topic) if args.servers else args.source
    query = _streams(spark, args)[args.job](
        source, JobPaths(args.folder), max_files_per_trigger=args.max_files_per_trigger,
        available_now=args.until_drained,
    )
    run_until_drained(query)


if __name__ == "__main__":
    main()
