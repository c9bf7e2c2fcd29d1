"""All stream tables brought up to date in one go, in one lasting folder.

Each topic is read by one query. A batch is parsed once, and every table of the
topic advances by it: the batch's totals are added to the stored rows of the keys
it touches. Tables are change logs keyed by batch id, so a batch that was cut off
halfway is done again from what was stored before it and replaces its own rows.
The queries keep their place in the topics in the same folder; the next run goes
on from there, and a run without new messages writes nothing.

Use this job for refreshes now and then. It reads the stored rows of a table once
per batch, so jobs that run all day with small batches are better served by the
single stream jobs, which keep their state in the state store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.session import run_folder
from learnlytics.sinks.writers import run_concurrently
from learnlytics.sources.tables import read_table, table_path
from learnlytics.streaming import page, quiz, register, video
from learnlytics.streaming.archive import read_archive, start_archive
from learnlytics.streaming.feeds import TOPICS, read_feed_stream
from learnlytics.streaming.parsing import parse_page, parse_quiz, parse_register, parse_video
from learnlytics.streaming.runner import JobPaths, run_until_drained, start
from learnlytics.streaming.snapshots import Merge, merge_batch, read_latest, read_version, upsert_sink, write_version

ARCHIVE = "raw_log_archive"
PAGE_TOTALS = T.StructType([T.StructField("page_id", T.StringType()), T.StructField("num", T.LongType())])


@dataclass(frozen=True)
class View:
    """A serving table that shows stored rows in another form.

    With keys it shows the rows a batch changed; without, it is replaced whole.
    """

    show: Callable[[DataFrame], DataFrame]
    keys: Sequence[str] = ()


@dataclass(frozen=True)
class Stored:
    """A table that a topic's batches are merged into, and the views of it."""

    name: str
    keys: Sequence[str]
    schema: T.StructType
    count: Callable[[DataFrame], DataFrame]  # what a batch of parsed messages adds
    merge: Merge
    views: dict[str, View]


def _counted(name: str, schema: T.StructType, count: Callable[[DataFrame], DataFrame], views: dict[str, View] | None = None) -> Stored:
    """A table whose last column is a running total and whose others are its keys."""
    *keys, total = schema.fieldNames()
    add = lambda stored, rows: stored.unionByName(rows).groupBy(*keys).agg(F.sum(total).alias(total))
    return Stored(name, keys, schema, count, add, views or {})


def _add_answers(stored: DataFrame, rows: DataFrame) -> DataFrame:
    return stored.unionByName(rows).groupBy(*quiz.KEYS).agg(
        F.array_distinct(F.flatten(F.collect_list("questions"))).alias("questions"),
        *[F.sum(c).alias(c) for c in ("qz_sum", "qz_istrue")],
        F.min("createtime").alias("createtime"), F.max("updatetime").alias("updatetime"),
    )


def topic_tables(ranges: DataFrame) -> dict[str, tuple[Callable[[DataFrame], DataFrame], list[Stored]]]:
    """For each feed its parser and the tables it advances; ``ranges`` places IP addresses."""
    funnel = {"page_conversion_rate": View(page.funnel)}
    provinces = lambda events: page.event_counts(page.with_province(events, ranges), "province")
    watched = {"chapterid": "chapter", "cwareid": "cwareid", "edutypeid": "edutype", "sourcetype_learn": "sourcetype", "subjectid": "subject"}
    return {
        "register_feed": (
            parse_register,
            [
                _counted("register_running_total", register.TOTAL_SCHEMA, lambda rows: page.event_counts(rows, "platform")),
                _counted("register_sliding_count", register.SLIDING_SCHEMA, lambda rows: register.window_counts(rows.where("event_time is not null"))),
            ],
        ),
        "quiz_feed": (
            parse_quiz,
            [
                Stored(
                    "quiz_points", quiz.KEYS, quiz.STATE_SCHEMA, quiz.answer_totals, _add_answers,
                    {"qz_point_history": View(quiz.history_view, quiz.KEYS), "qz_point_mastery": View(quiz.mastery_view, quiz.KEYS)},
                )
            ],
        ),
        "page_feed": (
            parse_page,
            [
                _counted("page_jump_count", page.JUMP_SCHEMA, lambda events: page.event_counts(events, *page.TRANSITION)),
                _counted("page_totals", PAGE_TOTALS, lambda events: page.event_counts(events, "page_id"), funnel),
                _counted("province_click_count", page.PROVINCE_SCHEMA, provinces, {"province_top3": View(page.top_provinces)}),
            ],
        ),
        "video_feed": (
            parse_video,
            [
                Stored(
                    "video_ranges", video.KEYS, video.STATE_SCHEMA, lambda plays: plays, video.add_plays,
                    {"video_interval_merge": View(video.interval_view, video.KEYS), "video_learn_detail": View(video.detail_view, video.KEYS)},
                ),
                *[
                    _counted(f"{name}_learn_detail", video.attribute_schema(key), lambda plays, key=key: video.play_totals(plays, key))
                    for key, name in watched.items()
                ],
            ],
        ),
    }


HIDDEN = ("quiz_points", "page_totals", "video_ranges")  # kept for their views alone


@dataclass(frozen=True)
class ServingFolder:
    """The lasting folder of a refresh job: its tables, and how far each topic has been read."""

    root: str
    ranges: DataFrame

    def paths(self, name: str) -> JobPaths:
        return JobPaths(f"{self.root}/{name}")

    def tables(self) -> dict[str, DataFrame]:
        """All serving tables as they are now."""
        spark = self.ranges.sparkSession
        out = {}
        for _, stored_tables in topic_tables(self.ranges).values():
            for stored in stored_tables:
                if stored.name not in HIDDEN:
                    out[stored.name] = read_latest(spark, self.paths(stored.name).table, stored.schema, stored.keys)
                for name, view in stored.views.items():
                    schema = view.show(spark.createDataFrame([], stored.schema)).schema
                    path = self.paths(name).table
                    out[name] = read_latest(spark, path, schema, view.keys) if view.keys else read_version(spark, path, schema)
        return out | {ARCHIVE: read_archive(spark, self.paths(ARCHIVE).table)}

    def _advance(self, stored: Stored, rows: DataFrame, batch_id: int) -> None:
        """Merge a batch into a table and bring its views up to date."""
        path = self.paths(stored.name).table
        changed = merge_batch(stored.count(rows), batch_id, path, stored.keys, stored.schema, stored.merge)
        for name, view in stored.views.items():
            target = self.paths(name).table
            if view.keys:
                shown = view.show(changed)
                upsert_sink(target, view.keys, shown.schema)(shown, batch_id)
            else:
                write_version(view.show(read_latest(rows.sparkSession, path, stored.schema, stored.keys, upto=batch_id)), target, batch_id)

    def _sink(self, stored_tables: list[Stored]) -> Callable[[DataFrame, int], None]:
        def sink(batch: DataFrame, batch_id: int) -> None:
            batch.persist()
            try:
                run_concurrently([lambda stored=stored: self._advance(stored, batch, batch_id) for stored in stored_tables])
            finally:
                batch.unpersist()

        return sink

    def refresh(self, feeds: dict[str, str | DataFrame], max_files_per_trigger: int | None = None) -> None:
        """Read what is new in the four feeds, by name, and advance all tables by it."""
        spark = self.ranges.sparkSession
        queries = []
        try:
            for feed, (parse, stored_tables) in topic_tables(self.ranges).items():
                rows = parse(read_feed_stream(spark, feeds[feed], max_files_per_trigger))
                queries.append(start(rows, self._sink(stored_tables), self.paths(feed), "append"))
            sources = {topic: feeds[feed] for feed, topic in TOPICS.items()}
            queries.append(start_archive(spark, sources, self.paths(ARCHIVE), max_files_per_trigger=max_files_per_trigger))
            for query in queries:
                run_until_drained(query)
        finally:
            for query in queries:
                query.stop()


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table: serving_table, num_rows."""
    sizes = [rows.agg(F.count("*").alias("num_rows")).select(F.lit(name).alias("serving_table"), "num_rows") for name, rows in sorted(tables.items())]
    out = sizes[0]
    for more in sizes[1:]:
        out = out.union(more)
    return out


def stream_serving_refresh(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Archive all topics and bring the serving tables up to date; returns the rows of each.

    Name the ``folder`` of an earlier run to go on from it.
    """
    job = ServingFolder(folder or run_folder(spark, "stream_serving"), read_table(spark, base, "ip_ranges"))
    job.refresh({feed: table_path(base, feed) for feed in TOPICS})
    return table_sizes(job.tables())
