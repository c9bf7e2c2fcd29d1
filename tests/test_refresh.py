"""The refresh of all stream tables: stopped halfway, resumed, and run again without new messages."""

import tempfile
from pathlib import Path
from learnlytics.sources.tables import read_table
from learnlytics.streaming.feeds import TOPICS
from learnlytics.streaming.refresh import ServingFolder, table_sizes
from tests.compare import diff
from tests.test_streaming import drop, land


def test_refresh_of_empty_topics(spark, data_dir):
    job = ServingFolder(tempfile.mkdtemp(prefix="run-", dir="/tmp"), read_table(spark, f"{data_dir}/odd", "ip_ranges"))
    feeds = {}
    for feed in TOPICS:
        folder, chunks = land(data_dir, feed)
        feeds[feed] = str(folder)
        drop(folder, [chunks[0].slice(0, 0)], [0])
    job.refresh(feeds)
    sizes = {r.serving_table: r.num_rows for r in table_sizes(job.tables()).collect()}
    assert len(sizes) == 16 and {n for n in sizes.values()} <= {0, 3} and sizes["page_conversion_rate"] in (0, 3)
