"""The command line runs a daily job and drains a stream job."""

import tempfile
from pathlib import Path

from learnlytics.__main__ import main


def test_daily_and_stream_commands(spark, data_dir, capsys):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    main(["daily", "sales", "--base", f"{data_dir}/sf0.01", "--out", f"{out}/wh", "--day", "20240319"])
    assert "dws_salecourse_detail" in capsys.readouterr().out
    main(["stream", "page_jumps", "--source", f"{data_dir}/sf0.01/page_feed.parquet", "--folder", f"{out}/jobs/pj", "--until-drained"])
    assert any(p.name.startswith("v=") for p in Path(f"{out}/jobs/pj/table").iterdir())
