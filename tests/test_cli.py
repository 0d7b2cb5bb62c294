"""The command line lists and runs queries."""

from __future__ import annotations

import subprocess
import sys


def test_list_names_every_query():
    out = subprocess.run([sys.executable, "-m", "shopmetrics", "list"], capture_output=True, text=True, check=True)
    names = out.stdout.split()
    assert "dau_by_day" in names and "movie_search" in names and len(names) >= 60


def test_run_shows_rows(sf001):
    out = subprocess.run(
        [sys.executable, "-m", "shopmetrics", "run", "dau_total", sf001, "--param", "d=2026-06-03"],
        capture_output=True,
        text=True,
        check=True,
        timeout=600,
    )
    assert "2026-06-03" in out.stdout


def test_stream_dau_once(spark, tmp_path):
    import glob
    import json
    import shutil

    from tests import logs_fixture as LF

    stage, landing, out = tmp_path / "stage", tmp_path / "landing", tmp_path / "out"
    LF.records(spark).coalesce(1).write.parquet(str(stage))
    landing.mkdir()
    shutil.copyfile(glob.glob(f"{stage}/*.parquet")[0], landing / "part-0.parquet")
    done = subprocess.run(
        [sys.executable, "-m", "shopmetrics", "stream-dau", str(landing), str(out), "--once"],
        capture_output=True,
        text=True,
        check=True,
        timeout=600,
    )
    progress = json.loads(done.stdout)
    assert sum(p["input_rows"] for p in progress) == len(LF.LAUNCH_LOG)
    facts = spark.read.parquet(str(out / "facts"))
    assert facts.count() == 6
