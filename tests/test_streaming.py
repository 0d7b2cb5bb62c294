"""Streaming jobs on the hand-made launch log: restarts, replays, eviction,
late repair, the collector and the live counters."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile
import time

import pytest
from shopmetrics.operators import logs as L
from shopmetrics.streaming import collector as SC
from shopmetrics.streaming import deliveries as D
from tests import logs_fixture as LF


class Feed:
    """Writes each batch as one Parquet file into a landing folder, in order."""

    def __init__(self, spark):
        self.spark = spark
        self.root = tempfile.mkdtemp(prefix="stream-test-")
        self.landing = f"{self.root}/landing"
        os.makedirs(self.landing)
        self.n = 0

    def offer(self, df):
        stage = f"{self.root}/stage{self.n}"
        df.coalesce(1).write.parquet(stage)
        src = glob.glob(f"{stage}/*.parquet")[0]
        dst = f"{self.landing}/part-{self.n:05d}.parquet"
        shutil.copyfile(src, dst)
        stamp = time.time() + self.n
        os.utime(dst, (stamp, stamp))
        self.n += 1


def _launch(mid, ts_ms, offset, arrival):
    value = LF._log(mid, "u", ts_ms)
    return ("app-log", 0, offset, None, value, arrival)


def test_a_batch_is_parsed_once_and_not_cached(spark, tmp_path):
    parsed = []

    def parse(batch):
        parsed.append(batch.storageLevel.useMemory)
        return SC.routed(batch)

    store = D.store_new(f"{tmp_path}/t", L.ROUTED_SCHEMA, ["ingest_dt", "dest"], parse)
    D.create_table(spark, f"{tmp_path}/t", L.ROUTED_SCHEMA)
    recs = LF.records(spark)
    store(recs.where("offset < 6"), 0)
    store(recs, 1)
    store(recs, 1)  # the same batch again, as after a failure
    assert parsed == [False, False, False]
    stored = D.read_table(spark, f"{tmp_path}/t", L.ROUTED_SCHEMA)
    assert stored.count() == recs.select(*L.RECORD_KEY).distinct().count()
