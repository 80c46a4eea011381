"""Streams fed in several batches and starts, with late and repeated readings."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import types as T

from gridcast.sources.change_log import ChangeLog
from gridcast.streaming import feeds

READINGS = "state string, site_time timestamp_ntz, demand double"
DAY = dt.datetime(2024, 5, 1)


def minute(n, micros=0):
    return DAY + dt.timedelta(minutes=n, microseconds=micros)


@pytest.fixture
def fed(spark, tmp_path):
    """Feeds readings to a stream, one start for each batch, and gives its last table."""
    def run(stream, batches):
        for batch in batches:
            spark.createDataFrame(batch, READINGS).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
            rows = stream(spark.readStream.schema(READINGS).parquet(str(tmp_path / "in")), str(tmp_path / "out"))
        return rows.collect()
    return run


def gaps(rows):
    return sorted((r.state, r.gap_start, r.gap_end, r.gap_minutes) for r in rows)


def test_a_late_reading_splits_one_gap_and_removes_another(fed):
    rows = fed(feeds.outage_alerts_stream, [
        [("a", minute(0), 1.0), ("a", minute(200), 1.0), ("a", minute(290), 1.0), ("b", minute(5), 1.0)],
        [("a", minute(80), 1.0), ("a", minute(245), 1.0), ("a", minute(80), 1.0)],
    ])
    assert gaps(rows) == [("a", minute(0), minute(80), 80.0), ("a", minute(80), minute(200), 120.0)]


def test_outages_equal_those_between_all_sorted_readings(fed):
    rng = random.Random(3)
    readings = [(s, minute(rng.randrange(4 * 1440), rng.choice([0, 0, 250_000])), 1.0) for s in "ab" for _ in range(150)]
    readings += [("a", minute(10 * 1440), 1.0)]
    rng.shuffle(readings)
    expected = []
    for state in "ab":
        times = sorted({t for s, t, _ in readings if s == state})
        expected += [(state, x, y, (y - x) / dt.timedelta(minutes=1)) for x, y in itertools.pairwise(times)
                     if y - x > dt.timedelta(hours=1)]
    found = gaps(fed(feeds.outage_alerts_stream, [readings[:120], readings[120:130], readings[130:]]))
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert [r[3] for r in found] == pytest.approx([r[3] for r in expected])


def test_a_day_is_complete_once_its_last_quarter_hour_arrives(fed):
    day = [("a", minute(15 * k + k % 15), 1.0) for k in range(96)]
    rows = fed(feeds.daily_completeness_stream, [day[:50] + day[51:], day[:3] + [("a", minute(1440), 1.0)], [day[50]]])
    assert sorted((r.date.day, r.n_buckets, r.complete, r.n_readings) for r in rows) == [(1, 96, True, 99), (2, 1, False, 1)]


KEYED = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def test_change_log_reads_one_snapshot_and_its_later_batches(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), KEYED, ["k"], batches=3)
    assert log.read().count() == 0
    for n in range(8):
        batch = spark.createDataFrame([(f"k{n % 4}", n), ("all", n)], KEYED)
        log.write(batch, n)
        log.write(batch, n)
        newest = {f"k{m % 4}": m for m in range(n + 1)} | {"all": n}
        assert {r.k: r.v for r in log.read().collect()} == newest
    folders = {f.split("/changes/")[-1].split("/part")[0] for f in log.read().inputFiles() if "/changes/" in f}
    assert folders == {"epoch=2/batch_id=6", "epoch=2/batch_id=7"}


def test_a_snapshot_that_was_cut_off_is_made_again(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), KEYED, ["k"], batches=2)
    for n in range(2):
        log.write(spark.createDataFrame([(f"k{n}", n)], KEYED), n)
    # What a job leaves that stops while it writes the snapshot.
    spark.createDataFrame([("half", 0)], KEYED).write.parquet(str(tmp_path / "snapshots" / "epoch=1"))
    assert {r.k for r in log.read().collect()} == {"k0", "k1"}
    log.write(spark.createDataFrame([("k2", 2)], KEYED), 2)
    assert {r.k for r in log.read().collect()} == {"k0", "k1", "k2"}
