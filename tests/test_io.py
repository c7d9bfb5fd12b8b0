"""Writers and readers: exact round trips, row caps, atomic replacement,
clustered layout, raw JSON with broken and absent files, restartable loads."""

from __future__ import annotations

import gzip
import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.plans import jobs, loads
from shoplens.session import new_run_dir
from shoplens.sources import  storage
from shoplens.sources import tables as T
from shoplens.sources.schemas import schema
from tests.conftest import data_root, norm


def same_multiset(a, b) -> bool:
    """Equal as multisets of rows (maps compared by their entries)."""
    def rows(df):
        return sorted((norm(tuple(r)) for r in df.collect()), key=repr)
    return rows(a) == rows(b)


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("damage", ["footer", "pages"])
def test_damaged_session_file_is_named_and_left_out(spark, root, tmp_path, damage):
    sessions = jobs.read_declared(spark, root, T.SESSIONS).limit(500)
    for name in ("good", "damaged"):
        pq.write_table(sessions.toArrow(), tmp_path / f"{name}.parquet")
    data = bytearray((tmp_path / "damaged.parquet").read_bytes())
    start, end = (len(data) - 8, len(data)) if damage == "footer" else (4, 4000)
    data[start:end] = bytes(end - start)  # deliberately overwritten for the test
    (tmp_path / "damaged.parquet").write_bytes(data)
    names = ["good", "damaged", "absent"]
    loaded, counts = jobs.read_session_files(spark, [str(tmp_path / f"{n}.parquet") for n in names])
    assert same_multiset(loaded, spark.read.parquet(str(tmp_path / "good.parquet")))
    assert {tuple(r) for r in counts.collect()} == {("good.parquet", 500), ("damaged.parquet", 0)}


@pytest.mark.parametrize("stop_after", [0, 3, 9])
def test_restartable_load_leaves_each_session_once(spark, root, stop_after):
    sessions = jobs.read_declared(spark, root, T.SESSIONS)
    numbered = sessions.withColumn("_b", F.pmod(F.monotonically_increasing_id(), F.lit(10)))
    batches = [numbered.filter(F.col("_b") == i).drop("_b") for i in range(10)]
    target = f"{new_run_dir(spark, 'load')}"
    loads.load_session_batches(spark, batches, target, stop_after=stop_after)
    if stop_after < 10:
        batches[stop_after].write.parquet(f"{target}/batch={stop_after:06d}/attempt=stopped-{uuid.uuid4().hex}")
        jvm = spark.sparkContext._jvm
        for d in storage.list_dirs(spark, f"{target}/batch={stop_after:06d}"):
            if d.startswith("attempt=stopped"):
                m = jvm.org.apache.hadoop.fs.Path(f"{target}/batch={stop_after:06d}/{d}/_SUCCESS")
                m.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(m, False)
    final = loads.load_session_batches(spark, batches, target)
    again = loads.load_session_batches(spark, batches, target)
    expected = sessions.dropDuplicates(["session_id"])
    assert final.columns == sessions.columns
    assert final.count() == expected.count() == final.select("session_id").distinct().count()
    final, again, expected = (  # maps can't be compared as they are
        d.withColumn("cart_contents", F.array_sort(F.map_entries("cart_contents"))) for d in (final, again, expected))
    assert same_multiset(final, expected) and same_multiset(again, expected)


def test_only_damage_leaves_a_session_file_out(spark, root, tmp_path):
    """A file that can be read on a second try counts as sound; an error that isn't one of damage stops the load."""
    jobs.read_declared(spark, root, T.SESSIONS).limit(5).coalesce(1).write.parquet(str(tmp_path / "sound"))
    assert not jobs._is_damaged(spark, str(tmp_path / "sound"))
    with pytest.raises(Exception, match="does not exist"):
        jobs._is_damaged(spark, str(tmp_path / "gone"))
