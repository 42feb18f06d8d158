"""Streams over tables stored as one file or as a folder, with old files, and after an interrupted batch."""

from __future__ import annotations

import glob
import os
import shutil
import time

import pytest

from tablewise.plans.food import food_amount_trend
from tablewise.plans.store import store_clean
from tablewise.streaming.food import food_amount_stream_daily
from tablewise.streaming.store import clean_store_stream, store_clean_stream


@pytest.fixture
def foldered(spark, sf0001, tmp_path):
    """The small tables as folders of part files, the first part dated a month back."""
    for name in ("food_transactions", "store_orders"):
        path = str(tmp_path / f"{name}.parquet")
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).repartition(3).write.parquet(path)
        old = time.time() - 30 * 86400
        os.utime(sorted(glob.glob(path + "/*.parquet"))[0], (old, old))
    return str(tmp_path)


def test_folder_tables_are_read_whole(spark, foldered):
    assert sorted(food_amount_stream_daily(spark, foldered).collect()) == sorted(food_amount_trend(spark, foldered).collect())
    assert sorted(map(str, store_clean_stream(spark, foldered).collect())) == sorted(map(str, store_clean(spark, foldered).collect()))


def test_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="food_transactions"):
        food_amount_stream_daily(spark, str(tmp_path)).collect()


def test_store_state_survives_a_stop_while_a_batch_is_written(spark, foldered, tmp_path):
    source = os.path.join(foldered, "store_orders.parquet")
    schema = spark.read.parquet(source).schema
    root = str(tmp_path / "state")
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
    whole = sorted(map(str, clean_store_stream(stream(), root, range_ids=100).collect()))
    # As if the last batch had stopped before it was finished: half of its ranges and all marks are missing.
    last = max(glob.glob(root + "/state/batch=*"), key=lambda p: int(p.rsplit("=", 1)[1]))
    number = int(last.rsplit("=", 1)[1])
    for part in sorted(glob.glob(last + "/__range=*"))[::2]:
        shutil.rmtree(part)
    shutil.rmtree(f"{root}/log/batch={number}")
    for mark in (str(number), f".{number}.crc"):
        os.remove(f"{root}/checkpoint/commits/{mark}")
    assert sorted(map(str, clean_store_stream(stream(), root, range_ids=100).collect())) == whole
