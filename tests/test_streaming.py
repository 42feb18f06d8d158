"""Streaming jobs give the batch answer, whatever the arrival order, split, stop or replay."""

from __future__ import annotations

import os
import tempfile
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from tablewise.sources.delimited import REGISTRY_HEADER, parse_registry_lines
from tablewise.plans.food import amount_trend_of, clean_food_of
from tablewise.plans.registry import COMPLETED, monthly_status_counts_of
from tablewise.plans.store import clean_store_of
from tablewise.streaming.common import stream_files
from tablewise.streaming.food import daily_amount_stream
from tablewise.streaming.registry import ingest_registry_stream, monthly_counts_stream
from tablewise.streaming.store import clean_store_stream
from tests.conftest import assert_rows_match


def _chunks(table, n_chunks, seed, last_mask=None):
    """Split an Arrow table into shuffled chunks; rows where ``last_mask`` holds go in the last chunk."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(table.num_rows)
    assign = rng.integers(0, n_chunks - 1, size=table.num_rows)
    if last_mask is not None:
        assign[np.asarray(last_mask)] = n_chunks - 1
    return [table.take(order[assign[order] == k]) for k in range(n_chunks)]


def _deliver(folder, chunks):
    """Write chunks as files with increasing modification times, so they arrive in this order."""
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 1000
    start = len(os.listdir(folder))
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{start + i:04d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (base + start + i, base + start + i))


def _replay_last_batch(root):
    """Forget that the last batch was committed, as if the job died just before committing it."""
    commits = os.path.join(root, "checkpoint", "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _stream_twice(spark, table_path, job, seed, last_mask_fn=None, n_chunks=6):
    """Deliver half the chunks, run; deliver the rest, run; replay the last batch, run again."""
    table = pq.read_table(table_path)
    mask = last_mask_fn(table) if last_mask_fn else None
    chunks = _chunks(table, n_chunks, seed, mask)
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, root = os.path.join(scratch, "inbox"), os.path.join(scratch, "state")
    schema = spark.read.parquet(table_path).schema
    _deliver(inbox, chunks[: n_chunks // 2])
    job(stream_files(spark, inbox, schema, max_files_per_trigger=1), root)
    _deliver(inbox, chunks[n_chunks // 2:])
    job(stream_files(spark, inbox, schema, max_files_per_trigger=1), root)
    _replay_last_batch(root)
    return job(stream_files(spark, inbox, schema, max_files_per_trigger=1), root)


def _headers_last(table):
    return np.asarray(table.column("line_no").to_numpy() == 1)


@pytest.mark.parametrize("seed", [1, 2])
def test_registry_stream_equals_batch_ingest(spark, sf001, seed):
    path = os.path.join(sf001, "trial_lines.parquet")
    streamed = _stream_twice(spark, path, ingest_registry_stream, seed, _headers_last)
    expected = parse_registry_lines(spark.read.parquet(path))
    assert streamed.columns == expected.columns
    assert_rows_match(streamed.collect(), expected.collect())


def _registry_lines(spark, folder, *batches):
    """Deliver each batch of (file_name, line_no, line) as one file, and read them one per micro-batch."""
    schema = "file_name string, line_no long, line string"
    _deliver(folder, [spark.createDataFrame(rows, schema).toArrow() for rows in batches])
    return stream_files(spark, folder, spark.createDataFrame([], schema).schema, max_files_per_trigger=1)


def _record(n):
    return "|".join(f"{n}.{k}" for k in range(len(REGISTRY_HEADER)))


def test_registry_stream_looks_for_pending_lines_only_if_a_header_is_missing(spark, tmp_path, monkeypatch):
    import tablewise.streaming.registry as registry_stream

    plans, write = {}, registry_stream.write_batch

    def kept(df, root, part, batch_id):
        plans[part, batch_id] = df._jdf.queryExecution().optimizedPlan().toString()
        write(df, root, part, batch_id)

    monkeypatch.setattr(registry_stream, "write_batch", kept)
    header = "|".join(REGISTRY_HEADER)
    source = _registry_lines(spark, str(tmp_path / "in"), [("a.txt", 1, header), ("a.txt", 2, _record(2))], [("a.txt", 3, _record(3)), ("b.txt", 2, _record(4))])
    assert ingest_registry_stream(source, str(tmp_path / "state")).count() == 2
    assert "InMemoryRelation" not in plans["pending", 0]  # every file has its header
    assert "InMemoryRelation" in plans["pending", 1]
    assert all("LeftSemi" not in plan for plan in plans.values())


def test_registry_stream_with_odd_lines(spark, tmp_path):
    header = "|".join(REGISTRY_HEADER)
    source = _registry_lines(
        spark, str(tmp_path / "in"),
        [("late.txt", 2, _record(1)), ("late.txt", 3, _record(2)), ("never.txt", 2, _record(3)), (None, 1, header), (None, 2, _record(4))],
        [("twice.txt", 1, header), ("twice.txt", 1, header), ("twice.txt", 2, _record(5)), ("twice.txt", 2, _record(5)), ("twice.txt", None, _record(6)),
         ("twice.txt", 4, None), ("blank.txt", 1, None), ("blank.txt", 2, _record(7)), ("two.txt", 1, header + "\r"), ("two.txt", 1, _record(8))],
        [("late.txt", 1, header), ("late.txt", 2, _record(1))],
        [("late.txt", 4, _record(9))])
    got = ingest_registry_stream(source, str(tmp_path / "state")).select("file_name", "line_no", "id").collect()
    assert sorted(map(str, got)) == sorted(map(str, [
        Row(file_name=f, line_no=n, id=i) for f, n, i in [
            ("late.txt", 2, "1.0"), ("late.txt", 2, "1.0"), ("late.txt", 3, "2.0"), ("late.txt", 4, "9.0"),
            ("twice.txt", 2, "5.0"), ("twice.txt", 2, "5.0"), ("twice.txt", None, "6.0"), ("two.txt", 1, "8.0")]]))


def test_monthly_counts_stream_equals_batch_report(spark, sf001):
    path = os.path.join(sf001, "trial_lines.parquet")
    streamed = _stream_twice(spark, path, monthly_counts_stream, 3, _headers_last)
    records = parse_registry_lines(spark.read.parquet(path)).withColumnRenamed("completion", "completion_date")
    expected = monthly_status_counts_of(records, COMPLETED)
    assert_rows_match(streamed.collect(), expected.collect(), ordered=True)


def test_food_stream_equals_daily_trend(spark, sf001):
    path = os.path.join(sf001, "food_transactions.parquet")
    streamed = _stream_twice(spark, path, daily_amount_stream, 4)
    expected = amount_trend_of(clean_food_of(spark.read.parquet(path)))
    assert_rows_match(streamed.collect(), expected.collect(), ordered=True)


def test_food_stream_keeps_its_state_in_many_tasks(spark, tmp_path, monkeypatch):
    import tablewise.streaming.food as food_stream

    rows = [(f"1/{d}/2022", 10 * d) for d in range(1, 29)]
    spark.createDataFrame(rows, "date string, transaction_amount int").write.parquet(str(tmp_path / "in"))
    plans, write = [], food_stream.write_batch
    monkeypatch.setattr(food_stream, "write_batch", lambda df, *to: (plans.append(df._jdf.queryExecution().toString()), write(df, *to)))
    source = stream_files(spark, str(tmp_path / "in"), spark.read.parquet(str(tmp_path / "in")).schema)
    assert [r.mean for r in daily_amount_stream(source, str(tmp_path / "state")).collect()] == [10 * d for d in range(1, 29)]
    assert plans and not any("Coalesce" in p or "Repartition 1, false" in p for p in plans)


def test_store_stream_equals_batch_clean(spark, sf0001):
    path = os.path.join(sf0001, "store_orders.parquet")
    streamed = _stream_twice(spark, path, clean_store_stream, 5)
    expected = clean_store_of(spark.read.parquet(path))
    assert streamed.columns == expected.columns
    assert_rows_match(streamed.collect(), expected.collect())


def test_store_stream_with_small_ranges_rewrites_only_later_ranges(spark, sf0001):
    path = os.path.join(sf0001, "store_orders.parquet")

    def job(source, root):
        return clean_store_stream(source, root, rows_per_bucket=7, range_ids=40)

    streamed = _stream_twice(spark, path, job, 6, n_chunks=8)
    expected = clean_store_of(spark.read.parquet(path))
    assert_rows_match(streamed.collect(), expected.collect())
