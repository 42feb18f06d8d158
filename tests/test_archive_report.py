"""Zipped exports to answers, against a plain reading of the archives."""

from __future__ import annotations

import io
import os
import zipfile
from collections import Counter

from pyspark.sql import functions as F

from tablewise.plans.archives import trials_archive_report
from tablewise.plans.registry import COMPLETED, NOT_YET_RECRUITING, RECRUITING, TERMINATED
from tablewise.session import load_table
from tablewise.sources.archives import archive_lines
from tablewise.sources.delimited import REGISTRY_HEADER, parse_penalty_lines


def plain_answers(archives, parents):
    rows = []
    for content in archives:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            for member in zf.namelist():
                lines = [x.removesuffix("\r") for x in zf.read(member).decode().split("\n")]
                lines = lines[:-1] if lines[-1] == "" else lines
                split = "\t" if member.endswith(".tsv") else "|"
                clean = [t.replace(",", "").replace('"', "") for t in lines[0].split(split)]
                if not set(REGISTRY_HEADER) <= set(clean):
                    continue
                for line in lines:
                    tokens = [t.replace(",", "").replace('"', "") for t in line.split(split)]
                    if line != lines[0] and len(tokens) == 14:
                        rows.append(dict(zip(clean, tokens)))
    top = lambda counts, k=None: sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:k]
    out = {("study_count", "all"): len({r["Id"] for r in rows})}
    out |= {("type", v): n for v, n in top(Counter(r["Type"] for r in rows if r["Type"] not in ("", "Type")))}
    out |= {("condition", v): n for v, n in top(Counter(r["Conditions"] for r in rows if r["Conditions"]), 5)}
    out |= {("non_pharma_sponsor", v): n for v, n in top(Counter(r["Sponsor"] for r in rows if r["Sponsor"] not in parents), 10)}
    for report, statuses in (("completed", COMPLETED), ("recruiting", RECRUITING), ("not_yet_recruiting", NOT_YET_RECRUITING), ("terminated", TERMINATED)):
        months = Counter(r["Completion"][5:7].rjust(2, "0") for r in rows if r["Status"] in statuses and r["Completion"][:4] == "2023")
        out |= {(report, f"{m:02d}"): months[f"{m:02d}"] for m in range(1, 13)}
    return out


def test_report_equals_a_plain_reading(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir, os.path.join(os.path.dirname(sf001), "sf0.1")):
        archives = [bytes(r.content) for r in load_table(spark, folder, "trial_archives").collect()]
        parents = {r.parent_company for r in parse_penalty_lines(load_table(spark, folder, "penalty_lines")).collect()}
        got = trials_archive_report(spark, folder).collect()
        assert {(r.question, r.label): r.n for r in got} == plain_answers(archives, parents) and len(got) == len({r[:2] for r in got})


def test_archives_of_one_file_are_read_by_many_tasks(spark):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as zf:
        zf.writestr("a.tsv", "x\ny\n")
    archives = spark.createDataFrame([(f"{k}.zip", data.getvalue()) for k in range(40)], "path string, content binary").coalesce(1)
    tasks = archive_lines(archives).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 20 and sum(t["count"] for t in tasks) == 80
