"""Raw lines, quoted records, archives, CSV files and catalog writes on inputs the tests build.

All organisation names, ids and texts below are made up for the tests.
"""

from __future__ import annotations

import csv
import io
import os
import random
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from tablewise.functions.text import strip_one_cr
from tablewise.plans.exports import latest_records_of, upsert_latest
from tablewise.sources.archives import archive_lines
from tablewise.sources.catalog import copy_table, list_tables, save_table
from tablewise.sources.csv import files_with_broken_lines, read_csv_inferred
from tablewise.sources.delimited import (
    PENALTY_FIELDS,
    REGISTRY_FIELDS,
    REGISTRY_HEADER,
    parse_penalty_lines,
    parse_registry_lines,
    parse_registry_lines_ragged,
    registry_token_count,
    registry_tokens,
    registry_width_profile,
)
from tests.conftest import assert_rows_match

TSV_HEADER = "\t".join(REGISTRY_HEADER)
PIPE_ORDER = [REGISTRY_HEADER[i] for i in (0, 3, 2, 1, 4, 6, 5, 7, 8, 9, 10, 11, 12, 13)]
PIPE_HEADER = "|".join(PIPE_ORDER)


def _row(prefix, n=14, sep="\t"):
    return sep.join(f"{prefix}{i}" for i in range(n))


def _registry_lines():
    tsv = "exports/2023/a.tsv"
    txt = "exports/2021/b.txt"
    lines = [
        (tsv, 1, TSV_HEADER),
        (tsv, 2, _row("x")),
        (tsv, 3, _row("y") + "\r"),                        # carriage return at the end
        (tsv, 4, TSV_HEADER + "\r"),                       # header repeated mid-file
        (tsv, 5, ""),                                      # blank line
        (tsv, 6, _row("z", 15)),                           # an extra delimiter
        (tsv, 7, _row("t", 10)),                           # truncated
        (tsv, 8, '"q,0"\t' + _row("q", 13)),               # quotes and commas are scrubbed
        (tsv, 9, _row("x")),                               # a repeated line
        (txt, 1, PIPE_HEADER),
        (txt, 2, _row("p", 14, "|")),
        (txt, 3, _row("p", 12, "|")),
        (txt, 4, _row("w", 14, "\t")),                     # tab line in a pipe file: one token
    ]
    return lines


def _brute_registry(lines, min_tokens=None):
    """The registry rules in plain Python."""
    files = {}
    for f, n, line in lines:
        files.setdefault(f, []).append((n, line))
    out = []
    for f, rows in files.items():
        delim = "\t" if f.endswith(".tsv") else "|"
        rows.sort()
        header = rows[0][1].removesuffix("\r")
        names = [t.replace(",", "").replace('"', "") for t in header.split(delim)]
        for n, line in rows:
            text = line.removesuffix("\r")
            if text == header:
                continue
            tok = text.split(delim)
            if (min_tokens is None and len(tok) != 14) or (min_tokens is not None and len(tok) < min_tokens):
                continue
            fields = []
            for h in REGISTRY_HEADER:
                j = names.index(h)
                fields.append(tok[j].replace(",", "").replace('"', "") if j < len(tok) else None)
            extra = [] if min_tokens is None else [len(tok)]
            out.append(tuple([f, n, *extra, *fields]))
    return out


@pytest.fixture()
def registry_lines(spark):
    return spark.createDataFrame(_registry_lines(), "file_name string, line_no long, line string")


def test_registry_lines_follow_the_rules(registry_lines):
    got = parse_registry_lines(registry_lines)
    assert got.columns == ["file_name", "line_no", *REGISTRY_FIELDS]
    assert_rows_match(got.collect(), _brute_registry(_registry_lines()))


def test_pipe_files_bind_fields_by_header_name(registry_lines):
    row = parse_registry_lines(registry_lines).where("file_name like '%b.txt'").first()
    assert row.id == "p0" and row.status == "p1" and row.study_title == "p3" and row.sponsor == "p5"


def test_lines_are_split_only_to_take_their_fields(registry_lines):
    plan = parse_registry_lines(registry_lines)._jdf.queryExecution().optimizedPlan().toString()
    assert not [node for node in plan.splitlines() if "Filter" in node and "split(" in node]


def test_token_count_equals_the_tokens(spark):
    rows = [(f, text) for f in ("a.tsv", "b.txt", None) for text in (None, "", "\r", "|", "\t\t", "é|ß\t|", "a|b\r", "||\t\r\r", "x" * 300 + "|")]
    f = F.col("file_name")
    got = spark.createDataFrame(rows, "file_name string, line string").select(
        registry_token_count(f, F.col("line")).alias("told"), F.size(registry_tokens(f, strip_one_cr("line"))).alias("real"))
    assert [r for r in got.collect() if r.told != r.real] == []
    assert got.dtypes == [("told", "int"), ("real", "int")]


def test_ragged_lines_keep_enough_tokens(registry_lines):
    got = parse_registry_lines_ragged(registry_lines, 11)
    assert_rows_match(got.collect(), _brute_registry(_registry_lines(), 11))
    full = parse_registry_lines_ragged(registry_lines, 14).where("tokens = 14").drop("tokens")
    assert sorted(full.collect()) == sorted(parse_registry_lines(registry_lines).collect())


def test_width_profile_accounts_for_every_line(registry_lines):
    rows = registry_width_profile(registry_lines).collect()
    assert sum(r.lines for r in rows) == len(_registry_lines())
    tsv = {r.fields: (r.lines, r.headers, r.kept) for r in rows if r.file_name.endswith(".tsv")}
    assert tsv[14] == (6, 2, True) and tsv[1] == (1, 0, False) and tsv[15] == (1, 0, False)


PENALTY_HEADER_LINE = ",".join(h for h in ["Company", "Parent_Company"] + [f"F{i}" for i in range(32)])


def _penalty(first, second, rest=32):
    return ",".join([first, second] + [f"v{i}" for i in range(rest)])


def _brute_csv_fields(line):
    """Split one line by the quoted-comma grammar; None when the line breaks it."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return None
                if k + 1 < n and line[k + 1] == '"':
                    buf.append(line[j:k] + '"')
                    j = k + 2
                    continue
                buf.append(line[j:k])
                i = k + 1
                break
            fields.append("".join(buf))
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
        else:
            k = line.find(",", i)
            chunk = line[i:] if k < 0 else line[i:k]
            if '"' in chunk:
                return None
            fields.append(chunk)
            if k < 0:
                return fields
            i = k + 1


def _penalty_case():
    lines = [
        PENALTY_HEADER_LINE,
        _penalty('"Acme Labs, Inc."', '"Acme Holdings, Inc."'),
        _penalty("Plain Co", '"Say ""hi"""'),
        _penalty('"Broken, Co', "X"),                     # quote never closed
        _penalty("A", "B", 18),                            # truncated
        "",                                                # blank line
        _penalty("A", 'x"y'),                              # stray quote in a bare field
        PENALTY_HEADER_LINE,                               # header again
        _penalty('""', ""),                                # empty quoted and bare fields
    ]
    rows = [("penalties/p.csv", i + 1, line) for i, line in enumerate(lines)]
    expected = []
    for _, n, line in rows[1:]:
        if line == PENALTY_HEADER_LINE:
            continue
        f = _brute_csv_fields(line)
        if f is not None and len(f) == 34:
            expected.append(tuple([n] + [x.replace(",", "").replace('"', "") for x in f]))
    assert len(expected) == 3
    return rows, expected


def test_penalty_parser_matches_grammar(spark):
    rows, expected = _penalty_case()
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = parse_penalty_lines(df)
    assert got.columns == ["line_no", *PENALTY_FIELDS]
    assert_rows_match(got.collect(), expected)
    parents = {r.line_no: r.parent_company for r in got.collect()}
    assert parents[2] == "Acme Holdings Inc." and parents[3] == "Say hi"


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            if name.endswith("/"):
                zf.writestr(zipfile.ZipInfo(name), b"")
            else:
                zf.writestr(name, data)
    return buf.getvalue()


def test_archive_lines_read_every_member(spark):
    archives = [
        ("a/one.zip", _zip([("export.tsv", "h1\th2\r\nx\ty\r\n\r\nlast"), ("notes/", ""),
                            ("notes/README.txt", "read me\n")])),
        ("a/two.zip", _zip([("e.tsv", "only\n"), ("empty.txt", "")])),
        ("a/three.zip", _zip([("u.tsv", "naïve – ünïcode\nend\r")])),
    ]
    df = spark.createDataFrame(archives, "path string, content binary")
    got = archive_lines(df).collect()
    expected = [
        ("a/one.zip", "export.tsv", 1, "h1\th2"), ("a/one.zip", "export.tsv", 2, "x\ty"),
        ("a/one.zip", "export.tsv", 3, ""), ("a/one.zip", "export.tsv", 4, "last"),
        ("a/one.zip", "notes/README.txt", 1, "read me"),
        ("a/two.zip", "e.tsv", 1, "only"),
        ("a/three.zip", "u.tsv", 1, "naïve – ünïcode"), ("a/three.zip", "u.tsv", 2, "end\r"),
    ]
    assert_rows_match(got, expected)


def test_unreadable_archive_fails_the_job(spark):
    df = spark.createDataFrame([("bad.zip", b"not a zip")], "path string, content binary")
    with pytest.raises(Exception):
        archive_lines(df).collect()


def test_csv_reader_nulls_tokens_and_infers_integers(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "t.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('id,name,amount,code\n1,"Smith, J",10,NA\n2,,N/A,007\n3,"say ""x""",<NA>,nan\n4,plain,-5,NULL\n5,tail ,+3,\n')
    df = read_csv_inferred(spark, path)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("id", "bigint"), ("name", "string"), ("amount", "bigint"), ("code", "bigint")]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(1, "Smith, J", 10, None), (2, None, None, 7), (3, 'say "x"', None, None), (4, "plain", -5, None),
                    (5, "tail ", 3, None)]


def test_csv_reader_infers_decimals_and_keeps_types_of_empty_columns(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "a b.csv")
    rows = [("1", "1", "1.5", "12", "", ""), ("-2", "1e3", "-.5", "1x", "", "NA"), ("99999999999999999999", "2.", "NaN", "1\n", "", "")]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("big,sci,dec,text,none,gone\n" + "".join(",".join(f'"{v}"' if "\n" in v else v for v in r) + "\n" for r in rows))
    df = read_csv_inferred(spark, path, types_if_empty={"gone": "double", "dec": "string"})
    assert df.dtypes == [("big", "double"), ("sci", "double"), ("dec", "double"), ("text", "string"), ("none", "string"), ("gone", "double")]
    assert sorted(map(tuple, df.collect())) == [(-2.0, 1000.0, -0.5, "1x", None, None), (1.0, 1.0, 1.5, "12", None, None), (1e20, 2.0, None, "1\n", None, None)]


def test_only_files_with_quoted_line_breaks_are_read_whole(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    r = random.Random(4)
    values = [(k, r.gauss(0, 1e6), f'text "{k}", more') for k in range(30_000)]
    for name, extra in (("plain.csv", "quoted"), ("broken.csv", "over\ntwo lines")):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            csv.writer(fh, lineterminator="\n").writerows([("k", "x", "t"), *values, (-1, 0.5, extra)])
    broken, plain = files_with_broken_lines(spark, folder)
    assert [os.path.basename(p) for p in broken + plain] == ["broken.csv", "plain.csv"]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        df = read_csv_inferred(spark, os.path.join(folder, "plain.csv"))
        assert df.select(F.spark_partition_id()).distinct().count() > 3
        assert sorted(map(tuple, df.collect())) == [(-1, 0.5, "quoted"), *values]  # decimals come back equal
        assert read_csv_inferred(spark, folder).groupBy("k").count().where("count <> 2").count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _record(spark, rows):
    cols = ["file_name", "line_no", *REGISTRY_FIELDS]
    data = [(f, n, rid, *[f"{tag}"] * (len(REGISTRY_FIELDS) - 1)) for f, n, rid, tag in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} {'long' if c == 'line_no' else 'string'}" for c in cols))


def test_upsert_in_steps_equals_merge_at_once(spark):
    y2020 = _record(spark, [("exports/2020/r.txt", 2, "A", "old"), ("exports/2020/r.txt", 3, "B", "old")])
    y2021 = _record(spark, [("exports/2021/r.txt", 2, "A", "mid"), ("exports/2021/r.txt", 9, "", "blank")])
    y2023 = _record(spark, [("exports/2023/r.tsv", 5, "A", "new"), ("exports/2023/r.tsv", 6, "A", "newer"),
                            ("exports/2023/q.tsv", 1, "C", "c")])
    name = "registry_upsert_test"
    for part in (y2023, y2020, y2021):
        upsert_latest(spark, part, name)
    stepwise = sorted(spark.table(name).collect())
    at_once = sorted(latest_records_of(y2020.unionByName(y2021).unionByName(y2023)).collect())
    assert stepwise == at_once
    by_id = {r.id: r for r in stepwise}
    assert by_id["A"].study_title == "newer" and by_id["B"].export_year == 2020 and "" in by_id
    upsert_latest(spark, y2021, name)
    assert sorted(spark.table(name).collect()) == stepwise


def test_saving_twice_replaces_and_copy_is_listed(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    save_table(df, "copy_source_test")
    save_table(df, "copy_source_test")
    copy_table(spark, "copy_source_test", "copy_db_test")
    copy_table(spark, "copy_source_test", "copy_db_test")
    assert sorted(spark.table("copy_db_test.copy_source_test").collect()) == sorted(df.collect())
    assert list_tables(spark, "copy_db_test").count("copy_source_test") == 1
