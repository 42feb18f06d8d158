"""Zip archives of text exports, read as lines on the executors.

A zip cannot be split, so each archive is read by one task; parallelism comes from the number of
archives, which are dealt out evenly first, since many small ones can lie in one file. Members are streamed line by line and emitted in bounded batches, never extracted to
disk and never held whole as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ARCHIVE_LINE_SCHEMA = "archive string, member string, line_no bigint, line string"

# Lines emitted per Arrow batch.
LINES_PER_BATCH = 50_000
# Most tasks that archives are dealt to.
MOST_TASKS = 20_000


def archive_lines(archives: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """Every line of every non-directory member of every zip archive.

    Input: one row per archive with its path and bytes (the layout of Spark's ``binaryFile``
    source). Output: (archive, member, line_no, line). Lines end at line feeds; a carriage return
    just before a line feed is removed and a final line feed starts no extra line. Text is decoded
    as UTF-8; an archive that cannot be read fails the job.
    """

    def read_members(batches):
        import io
        import zipfile

        import pandas as pd

        def emit(rows):
            return pd.DataFrame(rows, columns=["archive", "member", "line_no", "line"])

        rows = []
        for pdf in batches:
            for path, content in zip(pdf[path_col], pdf[content_col]):
                with zipfile.ZipFile(io.BytesIO(bytes(content))) as zf:
                    for info in zf.infolist():
                        if info.is_dir():
                            continue
                        with zf.open(info) as member:
                            for n, raw in enumerate(member, start=1):
                                if raw.endswith(b"\n"):
                                    raw = raw[:-1]
                                    if raw.endswith(b"\r"):
                                        raw = raw[:-1]
                                rows.append((path, info.filename, n, raw.decode("utf-8")))
                                if len(rows) >= LINES_PER_BATCH:
                                    yield emit(rows)
                                    rows = []
        if rows:
            yield emit(rows)

    # Archives of a few kB give as many lines as files a hundred times their size, so Spark must not merge the tasks again.
    tasks = min(max(archives.count(), 1), MOST_TASKS)
    return archives.select(path_col, content_col).repartition(tasks).mapInPandas(read_members, ARCHIVE_LINE_SCHEMA)
