"""CSV exports read in parallel, with every record's position in the export.

A quoted field may hold line breaks, so a task that starts in the middle of a
file can't tell by its own lines where records begin. A first pass counts
quotes and possible beginnings in every split of the files. Their running
totals tell, for each split, whether it starts inside quotes and which number
its first record has; a second pass then puts the records together. Texts
are shuffled only where a record runs over the end of a split.
"""

import csv
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines as bytes, with the file and the split that they stand in."""
    text = spark.read.option("lineSep", "\n").text(path)
    file, begin = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    return text.select(F.col("value").cast("binary").alias("line"), F.xxhash64(file, begin).alias("split"),
                       file.alias("file"), begin.alias("begin"))


_SPLIT = pa.schema([("split", pa.int64()), ("file", pa.string()), ("begin", pa.int64()), ("odd", pa.int64()),
                    ("outside", pa.int64()), ("inside", pa.int64())])


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split: whether its quotes are odd, and the records that begin there if it starts outside or inside quotes."""
    splits = {}
    for batch in batches:
        for row, (split, line) in enumerate(zip(batch.column("split").to_pylist(), batch.column("line").to_pylist())):
            if split not in splits:
                splits[split] = {"split": split, "file": batch.column("file")[row].as_py(),
                                 "begin": batch.column("begin")[row].as_py(), "odd": 0, "outside": 0, "inside": 0}
            found = splits[split]
            if line.rstrip(b"\r"):
                found["inside" if found["odd"] else "outside"] += 1
                found["odd"] ^= line.count(b'"') & 1
    yield pa.RecordBatch.from_pylist(list(splits.values()), _SPLIT)


def _first_records(lines: DataFrame) -> dict[int, tuple[bool, int]]:
    """By split: whether it starts inside quotes, and the number of the first record that begins there.

    A file's header takes the number before its first record's.
    """
    counts = lines.mapInArrow(_count_beginnings, "split long, file string, begin long, odd long, outside long, inside long")
    starts, number, file, inside = {}, 1, None, False
    for s in sorted(counts.collect(), key=lambda s: (s.file, s.begin)):
        if s.file != file:
            file, inside, number = s.file, False, number - 1
        starts[s.split] = (inside, number)
        number += s.inside if inside else s.outside
        inside ^= bool(s.odd)
    return starts


_RECORD = pa.schema([("position", pa.int64()), ("begin", pa.int64()), ("record", pa.string())])


def _records(lines: DataFrame, starts: dict[int, tuple[bool, int]], encoding: str, whole: bool) -> DataFrame:
    """(position, begin, record) of the records that lie within one split, or the pieces of all others."""
    def read(batches):
        split, begin, at, header, held, inside, complete = None, 0, 0, None, [], False, True

        def finish():
            # A record that isn't over, or that began before this split, is a piece.
            if held and at != header and (complete and not inside) == whole:
                found.append({"position": at, "begin": begin, "record": b"\n".join(held).decode(encoding, "replace")})

        for batch in batches:
            found = []
            for here, start, line in zip(*(batch.column(c).to_pylist() for c in ("split", "begin", "line"))):
                if here != split:
                    finish()
                    inside, number = starts[here]
                    split, begin, at, held, complete = here, start, number - 1, [], not inside
                    header = number if start == 0 else None
                if not inside:
                    finish()
                    held, complete = [], True
                    if not line.rstrip(b"\r"):
                        continue
                    at += 1
                held.append(line)
                inside ^= bool(line.count(b'"') & 1)
            yield pa.RecordBatch.from_pylist(found, _RECORD)
        found = []
        finish()
        yield pa.RecordBatch.from_pylist(found, _RECORD)

    return lines.select("split", "begin", "line").mapInArrow(read, "position long, begin long, record string")


def scan_csv(spark: SparkSession, path: str, encoding: str = "utf-8", number: str | None = None, null_tokens=()) -> DataFrame:
    """Read headed CSV files as text columns.

    Commas separate; quoted fields may hold commas, line breaks and doubled
    quotes. ``encoding`` is any Python name of one in which ASCII characters
    are single bytes. Empty fields, quoted or not, are NULL, as are those
    equal to one of ``null_tokens``; other words stay text. Missing last
    fields are NULL. Empty lines are skipped. A header is one line.

    With ``number``, that column comes first and holds the record's position
    from 1, without gaps; headers don't count. With several files the positions
    run on in the order of their names. What a task must know of the files
    grows by some 50 bytes for each split.
    """
    lines = _lines(spark, path)
    starts = _first_records(lines)
    pieces = _records(lines, starts, encoding, whole=False).groupBy("position").agg(
        F.sort_array(F.collect_list(F.struct("begin", "record"))).alias("p"))
    records = _records(lines, starts, encoding, whole=True).select("position", "record").unionByName(
        pieces.select("position", F.array_join("p.record", "\n").alias("record")))
    first = lines.where("begin = 0").first()
    header = next(csv.reader([bytes(first.line).decode(encoding).removesuffix("\r")])) if first else []
    schema = ", ".join(f"`{c}` string" for c in header)
    fields = F.from_csv(F.regexp_replace("record", r"\r\z", ""), schema, {"escape": '"', "multiLine": "true"})

    def value(name: str):
        field = F.col(f"`{name}`")
        return F.when(~field.isin("", *null_tokens), field).alias(name)

    # A generated row is parsed once, whatever later filters ask of its fields.
    parsed = records.select(F.col("position").alias("__position"), *([F.inline(F.array(fields))] if header else []))
    return parsed.select(*([F.col("__position").alias(number)] if number else []), *(value(c) for c in header))
