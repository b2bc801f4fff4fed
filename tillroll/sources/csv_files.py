"""CSV files that are delivered whole, each as one value of a binary column.

A file is first cut between records into pieces of bounded size, so that one
huge file spreads over many tasks.  Records and fields are then taken apart by
Spark's own text functions, and values are found by the names in the file's
header, whatever the order of its columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 1 << 20
FILE_COLUMNS = ["file_id", "file_name", "delivered_on"]
# A record ends at a line break outside double quotes.
RECORD = r'(?:[^"\r\n]++|"[^"]*+"|"|\r(?!\n|\z))++'


def whole_records(content: bytes, size: int) -> Iterator[tuple[int, int]]:
    """Start and stop of runs of whole records of at least ``size`` bytes, the first one record long."""
    start, wanted = 0, 0
    while start < len(content):
        seen, quotes = start, 0
        while True:
            stop = content.find(b"\n", wanted) + 1 or len(content)
            quotes += content.count(b'"', seen, stop)
            if quotes % 2 == 0 or stop == len(content):
                break
            seen = wanted = stop
        yield start, stop
        start, wanted = stop, stop + size


def _pieces(encoding: str, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                content = batch.column("content")[row].as_py() or b""
                header = ""
                for start, stop in whole_records(content, size):
                    text = content[start:stop].decode(encoding, "replace")
                    if start == 0:
                        header = text.removeprefix("\ufeff")
                        continue
                    file = [batch.column(name).slice(row, 1) for name in FILE_COLUMNS]
                    yield pa.RecordBatch.from_arrays([*file, pa.array([header]), pa.array([text])], [*FILE_COLUMNS, "header", "piece"])

    return run


def _fields(record: Column, separator: str) -> Column:
    """The values of a record: quotes around them removed, no value as null."""
    sep = re.escape(separator)
    field = rf'(?:(?<={sep})|\A)(?:"(?:[^"]++|"")*+"(?={sep}|\z)|[^{sep}]*+)'

    def value(text: Column) -> Column:
        quoted = text.startswith('"') & text.endswith('"') & (F.length(text) > 1)
        inside = F.replace(F.substring(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(quoted, inside).otherwise(text), F.lit(""))

    return F.transform(F.regexp_extract_all(record, F.lit(field), F.lit(0)), value)


def parse_csv_files(
    files: DataFrame, columns: Sequence[str], separator: str = ",", encoding: str = "utf-8", piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """One row per record of all files: the file's columns, ``columns`` as text, and ``malformed``.

    ``files`` has file_id, file_name, delivered_on and content.  Records end
    with a line feed, with or without a carriage return, and fields may stand in
    double quotes, which may hold separators, line breaks and doubled quotes.
    Empty fields are null; other text stays unchanged.  A record with more or
    fewer fields than its header gets its whole text in ``malformed`` and no
    values.  Empty lines are no records, and a column that a file's header
    lacks is null.
    """
    file_types = [f"{f.name} {f.dataType.simpleString()}" for f in files.select(*FILE_COLUMNS).schema]
    pieces = files.select(*FILE_COLUMNS, "content").mapInArrow(
        _pieces(encoding, piece_bytes), ", ".join([*file_types, "header string", "piece string"])
    )
    first_record = F.regexp_extract("header", RECORD, 0)
    records = (
        pieces.withColumn("names", _fields(first_record, separator))
        .repartition("file_id", F.xxhash64("piece"))
        .select(*FILE_COLUMNS, "names", F.explode(F.regexp_extract_all("piece", F.lit(RECORD), F.lit(0))).alias("record"))
        .withColumn("values", _fields(F.col("record"), separator))
        .withColumn("whole", F.size("values") == F.size("names"))
    )
    named = [F.when(F.col("whole"), F.get("values", F.array_position("names", F.lit(c)).cast("int") - 1)).alias(c) for c in columns]
    return records.select(*FILE_COLUMNS, *named, F.when(~F.col("whole"), F.col("record")).alias("malformed"))
