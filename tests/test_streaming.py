"""Streams over files that arrive in parts, with a stop and a restart, end equal to the batch jobs."""

import os
import time

import pyarrow.parquet as pq
import pytest

from tillroll import jobs
from tillroll.schemas import RAW
from tillroll.sources.raw import RawTables
from support import assert_same_rows


def _land(table, landing, parts, first, last):
    """Write slices ``first``..``last`` of ``table`` cut into ``parts`` as separate arriving files."""
    os.makedirs(landing, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(first, last):
        pq.write_table(table.slice(i * step, step), os.path.join(landing, f"part-{i:03d}.parquet"))
        time.sleep(0.05)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def test_stream_jobs_read_a_table_stored_as_parts(spark, data_root, scratch_dir):
    """The stream entry points read a folder of part files whole, in any session time zone."""
    small, parts = os.path.join(data_root, "sf0.001"), os.path.join(scratch_dir, "parts")
    for name in RAW:
        table = pq.read_table(os.path.join(small, f"src_{name}.parquet"))
        _land(table, os.path.join(parts, f"src_{name}.parquet"), 2, 0, 2)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        lines = jobs.run_stream_clean_transactions(spark, parts).collect()
        assert lines
        assert_same_rows(lines, jobs.run_clean_transactions(spark, small).collect(), "lines")
        assert_same_rows(
            jobs.run_stream_clean_stock(spark, parts).collect(), jobs.run_clean_stock(spark, small).collect(), "stock"
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    with pytest.raises(FileNotFoundError):
        RawTables(spark, scratch_dir).is_folder("stock")
