"""Streaming jobs equal their batch counterparts over any split into batches."""

from __future__ import annotations

import glob
import os
import shutil
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from tables import write_tables
from docsignals.plans import catalogue as batch_catalogue
from docsignals.sources.tables import Tables
from docsignals.streaming import common, refresh

RUN_DATE = date(2024, 1, 15)


def land_in_batches(df, order_col: str, parts: int, target: str, staging: str) -> None:
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order, oldest file first."""
    ranked = df.withColumn("_part", F.ntile(parts).over(_order(order_col)))
    os.makedirs(target, exist_ok=True)
    for i in range(1, parts + 1):
        part_dir = f"{staging}/{i}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(part_dir)
        (src,) = glob.glob(f"{part_dir}/part-*.parquet")
        dst = f"{target}/{i:03d}.parquet"
        shutil.copyfile(src, dst)
        os.utime(dst, (1_000_000 + i, 1_000_000 + i))


def _order(col):
    from pyspark.sql import Window

    return Window.orderBy(F.col(col).asc_nulls_first(), F.monotonically_increasing_id())


def refreshed(spark, t, folder, log=None) -> list[tuple]:
    """The catalogue after one more run over what has landed in ``folder``."""
    args = (t.conversion_log if log is None else log, t.fetch_ledger, t.chair_terms, f"{folder}/out", RUN_DATE)
    rows = refresh.incremental_refresh(spark, f"{folder}/raw", f"{folder}/pages", *args, max_files_per_trigger=1)
    return [tuple(r) for r in rows.collect()]


def stored(folder, name: str) -> dict[str, bytes]:
    found = glob.glob(f"{folder}/out/{name}/batch_id=*/part-*.parquet")
    return {path: open(path, "rb").read() for path in found}


def test_refresh_in_batches_and_runs_equals_batch(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    scratch = str(tmp_path)
    land_in_batches(t.raw_files, "landed_at", 4, f"{scratch}/all", f"{scratch}/staging")
    land_in_batches(t.pdf_pages, "page_no", 2, f"{scratch}/all-pages", f"{scratch}/staging-pages")
    for name in ("raw", "pages"):
        os.makedirs(f"{scratch}/{name}")
    for name in ("001.parquet", "002.parquet"):
        shutil.copy2(f"{scratch}/all/{name}", f"{scratch}/raw/{name}")
    shutil.copy2(f"{scratch}/all-pages/001.parquet", f"{scratch}/pages/001.parquet")
    refreshed(spark, t, scratch)
    # The job stops; more files and the later pages land; a restart takes in only those.
    for name in ("003.parquet", "004.parquet"):
        shutil.copy2(f"{scratch}/all/{name}", f"{scratch}/raw/{name}")
    shutil.copy2(f"{scratch}/all-pages/002.parquet", f"{scratch}/pages/002.parquet")
    expected = [tuple(r) for r in batch_catalogue.catalogue(t, RUN_DATE).collect()]
    assert refreshed(spark, t, scratch) == expected
    # Every document is converted and recorded as 'ok' once.
    ledger = spark.read.parquet(f"{scratch}/out/ledger").where("status = 'ok'")
    assert ledger.count() == ledger.select("doc_type", "doc_id").distinct().count()
    before = [stored(scratch, name) for name in ("results", "texts", "ledger", "catalogue")]
    assert refreshed(spark, t, scratch) == expected
    assert [stored(scratch, name) for name in ("results", "texts", "ledger", "catalogue")] == before


def test_pages_that_arrive_late_bring_their_document_in(spark, tmp_path):
    # Files, pages and ledgers made up for the test.
    t = Tables(spark, write_tables(
        spark, f"{tmp_path}/tables",
        raw_files=[("minutes", "min_20200101_b1", "PDF", b"%PDF", datetime(2020, 2, 1)),
                   ("minutes", "min_20200101_b1", "docx", b"PK", datetime(2020, 2, 1)),
                   ("minutes", "min_20200102_b1", "html", b"<nav>menu</nav>", datetime(2020, 2, 1))],
        pdf_pages=[("min_20200101_b1", 2, " second "), ("min_20200101_b1", 1, "first"), ("min_20200101_b1", 3, "")],
        conversion_log=[], fetch_ledger=[],
    ))
    t.raw_files.coalesce(1).write.parquet(f"{tmp_path}/raw")
    os.makedirs(f"{tmp_path}/pages")
    assert refreshed(spark, t, tmp_path) == []
    failures = {(r.doc_id, r.file_ext): r.status for r in refresh.conversion_failures(spark, f"{tmp_path}/out").collect()}
    assert failures == {("min_20200101_b1", "pdf"): "error: no page text", ("min_20200102_b1", "html"): "error: empty extraction"}
    t.pdf_pages.coalesce(1).write.mode("append").parquet(f"{tmp_path}/pages")
    assert [row[0] for row in refreshed(spark, t, tmp_path)] == ["min_20200101_b1"]
    texts = [tuple(r)[:4] for r in spark.read.parquet(f"{tmp_path}/out/texts").select("doc_type", "doc_id", "file_ext", "text").collect()]
    assert texts == [("minutes", "min_20200101_b1", "pdf", "first\n\nsecond")]
    writes = spark.read.parquet(f"{tmp_path}/out/ledger").orderBy("batch_id", "doc_id").collect()
    assert [(r.doc_id, r.status) for r in writes] == [
        ("min_20200101_b1", "error: no page text"), ("min_20200102_b1", "error: empty extraction"), ("min_20200101_b1", "ok")]


def test_replayed_batch_changes_nothing(spark, tmp_path):
    rows = [("minutes", "d1", "pdf", "ok", "text", False), ("minutes", "d2", "html", "ok", "known", False), ("minutes", "d3", "pdf", "ok", "x", True)]
    results = spark.createDataFrame(rows, refresh.RESULT_SCHEMA)
    log = spark.createDataFrame([("minutes", "d2", "ok", datetime(2020, 1, 1))], refresh.TABLE_SCHEMAS["conversion_log"])
    for _ in range(2):
        refresh.store_batch(results, 0, f"{tmp_path}/out", log, datetime(2024, 1, 15))
        assert [r.doc_id for r in spark.read.parquet(f"{tmp_path}/out/texts").collect()] == ["d1"]
        assert [(r.doc_id, r.status) for r in spark.read.parquet(f"{tmp_path}/out/ledger").collect()] == [("d1", "ok")]


def test_batch_outputs_are_written_once(spark, tmp_path):
    path = str(tmp_path / "out" / "batch_id=0")
    common.write_batch_output(spark.createDataFrame([(1,)], "v int"), path)
    # A replay of the same batch keeps the complete output.
    common.write_batch_output(spark.createDataFrame([(2,)], "v int"), path)
    assert [r.v for r in spark.read.parquet(path).collect()] == [1]
    # An output without its completion marker, as a failed attempt leaves it, is written again.
    os.remove(os.path.join(path, "_SUCCESS"))
    common.write_batch_output(spark.createDataFrame([(3,)], "v int"), path)
    assert [r.v for r in spark.read.parquet(path).collect()] == [3]
