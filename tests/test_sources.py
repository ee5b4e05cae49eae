"""File sources and sinks: raw and text folders, keyed JSON ledgers, snapshots."""

from __future__ import annotations

import json
import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from docsignals.plans.catalogue import catalogue_folders
from docsignals.sources.files import (
    list_documents,
    read_ledger,
    scan_files_to_convert,
    scan_raw_documents,
    scan_text_documents,
    write_document_files,
    write_text_documents,
)
from docsignals.sources.storage import list_versions, read_latest, write_snapshot
from docsignals.sources.tables import small


def test_scan_raw_documents(spark, tmp_path):
    root = tmp_path / "raw"
    for folder, name, body in [("statements", "stmt_20200129.HTML", b"<p>x</p>"),
                               ("minutes", "min_20200129.pdf", b"%PDF"),
                               ("press_conf", "pc_20200129.htm", b"<p>y</p>")]:
        os.makedirs(root / folder, exist_ok=True)
        (root / folder / name).write_bytes(body)
    rows = {(r.doc_type, r.doc_id, r.file_ext): r.content for r in scan_raw_documents(spark, str(root)).collect()}
    assert rows == {("statements", "stmt_20200129", "html"): b"<p>x</p>",
                    ("minutes", "min_20200129", "pdf"): b"%PDF",
                    ("press_conf", "pc_20200129", "htm"): b"<p>y</p>"}
    only = scan_raw_documents(spark, str(root), ["minutes"]).collect()
    assert [r.doc_id for r in only] == ["min_20200129"]


def test_scan_text_documents(spark, tmp_path):
    root = tmp_path / "processed"
    os.makedirs(root / "statements")
    (root / "statements" / "stmt_20200129.txt").write_text("line one\n\nline two\n", encoding="utf-8")
    (root / "statements" / "notes.md").write_text("ignored", encoding="utf-8")
    rows = [tuple(r) for r in scan_text_documents(spark, str(root)).collect()]
    assert rows == [("statements", "stmt_20200129", "statements/stmt_20200129.txt", "line one\n\nline two\n")]


def test_read_ledger(spark, tmp_path):
    path = tmp_path / "ledger.json"
    path.write_text(json.dumps({"stmt_20200129": {"date": "20200129", "status": "ok"},
                                "min_20200129": {"date": "20200129", "status": "error: 500"}}))
    rows = {r.key: r.value.status for r in read_ledger(spark, str(path), "struct<date:string,status:string>").collect()}
    assert rows == {"stmt_20200129": "ok", "min_20200129": "error: 500"}
    assert read_ledger(spark, str(tmp_path / "missing.json")).count() == 0


def test_large_ledger_is_dealt_over_tasks(spark, tmp_path):
    path = tmp_path / "ledger.json"
    path.write_text(json.dumps({f"doc {i} +1%": {"url": f"u{i}", "n": i} for i in range(20_000)} | {"odd": 7, "none": None}))
    ledger = read_ledger(spark, str(path), "struct<url:string>")
    rows = {r.key: r.value and r.value.url for r in ledger.collect()}
    assert len(rows) == 20_002 and rows["doc 7 +1%"] == "u7" and rows["odd"] is None and rows["none"] is None
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # it joins small partitions again
    try:
        assert ledger.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def files_below(root) -> dict[str, bytes]:
    return {os.path.relpath(os.path.join(d, f), root): open(os.path.join(d, f), "rb").read() for d, _, fs in os.walk(root) for f in fs if not f.endswith(".crc")}


def test_text_files_survive_a_failed_task(spark, tmp_path):
    # made-up texts; the first attempt of each task fails after its rows are written
    docs = spark.createDataFrame([("minutes", f"min {i} +1%", f"text {i} é") for i in range(40)], "doc_type string, doc_id string, text string")
    root = str(tmp_path / "texts")
    write_text_documents(docs.repartition(4), root)

    def fail_at_the_end(batches):
        yield from batches
        raise RuntimeError("lost executor")

    with pytest.raises(Exception, match="lost executor"):
        write_text_documents(docs.withColumn("text", F.lit("new")).repartition(4).mapInArrow(fail_at_the_end, docs.schema), root)
    left = files_below(root)
    assert set(left) == {f"minutes/min {i} +1%.txt" for i in range(40)}
    assert set(left.values()) <= {f"text {i} é".encode() for i in range(40)} | {b"new"}
    write_text_documents(docs, root)
    assert files_below(root) == {f"minutes/min {i} +1%.txt": f"text {i} é".encode() for i in range(40)}
    with pytest.raises(Exception, match="not a file name"):
        write_text_documents(docs.limit(1).withColumn("doc_id", F.lit("../up")), root)


def test_listing_opens_no_file(spark, tmp_path):
    docs = spark.createDataFrame([("minutes", "a +%41.b.TXT", b"x"), ("minutes", "c.pdf", b"y")], "doc_type string, file_name string, content binary")
    write_document_files(docs, str(tmp_path))
    os.chmod(tmp_path / "minutes" / "c.pdf", 0)
    listed = list_documents(spark, str(tmp_path))
    assert {(r.doc_type, r.doc_id, r.file_ext) for r in listed.collect()} == {("minutes", "a +%41.b", "txt"), ("minutes", "c", "pdf")}
    assert "content" not in listed._jdf.queryExecution().executedPlan().toString()
    assert list_documents(spark, str(tmp_path / "none")).count() == 0


def test_catalogue_of_folders(spark, tmp_path):
    files = [
        ("statements", "stmt_20200129_b1 +1%.HTML", b"<p>one</p>"),
        ("statements", "stmt_20200129_b1 +1%.pdf", b"%PDF"),
        ("statements", "stmt_20200130_b1.htm", b"<nav>only menus</nav>"),
        ("minutes", "min_20200131_b1.pdf", b"%PDF"),
        ("minutes", "min_20200201_b1.docx", b"PK"),
    ]
    write_document_files(spark.createDataFrame(files, "doc_type string, file_name string, content binary"), f"{tmp_path}/raw")
    earlier = spark.createDataFrame([("press_conf", "pc_20200203_b1", "from elsewhere")], "doc_type string, doc_id string, text string")
    write_text_documents(earlier, f"{tmp_path}/texts")
    (tmp_path / "ledger.json").write_text(json.dumps({"stmt_20200129_b1 +1%": {"url": "https://x/a", "status": "ok", "download_date": "2020-02-02"}}))
    pages = spark.createDataFrame([("stmt_20200129_b1 +1%", 1, "from pdf")], "doc_id string, page_no int, page_text string")
    terms = spark.createDataFrame([(date(2020, 1, 1), date(2020, 2, 2), "First")], "start_date date, end_date date, name string")
    args = (f"{tmp_path}/raw", f"{tmp_path}/texts", f"{tmp_path}/ledger.json", pages, terms)
    rows = catalogue_folders(*args, f"{tmp_path}/catalogue", date(2021, 1, 1)).collect()
    found = [(r.doc_id, r.download_date, r.source, r.file_name, r.speaker, r.chair_regime, r.local_path) for r in rows]
    assert found == [
        ("stmt_20200129_b1 +1%", date(2020, 2, 2), "https://x/a", "stmt_20200129_b1 +1%.pdf", "NA", "First", "statements/stmt_20200129_b1 +1%.txt"),
        ("pc_20200203_b1", date(2021, 1, 1), "", "pc_20200203_b1.unknown", "Unknown", "Unknown", "press_conf/pc_20200203_b1.txt"),
    ]
    texts = files_below(tmp_path / "texts")
    assert texts["statements/stmt_20200129_b1 +1%.txt"] == b"from pdf" and len(texts) == 2
    kinds = {(r.file_ext, r.content is None) for r in scan_files_to_convert(spark, f"{tmp_path}/raw").collect()}
    assert kinds == {("html", False), ("htm", False), ("pdf", True), ("docx", True)}


def test_snapshots_never_overwrite(spark, tmp_path):
    base = str(tmp_path / "state")
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    write_snapshot(first, base)
    current = read_latest(spark, base, "k int, v string")
    write_snapshot(current.union(spark.createDataFrame([(2, "b")], "k int, v string")), base)
    assert list_versions(spark, base) == [1, 2]
    assert sorted(tuple(r) for r in read_latest(spark, base, "k int, v string").collect()) == [(1, "a"), (2, "b")]
    assert read_latest(spark, str(tmp_path / "none"), "k int").count() == 0


def _broadcast_hinted(df, capsys) -> bool:
    capsys.readouterr()
    df.explain(mode="extended")
    return "strategy=broadcast" in capsys.readouterr().out


def test_small_checks_rows_and_bytes(spark, capsys):
    tiny = spark.createDataFrame([("a", "x"), ("b", None)], "k string, v string")
    wide = spark.createDataFrame([(str(i), "x" * 1000) for i in range(5)], "k string, v string")
    assert _broadcast_hinted(small(tiny), capsys)
    assert _broadcast_hinted(small(wide, max_bytes=5 * 1001 + 1), capsys)
    assert not _broadcast_hinted(small(wide, max_bytes=5 * 1000), capsys)
    assert not _broadcast_hinted(small(tiny, max_rows=1), capsys)
