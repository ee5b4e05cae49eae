"""Conversion statuses, the catalogue and its boundary dates."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from tables import write_tables

from docsignals.operators import catalog as ca
from docsignals.plans import catalogue as plans
from docsignals.sources.storage import read_latest

T = datetime(2020, 2, 1)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("catalogue"))
    raw = [
        ("statements", "stmt_20000131_b1", "html", b"<title>T</title><p>one</p>", T),
        ("statements", "stmt_20060131_b1", "HTML", b"<p>caf\xc3\xa9 \xff bytes</p>", T),
        ("statements", "stmt_20060201_b1", "htm", b"<footer>only a footer</footer>", T),
        ("statements", "stmt_20060201_b1", "docx", b"PK", T),
        ("minutes", "min_20090127_b1", "pdf", b"%PDF", T),
        ("minutes", "min_20090128_b1", "PDF", b"%PDF", T),
        ("minutes", "min_20090128_b1", "htm", b"<p>html copy</p>", T),
        ("minutes", "min_20190631_b1", "pdf", b"%PDF", T),
        ("minutes", "min_20100101_b1", "pdf", b"%PDF", T),
        ("press_conf", "pc_20180203_b1", "html", b"<p>a</p>", T),
        ("press_conf", "pc_20180204_b1", "html", b"<p>b</p>", T),
        ("press_conf", "pc_20180205_b1", "html", b"<p>c</p>", T),
    ]
    pages = [
        ("min_20090127_b1", 1, "pdf one"),
        ("min_20090128_b1", 1, " pdf "), ("min_20090128_b1", 2, "two"),
        ("min_20190631_b1", 1, "bad date"),
    ]
    log = [
        ("statements", "stmt_20000131_b1", "error: boom", datetime(2020, 1, 1)),
        ("statements", "stmt_20000131_b1", "ok", datetime(2020, 1, 2)),
        ("statements", "stmt_20060131_b1", "ok", datetime(2020, 1, 2)),
        ("statements", "stmt_20060131_b1", "error: later", datetime(2020, 1, 3)),
    ]
    ledger = [
        ("stmt_20000131_b1", "20000131", "statements", "html", "https://x/a.htm", "ok", datetime(2020, 1, 5, 23)),
    ]
    return write_tables(spark, folder, raw_files=raw, pdf_pages=pages, conversion_log=log, fetch_ledger=ledger)


def test_conversion_statuses(spark, store, scratch):
    res = {(r.doc_id, r.file_ext): (r.status, r.n_chars)
           for r in plans.run_conversion(spark, store, scratch, force=True).collect()}
    assert res[("stmt_20060201_b1", "htm")] == ("error: empty extraction", None)
    assert res[("stmt_20060201_b1", "docx")] == ("skip", None)
    assert res[("min_20100101_b1", "pdf")] == ("error: no page text", None)
    assert res[("min_20090128_b1", "pdf")] == ("ok", len("pdf\n\ntwo"))
    assert res[("stmt_20060131_b1", "html")] == ("ok", len("café � bytes"))
    texts = {r.doc_id: (r.file_ext, r.text) for r in spark.read.parquet(f"{scratch}/texts").collect()}
    assert texts["min_20090128_b1"] == ("pdf", "pdf\n\ntwo")
    assert "stmt_20060201_b1" not in texts
    summary = plans.conversion_run_summary(spark, store).first()
    # Without force, the document already 'ok' in the log is left out.
    assert tuple(summary) == (8, 2, 1, 1, 1)


def test_pending_conversions(spark, store):
    pending = {(r.doc_id, r.file_ext) for r in plans.pending_conversions(spark, store).collect()}
    assert ("stmt_20000131_b1", "html") not in pending
    assert ("stmt_20060131_b1", "html") in pending
    assert ("min_20090128_b1", "pdf") in pending


def test_catalogue_rows(spark, store):
    rows = {r.doc_id: r for r in plans.build_catalogue(spark, store, date(2021, 6, 1)).collect()}
    assert set(rows) == {
        "stmt_20000131_b1", "stmt_20060131_b1", "min_20090127_b1", "min_20090128_b1", "min_20190631_b1",
        "pc_20180203_b1", "pc_20180204_b1", "pc_20180205_b1",
    }
    first = rows["stmt_20000131_b1"]
    assert (first.chair_regime, first.speaker, first.source, first.download_date) == (
        "Unknown", "NA", "https://x/a.htm", date(2020, 1, 5))
    second = rows["stmt_20060131_b1"]
    assert (second.chair_regime, second.source, second.download_date) == ("First", "", date(2021, 6, 1))
    assert rows["min_20090128_b1"].file_name == "min_20090128_b1.pdf"
    assert (rows["min_20190631_b1"].doc_date, rows["min_20190631_b1"].chair_regime) == (None, "Unknown")
    assert [(rows[f"pc_2018020{d}_b1"].chair_regime, rows[f"pc_2018020{d}_b1"].speaker) for d in (3, 4, 5)] == [
        ("Third", "Third"), ("Unknown", "Unknown"), ("Fourth", "Fourth")]
    order = [r.doc_id for r in plans.build_catalogue(spark, store, date(2021, 6, 1)).collect()]
    assert order[-1] == "min_20190631_b1" and order[0] == "stmt_20000131_b1"


def test_regime_and_era(spark, store):
    docs = spark.createDataFrame(
        [("statements", "stmt_20060201_b1"), ("minutes", "min_20090127_b1"), ("minutes", "min_20090128_b1"),
         ("minutes", "min_2009_b1"), ("press_conf", "pc_20090128_b1")], "doc_type string, doc_id string")
    eras = {r.doc_id: r.era for r in ca.format_era(docs).collect()}
    assert eras == {"stmt_20060201_b1": None, "min_20090127_b1": "pre_crisis", "min_20090128_b1": "post_crisis",
                    "min_2009_b1": None, "pc_20090128_b1": None}
    summary = {r.doc_type: tuple(r)[1:] for r in plans.corpus_summary(spark, store).collect()}
    assert summary["minutes"] == (3, 2009, 2009)
    breakdown = {(r.chair_regime, r.is_total): r.n for r in plans.regime_breakdown(spark, store).collect()}
    assert breakdown == {("Second", False): 2, ("Unknown", False): 1, (None, True): 3}


def test_stage_counts_and_preview(spark, store):
    counts = {r.doc_type: (r.n_raw, r.n_processed) for r in plans.stage_counts(spark, store).collect()}
    assert counts == {"statements": (4, 1), "minutes": (5, 0), "press_conf": (3, 0)}
    preview = {r.doc_type: (r.doc_id, r.preview) for r in plans.latest_document_preview(spark, store).collect()}
    assert preview["minutes"] == ("min_20190631_b1", "bad date")


def test_ledger_catalogue_gaps(spark, tmp_path):
    # Pages, ledger writes and URLs made up for the test.
    raw = [
        ("statements", "stmt_20200101_b1", "html", b"<p>converts</p>", T),
        ("statements", "stmt_20200102_b1", "html", b"<script>x()</script>", T),
        ("statements", "stmt_20200103_b1", "docx", b"PK", T),
        ("minutes", "min_20200104_b1", "pdf", b"%PDF", T),
        ("minutes", "min_20200105_b1", "pdf", b"%PDF", T),
        ("minutes", "min_20200105_b1", "docx", b"PK", T),
        ("minutes", "min_20200105_b1", "docx", b"PK", T),
        ("press_conf", "pc_20200107_b1", "html", b"<p>stored under another type</p>", T),
    ]
    pages = [("min_20200104_b1", 1, "text")]

    def write(doc_id, doc_type, status, day):
        return (doc_id, doc_id.split("_")[1], doc_type, "html", f"https://x/{doc_id}", status, datetime(2020, 3, day))

    ledger = [
        write("stmt_20200101_b1", "statements", "ok", 1),
        write("stmt_20200102_b1", "statements", "ok", 1),
        write("stmt_20200103_b1", "statements", "ok", 1),
        write("min_20200104_b1", "minutes", "ok", 1),
        write("min_20200105_b1", "minutes", "error: timeout", 1),
        write("min_20200105_b1", "minutes", "ok", 2),
        write("min_20200105_b1", "minutes", "ok", 2),
        write("min_20200106_b1", "minutes", "ok", 1),
        write("min_20200106_b1", "minutes", "error: 500", 2),
        write("stmt_20200108_b1", "statements", "ok", 1),
        write("stmt_20200109_b1", "statements", "ok_but_not_exactly", 1),
        write("pc_20200107_b1", "statements", "ok", 1),
    ]
    folder = write_tables(spark, str(tmp_path), raw_files=raw, pdf_pages=pages, fetch_ledger=ledger,
                          conversion_log=[])
    got = [(r.doc_type, r.doc_id, r.meeting_date, r.reason) for r in plans.ledger_catalogue_gaps(spark, folder).collect()]
    assert got == [
        ("minutes", "min_20200105_b1", "20200105", "error: no page text"),
        ("statements", "pc_20200107_b1", "20200107", "no raw file"),
        ("statements", "stmt_20200102_b1", "20200102", "error: empty extraction"),
        ("statements", "stmt_20200103_b1", "20200103", "skip"),
        ("statements", "stmt_20200108_b1", "20200108", "no raw file"),
    ]


def test_reports_convert_only_what_is_new(spark, tmp_path, monkeypatch):
    # Files and pages made up for the test.
    def land(raw, pages):
        write_tables(spark, str(tmp_path), raw_files=raw, pdf_pages=pages, conversion_log=[], fetch_ledger=[])

    converted, convert = [], plans.cv.convert_files

    def watched(files, pages):
        converted.append(sorted(r.doc_id for r in files.select("doc_id").collect()))
        return convert(files, pages)

    monkeypatch.setattr(plans.cv, "convert_files", watched)
    raw = [("minutes", f"min_{year}0105_b1", "html", b"<p>x</p>", T) for year in range(2001, 2013)]
    raw += [("minutes", "min_20130105_b1", "pdf", b"%PDF", T), ("statements", "stmt_20140105_b1", "docx", b"PK", T)]
    land(raw, [])
    counts = [tuple(r) for r in plans.recent_year_counts(spark, str(tmp_path)).collect()]
    assert counts == [(year, 1) for year in range(2003, 2013)]
    assert [tuple(r) for r in plans.corpus_summary(spark, str(tmp_path)).collect()] == [("minutes", 12, 2001, 2012)]
    assert len(converted) == 1
    land([*raw, ("minutes", "min_20120309_b1", "htm", b"<p>y</p>", T)], [("min_20130105_b1", 1, "late page")])
    counts = [tuple(r) for r in plans.recent_year_counts(spark, str(tmp_path)).collect()]
    assert counts == [*((year, 1) for year in range(2004, 2012)), (2012, 2), (2013, 1)]
    assert converted[1:] == [["min_20120309_b1", "min_20130105_b1"]]


def test_preview_converts_a_few_files_of_each_type(spark, tmp_path, monkeypatch):
    raw = [("minutes", f"min_2001{i:04}_b1", "html", b"<p>text %d</p>" % i, T) for i in range(40)]
    raw += [("minutes", f"min_2002{i:04}_b1", "html", b"<nav>menu</nav>", T) for i in range(3)]
    raw += [("statements", f"stmt_2001{i:04}_b1", "html", b"<p>%s</p>" % (b"long " * 200), T) for i in range(40)]
    raw += [("press_conf", "pc_20010101_b1", "docx", b"PK", T)]
    write_tables(spark, str(tmp_path), raw_files=raw, pdf_pages=[], conversion_log=[], fetch_ledger=[])
    converted, convert = [], plans.cv.convert_files

    def watched(files, pages):
        converted.append(files.count())
        return convert(files, pages)

    monkeypatch.setattr(plans.cv, "convert_files", watched)
    found = [tuple(r) for r in plans.latest_document_preview(spark, str(tmp_path)).collect()]
    assert found == [("minutes", "min_20010039_b1", "text 39"), ("statements", "stmt_20010039_b1", ("long " * 100))]
    assert converted == [3, 3]
