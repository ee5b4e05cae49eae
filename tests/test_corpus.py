"""A corpus built from nothing, in one run or in several. Pages and responses are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

from tables import write_tables

from docsignals.plans import corpus
from docsignals.plans.catalogue import CATALOGUE_SCHEMA
from docsignals.sources.files import read_csv_dataset

T = datetime(2020, 5, 1)
RUN_DATE = date(2024, 1, 15)


def state(rows) -> list[tuple]:
    return [tuple(r) for r in rows.collect()]


def last_catalogue(spark, out_dir: str, run: int) -> list[tuple]:
    rows = read_csv_dataset(spark, f"{out_dir}/run={run}/catalogue", CATALOGUE_SCHEMA)
    return [tuple(r) for r in rows.drop("download_date").collect()]


def test_years_in_turn_end_like_one_run(spark, sf001, scratch):
    whole = state(corpus.extend_corpus(spark, sf001, f"{scratch}/whole", run_date=RUN_DATE))
    corpus.extend_corpus(spark, sf001, f"{scratch}/parts", 2000, 2012, RUN_DATE)
    parts = state(corpus.extend_corpus(spark, sf001, f"{scratch}/parts", 2013, run_date=RUN_DATE))
    assert parts == whole and len({r[0] for r in whole}) == len(whole)
    catalogue = last_catalogue(spark, f"{scratch}/whole", 1)
    assert last_catalogue(spark, f"{scratch}/parts", 2) == catalogue
    assert {r[0] for r in catalogue} == {r[0] for r in whole if r[5] == "ok"}


def test_a_later_run_retries_what_failed(spark, tmp_path, scratch):
    def crawl(second: list[tuple], pages: list[tuple]) -> str:
        first = [
            ("https://x.example.org/b1/stmt-20200129.htm", 200, b"<p>text</p>", None, T),
            ("https://x.example.org/b1/min-20200129.pdf", 200, b"%PDF", None, T),
            ("https://x.example.org/b1/stmt-20200318.htm", 503, None, None, T),
            ("https://x.example.org/b1/min-20200318.pdf", 404, None, None, T),
        ]
        html = '<a href="monetary20200129a.htm">x</a><a href="monetary20200318a.htm">x</a>'
        templates = [("statements", "stmt", "statement", None, 1, "https://x.example.org/{issuer}/stmt-{date}.htm"),
                     ("minutes", "min", "minutes", None, 1, "https://x.example.org/{issuer}/min-{date}.pdf")]
        return write_tables(spark, str(tmp_path), calendar_pages=[(1, "b1", "u", html, T)], doc_sources=templates,
                            http_fetches=first + second, pdf_pages=pages)

    first = state(corpus.extend_corpus(spark, crawl([], []), scratch))
    assert [(r[0], r[3], r[5]) for r in first] == [
        ("min_20200129_b1", "ok", "error: no page text"), ("min_20200318_b1", "not_found", None),
        ("stmt_20200129_b1", "ok", "ok"), ("stmt_20200318_b1", "error: 503", None)]
    assert state(corpus.extend_corpus(spark, str(tmp_path), scratch)) == first
    later = datetime(2020, 6, 1)
    folder = crawl([("https://x.example.org/b1/stmt-20200318.htm", 200, None, None, later)], [("min_20200129_b1", 1, "page")])
    third = state(corpus.extend_corpus(spark, folder, scratch))
    assert [(r[0], r[3], r[5]) for r in third] == [
        ("min_20200129_b1", "ok", "ok"), ("min_20200318_b1", "not_found", None),
        ("stmt_20200129_b1", "ok", "ok"), ("stmt_20200318_b1", "ok", "error: empty extraction")]
    attempted = [r.doc_id for r in spark.read.parquet(f"{scratch}/run=3/outcomes").collect()]
    assert sorted(attempted) == ["min_20200318_b1", "stmt_20200318_b1"]
