"""Collection: calendar links, tasks, first-available resolution and the ledger."""

from __future__ import annotations

from datetime import datetime

import pytest
from tables import DOC_SOURCES, write_tables

from docsignals.operators import ledger as lg
from docsignals.plans import collection as plans
from docsignals.sources.storage import read_latest
from docsignals.sources.tables import TABLE_SCHEMAS, Tables

BASE = "https://b1.cb.example.org"
DATES = [f"202001{d:02d}" for d in range(1, 9)]


def urls(d):
    return [f"{BASE}/news/monetary{d}a.htm", f"{BASE}/archive/2020/monetary{d}a.htm", f"{BASE}/old/stmt/{d}.htm"]


def fetch(url, code, error=None, hour=1):
    body = b"<p>body</p>" if code == 200 else None
    return (url, code, body, error, datetime(2020, 2, 1, hour))


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("collect"))
    links = "".join(f'<a href="/x/MONETARY{d}a.htm">{d}</a>' for d in DATES)
    # Decoys: a reference number, nine digits after the keyword, and a link outside the year range.
    html = f"<html><p>ref 12345678</p><a href='monetary123456789'>x</a>{links}<a href='monetary19990101a'>old</a></html>"
    pages = [(1, "b1", f"{BASE}/calendar/2020.htm", html, datetime(2020, 3, 1))]
    u = {d: urls(d) for d in DATES}
    fetches = [
        fetch(u[DATES[0]][0], 200), fetch(u[DATES[0]][1], 200),
        fetch(u[DATES[1]][0], 404), fetch(u[DATES[1]][1], 200),
        fetch(u[DATES[2]][0], 404), fetch(u[DATES[2]][1], 500, "500 Server Error"), fetch(u[DATES[2]][2], 200),
        fetch(u[DATES[3]][0], None, "Read timed out."), fetch(u[DATES[3]][1], 200),
        fetch(u[DATES[4]][0], 404), fetch(u[DATES[4]][1], 404),
        fetch(u[DATES[6]][0], 503, None, hour=1), fetch(u[DATES[6]][0], 200, hour=2),  # re-crawled later
        fetch(u[DATES[7]][0], 200),
    ]
    old = datetime(2020, 1, 20)
    ledger = [
        (f"stmt_{DATES[5]}_b1", DATES[5], "statements", "html", u[DATES[5]][0], "error: 500 Server Error", old),
        (f"stmt_{DATES[6]}_b1", DATES[6], "statements", "html", u[DATES[6]][0], "error: Read timed out.", old),
        (f"stmt_{DATES[7]}_b1", DATES[7], "statements", "html", u[DATES[7]][0], "ok", old),
    ]
    statements = [r for r in DOC_SOURCES if r[0] == "statements"]
    return write_tables(spark, folder, calendar_pages=pages, http_fetches=fetches, fetch_ledger=ledger,
                        doc_sources=statements)


def test_calendar(spark, crawl):
    found = sorted(r.meeting_date for r in plans.extract_calendar_dates(spark, crawl).collect())
    assert found == sorted(DATES + ["19990101"])
    merged = [r.meeting_date.strftime("%Y%m%d") for r in plans.merge_calendars(spark, crawl).collect()]
    assert merged == DATES
    new = [r.meeting_date.strftime("%Y%m%d") for r in plans.new_calendar_dates(spark, crawl).collect()]
    assert new == ["19990101"] + DATES[:5]


def test_outcomes_and_rerun(spark, crawl, scratch):
    out = plans.run_collection(spark, crawl, scratch, run_time=datetime(2020, 3, 2))
    got = {r.meeting_date: (r.status, r.url) for r in out.collect()}
    u = {d: urls(d) for d in DATES}
    assert got == {
        DATES[0]: ("ok", u[DATES[0]][0]),
        DATES[1]: ("ok", u[DATES[1]][1]),
        DATES[2]: ("error: 500 Server Error", u[DATES[2]][1]),
        DATES[3]: ("error: Read timed out.", u[DATES[3]][0]),
        DATES[4]: ("not_found", ""),
        DATES[5]: ("not_found", ""),
        DATES[6]: ("ok", u[DATES[6]][0]),
    }
    summary = spark.read.parquet(f"{scratch}/summary").first()
    assert tuple(summary) == (3, 1, 2, 2)
    log = read_latest(spark, f"{scratch}/ledger", TABLE_SCHEMAS["fetch_ledger"])
    current = {r.meeting_date: r.status for r in lg.current_fetch_ledger(log).collect()}
    assert current == {
        DATES[0]: "ok", DATES[1]: "ok", DATES[2]: "error: 500 Server Error", DATES[3]: "error: Read timed out.",
        DATES[5]: "error: 500 Server Error", DATES[6]: "ok", DATES[7]: "ok",
    }
    raw = spark.read.parquet(f"{scratch}/raw_files")
    assert sorted(r.doc_id for r in raw.collect()) == sorted(f"stmt_{DATES[i]}_b1" for i in (0, 1, 6))
    again = plans.run_collection(spark, crawl, f"{scratch}/second", fetch_ledger=log)
    assert sorted(r.meeting_date for r in again.collect()) == [DATES[i] for i in (2, 3, 4, 5)]


def test_summary_matches_job(spark, crawl):
    assert tuple(plans.fetch_run_summary(spark, crawl).first()) == (3, 1, 2, 2)


def test_ledger_reports(spark, crawl):
    t = Tables(spark, crawl)
    assert [tuple(r) for r in plans.failed_downloads(spark, crawl).collect()] == [
        (f"stmt_{DATES[5]}_b1", "error: 500 Server Error"), (f"stmt_{DATES[6]}_b1", "error: Read timed out.")
    ]
    assert [tuple(r) for r in plans.downloads_by_year(spark, crawl).collect()] == [(2020, 1)]
    assert t.fetch_ledger.count() == 3
