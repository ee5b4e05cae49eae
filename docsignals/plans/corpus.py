"""Building a corpus from nothing: plan, download, convert and catalogue, over any number of runs.

A corpus folder holds one folder for each run, ``run=N``, with the run's outcomes, raw files, texts,
catalogue and count reports, and the download and conversion ledgers as the run left them. A run
continues from the ledgers of the last complete one.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsignals.operators import catalog as ca
from docsignals.operators import convert as cv
from docsignals.operators import ledger as lg
from docsignals.plans.catalogue import write_catalogue
from docsignals.plans.collection import OUTCOME_SCHEMA, START_YEAR, run_collection
from docsignals.sources.files import store_texts
from docsignals.sources.storage import child_names, new_work_dir, path_exists, read_latest, write_snapshot
from docsignals.sources.tables import TABLE_SCHEMAS, Tables


def _read_runs(spark: SparkSession, out_dir: str, runs: list[int], name: str, schema: str) -> DataFrame:
    """One table of all given runs, with the number of the ``run``."""
    parts = (spark.read.schema(schema).parquet(f"{out_dir}/run={n}/{name}").withColumn("run", F.lit(n)) for n in runs)
    return reduce(DataFrame.unionByName, parts)


def extend_corpus(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    start_year: int = START_YEAR,
    end_year: int | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Take the meetings of some years into the corpus at ``out_dir``, which may not exist yet.

    Only downloads and conversions that are not 'ok' are attempted, so running one range of years
    after another ends like one run over both, and a repeated run retries what failed. Returns the
    state of every task planned so far: doc_id, doc_type, meeting_date, fetch_status, url,
    conversion_status (null without a file) and chair_regime. The catalogue holds the converted ones.
    """
    t, when = Tables(spark, folder), datetime.now(timezone.utc)
    begun = sorted(int(name[4:]) for name in child_names(spark, out_dir) if name.startswith("run="))
    runs = [n for n in begun if path_exists(spark, f"{out_dir}/run={n}/catalogue/_SUCCESS")]
    here, before = f"{out_dir}/run={(begun or [0])[-1] + 1}", f"{out_dir}/run={(runs or [0])[-1]}"

    fetched = read_latest(spark, f"{before}/ledger", TABLE_SCHEMAS["fetch_ledger"])
    run_collection(spark, folder, here, fetched, when, start_year=start_year, end_year=end_year)
    runs.append((begun or [0])[-1] + 1)

    body = "doc_id string, file_ext string, content binary, landed_at timestamp, doc_type string"
    files = _read_runs(spark, out_dir, runs, "raw_files", body)
    files = cv.raw_file_rows(files.withColumn("content", F.coalesce("content", F.lit(b""))))
    log = read_latest(spark, f"{before}/conversion_log", TABLE_SCHEMAS["conversion_log"])
    pending = cv.pending_conversions(files, lg.current_conversion_ledger(log))
    cv.convert_files(pending, t.pdf_pages).write.parquet(f"{here}/results")
    results = spark.read.schema(cv.FILE_RESULT_SCHEMA).parquet(f"{here}/results")
    store_texts(cv.chosen_texts(results), f"{here}/texts")
    write_snapshot(lg.append_conversion_writes(log, cv.document_status(results), when), f"{here}/conversion_log")
    done = lg.current_conversion_ledger(log).where(lg.is_ok(F.col("status"))).select("doc_type", "doc_id")
    cv.conversion_run_summary(results, done).write.parquet(f"{here}/conversion_summary")

    statuses = lg.current_conversion_ledger(read_latest(spark, f"{here}/conversion_log", TABLE_SCHEMAS["conversion_log"]))
    ledger = lg.current_fetch_ledger(read_latest(spark, f"{here}/ledger", TABLE_SCHEMAS["fetch_ledger"]))
    converted = statuses.where(lg.is_ok(F.col("status"))).select("doc_type", "doc_id")
    write_catalogue(ca.build_catalogue(converted, ledger, files, t.chair_terms, run_date or when.date()), f"{here}/catalogue")

    outcomes = _read_runs(spark, out_dir, runs, "outcomes", OUTCOME_SCHEMA)
    last = F.max_by(F.struct("meeting_date", F.col("status").alias("fetch_status"), "url"), "run").alias("last")
    tasks = outcomes.groupBy("doc_id", "doc_type").agg(last).select("doc_id", "doc_type", "last.*")
    tasks = tasks.withColumn("meeting_date", F.try_to_date("meeting_date", "yyyyMMdd"))
    tasks = tasks.join(statuses.select("doc_type", "doc_id", F.col("status").alias("conversion_status")), ["doc_type", "doc_id"], "left")
    columns = ["doc_id", "doc_type", "meeting_date", "fetch_status", "url", "conversion_status", "chair_regime"]
    return ca.attach_regime(tasks, t.chair_terms, "meeting_date").select(*columns).orderBy("doc_id")


def build_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """A whole first run over all years from 2000 on: the state of every task."""
    return extend_corpus(spark, folder, new_work_dir(spark, "corpus"))
