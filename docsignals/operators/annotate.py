"""Batch annotation with caller-supplied models.

``annotate_documents`` scores requests as Spark tasks and appends the replies to the
response table. Callers pass a bounded number of requests at a time, so a stopped run
loses at most those, and a rerun only sends what is still pending. Every call is
isolated: an exception becomes an error row, never a failed job. Calls are paced per
task so that the whole run stays within ``calls_per_second``.

Task retries can repeat a call, so delivery is at-least-once; readers keep one
reply per request (see ``current_replies``). Keep speculative execution off for
paid calls.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsignals.config import MACRO_PROMPT
from docsignals.operators.replies import justification

# score(model_id, message, max_tokens, temperature) -> {"raw", "input_tokens", "output_tokens"}
ScoreFn = Callable[[str, str, int, float], dict[str, Any]]

RESPONSE_SCHEMA = (
    "doc_id bigint, model_key string, prompt_key string, request_hash string, raw string, "
    "input_tokens bigint, output_tokens bigint, error string, received_at timestamp"
)


def _scorer(score: ScoreFn, min_interval: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = 0.0
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                wait = last + min_interval - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                raw = tin = tout = err = None
                try:
                    reply = score(row.model_id, row.message, int(row.max_tokens), float(row.temperature))
                    raw = reply.get("raw")
                    tin = reply.get("input_tokens")
                    tout = reply.get("output_tokens")
                except Exception as exc:  # each call fails on its own
                    err = f"{type(exc).__name__}: {exc}"
                out.append(
                    {
                        "doc_id": row.doc_id,
                        "model_key": row.model_key,
                        "prompt_key": row.prompt_key,
                        "request_hash": row.request_hash,
                        "raw": raw,
                        "input_tokens": None if tin is None else int(tin),
                        "output_tokens": None if tout is None else int(tout),
                        "error": err,
                        "received_at": pd.Timestamp(datetime.now(timezone.utc)),
                    }
                )
            yield pd.DataFrame(
                out,
                columns=["doc_id", "model_key", "prompt_key", "request_hash", "raw", "input_tokens",
                         "output_tokens", "error", "received_at"],
            )

    return run


def annotate_documents(
    requests: DataFrame,
    score: ScoreFn,
    responses_path: str,
    *,
    calls_per_second: float = 2.0,
    partitions: int | None = None,
) -> None:
    """Score every request with status ok and append the replies to ``responses_path``.

    ``requests`` has the columns of ``render_requests`` (doc_id, model_key, prompt_key,
    model_id, max_tokens, temperature, message, status, request_hash). ``partitions``
    tasks call at once, by default as many as the cluster has cores.
    """
    partitions = partitions or requests.sparkSession.sparkContext.defaultParallelism
    todo = requests.where(F.col("status") == "ok").select(
        "doc_id", "model_key", "prompt_key", "model_id", "max_tokens", "temperature", "message", "request_hash"
    )
    min_interval = partitions / calls_per_second if calls_per_second > 0 else 0.0
    replies = todo.repartition(partitions, "request_hash").mapInPandas(_scorer(score, min_interval), RESPONSE_SCHEMA)
    replies.write.mode("append").parquet(responses_path)


def backfill_justifications(
    routed_docs: DataFrame,
    replies: DataFrame,
    models: list[str] | tuple[str, ...],
    existing: DataFrame | None = None,
) -> DataFrame:
    """Each model's macro justification per document from stored replies.

    ``routed_docs``: doc_id and ``no_text``, whether its text is blank; ``replies``: current replies. A justification
    already present in ``existing`` (doc_id, model_key, justification) is kept.
    ``needs_call`` marks documents with text but no successful macro reply.
    """
    docs = routed_docs.select("doc_id", "no_text").withColumn(
        "model_key", F.explode(F.array(*[F.lit(m) for m in models]))
    )
    macro = replies.where((F.col("prompt_key") == MACRO_PROMPT) & (F.col("status") == "ok")).select(
        "doc_id", "model_key", justification(F.col("clean")).alias("_new"), F.lit(True).alias("_has_reply")
    )
    out = docs.join(macro, ["doc_id", "model_key"], "left")
    just = F.col("_new")
    if existing is not None:
        prior = existing.select("doc_id", "model_key", F.col("justification").alias("_old"))
        out = out.join(prior, ["doc_id", "model_key"], "left")
        just = F.coalesce(F.col("_old"), F.col("_new"))
    needs = F.col("_has_reply").isNull() & ~F.col("no_text")
    return out.select("doc_id", "model_key", just.alias("justification"), needs.alias("needs_call"))
