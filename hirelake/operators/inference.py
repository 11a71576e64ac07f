"""Scoring request tables with a caller-supplied model, one attempt row per call.

The model is built once per partition by a factory the caller passes, so
clients, sessions and weights are not shipped per row.  Each request is tried
up to three times; rate limits and network errors are retried after
``2 s x attempt``, every other failure is final.  The output is an attempt log
with the same columns as the stored one, so resolution and parsing downstream
are identical whether replies came from here or from elsewhere.

Calls are costly and not repeatable: write the log once and read it back
before using it (the jobs do), so task retries of later stages never call the
model again.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import files
from ..sources.schemas import MODEL_ATTEMPTS
from ..sources.tables import stored
from .enrich import MAX_ATTEMPTS, RETRY_DELAY_SECONDS, retry_schedule


@dataclass(frozen=True)
class ModelReply:
    """What one call returned: an outcome name, the HTTP status and the raw body."""

    outcome: str  # ok, rate_limited, network_error, http_error or other_error
    http_status: int | None
    body: str | None


Model = Callable[[str], ModelReply]
ModelFactory = Callable[[], Model]


def envelope(text: str) -> str:
    """A response body in the hosted model's envelope shape."""
    return json.dumps({"candidates": [{"content": {"parts": [{"text": text}], "role": "model"}}]}, ensure_ascii=False)


def call_with_retries(model: Model, prompt: str | None, first_attempt: int = 1, last_attempt: int = MAX_ATTEMPTS,
                      sleep: Callable[[float], None] = time.sleep,
                      clock: Callable[[], dt.datetime] | None = None) -> list[tuple[int, ModelReply, dt.datetime]]:
    """Call until a final outcome or the last attempt; return (attempt, reply, time) rows.

    Without a prompt the model is not called and the request fails for good.
    """
    now = clock or (lambda: dt.datetime.now(dt.timezone.utc))
    rows = []
    for attempt in range(first_attempt, last_attempt + 1):
        at = now()
        try:
            reply = model(prompt) if prompt is not None else ModelReply("other_error", None, None)
        except (ConnectionError, TimeoutError) as exc:
            reply = ModelReply("network_error", None, str(exc))
        except Exception as exc:  # a broken client is a final failure, never a crashed task
            reply = ModelReply("other_error", None, str(exc))
        rows.append((attempt, reply, at))
        if reply.outcome not in ("rate_limited", "network_error"):
            break
        if attempt < last_attempt:
            sleep(RETRY_DELAY_SECONDS * attempt)
    return rows


def batch_inference(requests: DataFrame, model_factory: ModelFactory, partitions: int | None = None,
                    attempt_col: str | None = None) -> DataFrame:
    """Score a request table in parallel, giving one attempt-log row per call.

    ``partitions`` bounds how many model clients run at once.  With
    ``attempt_col`` each request is called once, as the attempt of that number.
    """
    cols = ["request_id", "id", "task", "prompt"] + ([attempt_col] if attempt_col else [])
    reqs = requests.select(*cols)
    if partitions:
        reqs = reqs.repartition(partitions, "request_id")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for pdf in batches:
            out = []
            for rec in pdf.itertuples(index=False):
                first, last = [int(getattr(rec, attempt_col))] * 2 if attempt_col else (1, MAX_ATTEMPTS)
                for attempt, reply, at in call_with_retries(model, rec.prompt, first, last):
                    out.append((rec.request_id, rec.id, rec.task, attempt, reply.outcome,
                                reply.http_status, reply.body, at))
            yield pd.DataFrame(out, columns=[f.name for f in MODEL_ATTEMPTS.fields]).astype(
                {"attempt": "int32", "http_status": "Int32"}
            )

    return reqs.mapInPandas(score, MODEL_ATTEMPTS)


def sliced_inference(requests: DataFrame, model_factory: ModelFactory, folder: str, slices: int = 16) -> DataFrame:
    """``batch_inference`` in slices that are written one by one, for models whose calls are costly.

    Each finished slice is a complete folder under ``folder``.  After a failure,
    call it again with the same requests and folder: finished slices are read
    back and only the others go to the model.
    """
    spark = requests.sparkSession
    slice_of = F.pmod(F.xxhash64("request_id"), F.lit(slices))
    paths = [f"{folder}/slice{n:05d}" for n in range(slices)]
    for n, path in enumerate(paths):
        if not files.is_complete(spark, path):
            batch_inference(requests.where(slice_of == n), model_factory).write.mode("append").parquet(path)
    return spark.read.schema(MODEL_ATTEMPTS).parquet(*paths)


def retry_rounds(log: DataFrame, prompts: DataFrame, model_factory: ModelFactory) -> DataFrame:
    """Re-issue the open requests of an attempt log round by round until each is final.

    Every round makes one attempt per open request, logged at the time it was
    due, and writes only its own rows.  ``prompts`` holds ``posting_id, task,
    prompt``; a request without one is closed as failed.  Result: the grown log.
    """
    for _ in range(MAX_ATTEMPTS):
        still_open = stored(retry_schedule(log), "open_requests")
        if still_open.isEmpty():
            break
        # Prompts are long but compress well, so Spark takes them for small; merging keeps them from being gathered for a broadcast.
        keys = ["posting_id", "task"]
        asked = prompts.join(still_open.select(*keys).distinct(), keys, "left_semi").hint("merge")
        due = stored(still_open.join(asked, keys, "left").withColumnRenamed("posting_id", "id"), "due_requests")
        made = batch_inference(due, model_factory, attempt_col="next_attempt").drop("attempted_at")
        made = made.join(due.select("request_id", F.col("due_at").alias("attempted_at")), "request_id")
        log = log.unionByName(stored(made.select(*MODEL_ATTEMPTS.names), "retry_round"))
    return log
