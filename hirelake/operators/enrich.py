"""Model enrichment as tables: requests, the attempt log, replies, verdicts and summaries.

Requests are built from the store; a model (see :mod:`hirelake.operators.inference`)
turns them into an attempt log; every other operator here reads that log, so
replies produced elsewhere work equally.  Malformed replies never fail a job:
they resolve to '' or to the all-NS summary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import NS
from ..functions import replies as R
from ..functions.text import memo, strip
from . import state

RETRYABLE = ["rate_limited", "network_error"]
TERMINAL = ["ok", "http_error", "other_error"]
MAX_ATTEMPTS = 3
RETRY_DELAY_SECONDS = 2.0  # the wait before attempt n+1 is this times n

RELEVANCE_PROMPT = (
    "Decide whether this job posting belongs to one of the target data roles.\n"
    "Target roles:\n{roles}\n\n"
    "Job title: \"{title}\"\n"
    "Description: \"{description}\"\n\n"
    "Judge by the daily work that is described, not by single words.\n"
    "Reply with a single word: yes or no."
)

SUMMARY_PROMPT = (
    "Summarise the job description below as a JSON object with exactly these keys:\n"
    "\"about_company\": one or two sentences about the employer;\n"
    "\"responsibilities\": a JSON array of at most five short strings;\n"
    "\"requirements\": a JSON array of at most five short strings.\n"
    "Use only facts from the text. Where the text says nothing for a key, use \"" + NS + "\".\n"
    "Return only the JSON object.\n\n"
    "Description:\n{description}"
)


def _template(template: str, **cols: Column) -> Column:
    """Fill a {name} template with columns, keeping every other character literal."""
    parts: list[Column] = []
    rest = template
    while rest:
        start = rest.find("{")
        if start < 0:
            parts.append(F.lit(rest))
            break
        end = rest.index("}", start)
        if start:
            parts.append(F.lit(rest[:start]))
        parts.append(F.coalesce(cols[rest[start + 1:end]], F.lit("")))
        rest = rest[end + 1:]
    return F.concat(*parts)


def request_id(task: str) -> Column:
    return F.sha2(F.concat_ws("|", F.col("id"), F.lit(task), F.col("prompt")), 256)


def role_text(target_roles: DataFrame) -> Column:
    """The target roles, sorted, one per line, as a value that Spark looks up once per query."""
    names = F.array_sort(F.collect_set("role_name"))
    return target_roles.agg(F.array_join(F.transform(names, lambda r: F.concat(F.lit("- "), r)), "\n")).scalar()


def relevance_requests(pending: DataFrame, roles: Column) -> DataFrame:
    """One yes-or-no prompt per pending posting whose title and description are non-empty."""
    prompt = _template(
        RELEVANCE_PROMPT,
        roles=roles, title=F.col("title"), description=F.col("description"),
    )
    usable = pending.where(
        F.col("title").isNotNull() & (F.col("title") != "") & F.col("description").isNotNull() & (F.col("description") != "")
    )
    out = usable.select("id", F.lit("relevance").alias("task"), prompt.alias("prompt"))
    return out.select(request_id("relevance").alias("request_id"), "id", "task", "prompt")


def summary_requests(pending: DataFrame) -> DataFrame:
    """One JSON-summary prompt per pending posting with a description that is not NS."""
    d = F.col("description")
    usable = pending.where(d.isNotNull() & (d != "") & (strip(d) != F.lit(NS)))
    prompt = _template(SUMMARY_PROMPT, description=d)
    out = usable.select("id", F.lit("summary").alias("task"), prompt.alias("prompt"))
    return out.select(request_id("summary").alias("request_id"), "id", "task", "prompt")


# ---------------------------------------------------------------- attempt log


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """One row per (request_id, attempt); a repeated log row counts once.

    When repeats differ, the earliest (then least) row is taken; ``last_at`` is
    the latest time of them all.
    """
    cols = ["attempted_at", "outcome", "body", "posting_id", "task", "http_status"]
    best = attempts.groupBy("request_id", "attempt").agg(
        F.min(F.struct(*cols)).alias("_a"), F.max("attempted_at").alias("last_at"))
    return best.select("request_id", "attempt", "last_at", *[F.col(f"_a.{c}").alias(c) for c in cols])


def _terminal(outcome: Column, attempt: Column) -> Column:
    return outcome.isin(*TERMINAL) | (attempt >= F.lit(MAX_ATTEMPTS))


def resolve_attempts(attempts: DataFrame) -> DataFrame:
    """Per request: the final outcome and reply, or that it is still open.

    By attempt number, the final attempt is the first that succeeded or failed
    for good, or the third retryable failure; later attempts are ignored.  The
    reply of a final 'ok' is the envelope text ('' when malformed); other final
    outcomes reply ''.  ``last_at`` is when the request's log rows end and
    ``final_at`` when those of its final attempt do.
    """
    rows = distinct_attempts(attempts)
    per_request = Window.partitionBy("request_id")
    final_attempt = F.min(F.when(_terminal(F.col("outcome"), F.col("attempt")), F.col("attempt"))).over(per_request)
    rows = rows.withColumn("_final", final_attempt)
    in_scope = F.col("_final").isNull() | (F.col("attempt") <= F.col("_final"))
    at_final = F.col("attempt") == F.col("_final")
    out = rows.groupBy("request_id").agg(
        F.min("posting_id").alias("posting_id"),
        F.min("task").alias("task"),
        F.max("_final").alias("final_attempt"),
        F.max(F.when(at_final, F.col("outcome"))).alias("outcome"),
        F.max(F.when(at_final, F.col("body"))).alias("_body"),
        F.count_if(in_scope).alias("attempts"),
        F.max("last_at").alias("last_at"),
        F.max(F.when(at_final, F.col("last_at"))).alias("final_at"),
    )
    final = F.col("final_attempt").isNotNull()
    reply = F.when(~final, F.lit(None).cast("string")).when(
        F.col("outcome") == "ok", R.envelope_text(F.col("_body"))
    ).otherwise(F.lit(""))
    return out.select(
        "request_id", "posting_id", "task", final.alias("final"),
        F.col("final_attempt").cast("int"), "outcome", reply.alias("reply"),
        F.col("attempts").cast("int"), "last_at", "final_at",
    )


RESOLVED_COLUMNS = ["request_id", "posting_id", "task", "final", "final_attempt", "outcome", "reply", "attempts"]


def response_text(attempts: DataFrame) -> DataFrame:
    """Reply text of each successful (request_id, attempt) envelope."""
    ok = attempts.where(F.col("outcome") == "ok")
    one = ok.groupBy("request_id", "attempt").agg(F.min("body").alias("body"))
    return one.select("request_id", "attempt", R.envelope_text("body").alias("text"))


def retry_schedule(attempts: DataFrame) -> DataFrame:
    """Open requests with their next attempt number and when it is due.

    The wait before attempt n+1 is ``RETRY_DELAY_SECONDS * n`` after the latest
    row of attempt n, the highest logged.
    """
    resolved = resolve_attempts(attempts).where(~F.col("final")).select("request_id", "posting_id", "task")
    latest = attempts.groupBy("request_id", "attempt").agg(F.max("attempted_at").alias("at"))
    top = latest.groupBy("request_id").agg(F.max(F.struct("attempt", "at")).alias("_t"))
    due = top.select(
        "request_id",
        F.least(F.col("_t.attempt") + 1, F.lit(MAX_ATTEMPTS)).cast("int").alias("next_attempt"),
        (F.col("_t.at") + F.make_dt_interval(secs=F.col("_t.attempt") * F.lit(RETRY_DELAY_SECONDS))).alias("due_at"),
    )
    return resolved.join(due, "request_id").select("request_id", "posting_id", "task", "next_attempt", "due_at")


def latest_replies(resolved: DataFrame, task: str) -> DataFrame:
    """Per posting, the reply of its final request of a task whose log ends latest."""
    final = resolved.where(F.col("final") & (F.col("task") == task))
    best = final.groupBy("posting_id").agg(F.max(F.struct("last_at", "request_id", "reply")).alias("_r"))
    return best.select(F.col("posting_id").alias("id"), F.col("_r.reply").alias("reply"))


def reuse_replies(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Answers for open requests from requests that asked the same and got a reply.

    A request is open while no attempt settled it.  Task and prompt must be equal
    to the letter; they are compared by digest, so no prompt crosses a shuffle.
    Of several answered requests the one settled last gives the reply, then the
    one with the least id.  Open requests without a match give no row.
    """
    asked = requests.select("request_id", "posting_id", "task", F.sha2("prompt", 256).alias("prompt_digest"))
    settled = resolve_attempts(attempts).where("final").select("request_id", "outcome", "reply", "final_at")
    answered = settled.where((F.col("outcome") == "ok") & (strip("reply") != "")).join(asked, "request_id")
    newest_first = F.struct((-F.unix_micros("final_at")).alias("age"), F.col("request_id").alias("source_request_id"), "reply")
    source = answered.groupBy("task", "prompt_digest").agg(F.min(newest_first).alias("source"))
    return asked.join(settled, "request_id", "left_anti").join(source, ["task", "prompt_digest"]).select(
        "request_id", "posting_id", "task", "source.source_request_id", "source.reply")


# ---------------------------------------------------------------- verdicts and summaries


def relevance_verdicts(pending: DataFrame, replies: DataFrame) -> DataFrame:
    """Verdict per pending posting: TRUE only for the reply 'yes' (stripped, any case).

    A missing reply is '' and so FALSE.  ``model_failed`` marks rows that were
    due a request but got the empty reply.
    """
    joined = pending.join(replies, "id", "left")
    reply = F.coalesce(F.col("reply"), F.lit(""))
    due = (
        F.col("title").isNotNull() & (F.col("title") != "")
        & F.col("description").isNotNull() & (F.col("description") != "")
    )
    return joined.select(
        "id",
        (F.lower(strip(reply)) == F.lit("yes")).alias("is_relevant"),
        (due & (reply == F.lit(""))).alias("model_failed"),
    )


def _accept_repeated_keys(df: DataFrame) -> None:
    """Let the session's JSON parser take objects that repeat a key; the last value wins."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_summaries(pending: DataFrame, replies: DataFrame) -> DataFrame:
    """Company line and two lists per pending posting; the all-NS summary when unusable."""
    _accept_repeated_keys(pending)
    joined = pending.select("id").join(replies, "id", "left")
    parsed = joined.select("id", R.summary_object(F.col("reply")).alias("_obj"))
    return parsed.select("id", *memo(("summary",), _summary_columns))


def _summary_columns() -> list[Column]:
    obj = F.col("_obj")
    ok = obj.isNotNull()
    ns_list = F.array(F.lit(NS))
    return [
        F.when(ok, R.about_company(obj)).otherwise(F.lit(NS)).alias("about_company"),
        F.when(ok, R.or_ns(R.summary_list(R.as_variant(obj, "$.responsibilities")))).otherwise(ns_list).alias("responsibilities"),
        F.when(ok, R.or_ns(R.summary_list(R.as_variant(obj, "$.requirements")))).otherwise(ns_list).alias("requirements"),
        ok.alias("parse_ok"),
    ]


def summary_lists(attempts: DataFrame) -> DataFrame:
    """List coercion of both list fields of every final 'ok' summary reply that is a JSON object."""
    _accept_repeated_keys(attempts)
    resolved = resolve_attempts(attempts).where(
        F.col("final") & (F.col("task") == "summary") & (F.col("outcome") == "ok")
    )
    parsed = resolved.select("request_id", R.summary_object(F.col("reply")).alias("obj")).where(F.col("obj").isNotNull())
    fields = F.array(
        F.struct(F.lit("responsibilities").alias("field"), R.summary_list(R.as_variant(F.col("obj"), "$.responsibilities")).alias("items")),
        F.struct(F.lit("requirements").alias("field"), R.summary_list(R.as_variant(F.col("obj"), "$.requirements")).alias("items")),
    )
    return parsed.select("request_id", F.inline(fields))


def verdicts_for(postings: DataFrame, attempts: DataFrame, as_of: dt.date) -> DataFrame:
    replies = latest_replies(resolve_attempts(attempts), "relevance")
    return relevance_verdicts(state.pending_relevance(postings, as_of), replies)


def summaries_for(postings: DataFrame, attempts: DataFrame, as_of: dt.date) -> DataFrame:
    replies = latest_replies(resolve_attempts(attempts), "summary")
    return parse_summaries(state.pending_summary(postings, as_of), replies)


# ---------------------------------------------------------------- DuckDB statements of the same results
# Each states, in DuckDB SQL over the tables registered as views, what the job of
# the same name returns; the tests compare the two.

_REPLY_TEXT = """CASE WHEN json_valid({body}) AND json_type({body}, '$.candidates[0].content.parts[0].text') = 'VARCHAR'
       THEN json_extract_string({body}, '$.candidates[0].content.parts[0].text') ELSE '' END"""

_DISTINCT_ATTEMPTS = """
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, attempt
      ORDER BY attempted_at, outcome, body NULLS FIRST, posting_id, task, http_status NULLS FIRST) AS rn
    FROM model_attempts) WHERE rn = 1
"""

RESOLVE_ATTEMPTS_SQL = f"""
WITH d AS ({_DISTINCT_ATTEMPTS}),
f AS (
  SELECT request_id, min(posting_id) AS posting_id, min(task) AS task,
         min(attempt) FILTER (WHERE outcome IN ('ok', 'http_error', 'other_error') OR attempt >= 3) AS final_attempt
  FROM d GROUP BY request_id)
SELECT f.request_id, f.posting_id, f.task, f.final_attempt IS NOT NULL AS final,
       f.final_attempt::INTEGER AS final_attempt, x.outcome,
       CASE WHEN f.final_attempt IS NULL THEN NULL
            WHEN x.outcome = 'ok' THEN {_REPLY_TEXT.format(body="x.body")} ELSE '' END AS reply,
       (SELECT count(*) FROM d WHERE d.request_id = f.request_id
          AND (f.final_attempt IS NULL OR d.attempt <= f.final_attempt))::INTEGER AS attempts
FROM f LEFT JOIN d x ON x.request_id = f.request_id AND x.attempt = f.final_attempt
"""

RESPONSE_TEXT_SQL = f"""
SELECT request_id, attempt, {_REPLY_TEXT.format(body="body")} AS text
FROM (SELECT request_id, attempt, min(body) AS body FROM model_attempts WHERE outcome = 'ok' GROUP BY ALL)
"""

RETRY_SCHEDULE_SQL = f"""
WITH r AS ({RESOLVE_ATTEMPTS_SQL}),
top AS (
  SELECT request_id, max(attempt) AS attempt FROM model_attempts GROUP BY request_id),
latest AS (
  SELECT m.request_id, t.attempt, max(m.attempted_at) AS last_at
  FROM model_attempts m JOIN top t ON m.request_id = t.request_id AND m.attempt = t.attempt
  GROUP BY ALL)
SELECT r.request_id, r.posting_id, r.task, least(l.attempt + 1, 3)::INTEGER AS next_attempt,
       l.last_at + to_seconds(2 * l.attempt) AS due_at
FROM r JOIN latest l ON r.request_id = l.request_id
WHERE NOT r.final
"""

REUSE_REPLIES_SQL = rf"""
WITH r AS ({RESOLVE_ATTEMPTS_SQL}),
answered AS (
  SELECT q.task, q.prompt, r.request_id, r.reply,
         (SELECT max(attempted_at) FROM model_attempts m WHERE m.request_id = r.request_id AND m.attempt = r.final_attempt) AS final_at
  FROM r JOIN model_requests q ON q.request_id = r.request_id
  WHERE r.outcome = 'ok' AND regexp_matches(r.reply, '[^\s\x{{a0}}]'))
SELECT o.request_id, o.posting_id, o.task, a.request_id AS source_request_id, a.reply
FROM model_requests o JOIN answered a ON a.task = o.task AND a.prompt = o.prompt
WHERE o.request_id NOT IN (SELECT request_id FROM r WHERE final)
QUALIFY row_number() OVER (PARTITION BY o.request_id ORDER BY a.final_at DESC, a.request_id) = 1
"""
