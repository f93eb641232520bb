"""What clients do in one sitting: their requests cut at half an hour of silence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jotbook.operators.ordered import BUCKET, SeqBuckets, last_before
from jotbook.plans.context import LogRun, publish
from jotbook.plans.replay_jobs import REPLAY_OUTCOMES_CTE
from jotbook.session import materialize

SILENCE = dt.timedelta(minutes=30)
SESSION = ["remote_addr", "started_at"]


def with_sessions(requests: DataFrame, silence: dt.timedelta = SILENCE) -> DataFrame:
    """Add ``started_at``, the first time of the session that a request belongs to.

    Takes distinct requests with ``seq``, ``ts`` and ``remote_addr``. A session ends when the client
    is silent for ``silence`` or longer. Both scans go by time in buckets, so a client with a
    large share of all requests is spread over many tasks.
    """
    micros = F.unix_micros(F.col("ts").cast("timestamp"))
    timed = materialize(requests.withColumn("_micros", micros), "timed")
    rows = timed.withColumns({BUCKET: SeqBuckets.fit(timed, "_micros").of(F.col("_micros")),
                              "_order": F.struct("ts", "seq")})
    rows = last_before(rows, "remote_addr", "ts", "_before", seq="_order")
    begins = F.col("_before").isNull() | (F.col("ts") - F.col("_before") >= F.lit(silence))
    rows = rows.withColumn("_start", F.when(begins, F.col("ts")))
    return (last_before(rows, "remote_addr", "_start", "started_at", seq="_order", inclusive=True)
            .drop("_micros", "_order", "_before", "_start", BUCKET))


def client_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per session of a client: its span, its requests, and the distinct notes that it
    read, created, updated and deleted. Which notes these were is written as a table of its own."""
    run = LogRun(spark, folder, content=False)
    requests = with_sessions(run.classified.select("seq", "ts", "remote_addr"))
    done = materialize(requests.join(run.judged.select("seq", "op", "id", "hit"), "seq", "left"), "session_requests")

    def did(op: str) -> Column:
        return (F.col("op") == op) & F.col("hit")

    touched = publish(done.where("id is not null and hit").groupBy(*SESSION, "id").agg(
        *(F.max(did(op)).alias(name) for op, name in (("get", "read"), ("create", "created"), ("update", "updated"),
                                                      ("delete", "deleted")))), "session_notes")
    notes = touched.groupBy(*SESSION).agg(*(F.count_if(name).alias(f"n_{name}") for name in ("read", "updated", "deleted")))
    sessions = done.groupBy(*SESSION).agg(
        F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("op") == "list").alias("n_lists"),
        F.count_if(F.col("op") == "create").alias("n_created"))
    counts = {name: F.coalesce(name, F.lit(0)).cast("bigint") for name in ("n_read", "n_updated", "n_deleted")}
    return publish(sessions.join(notes, SESSION, "left").withColumns(counts).select(
        *SESSION, "ended_at", "n_requests", "n_lists", "n_read", "n_created", "n_updated", "n_deleted"), "sessions")


CLIENT_SESSIONS_SQL = "WITH " + REPLAY_OUTCOMES_CTE + """,
requests AS (SELECT DISTINCT ON (seq) seq, ts, remote_addr FROM note_requests),
gaps AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY remote_addr ORDER BY ts, seq) >= INTERVAL 30 MINUTE, true) AS starts
    FROM requests),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY remote_addr ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS number FROM gaps)
SELECT n.remote_addr, min(n.ts) AS started_at, max(n.ts) AS ended_at, count(*) AS n_requests,
    count(*) FILTER (WHERE o.op = 'list') AS n_lists,
    count(DISTINCT o.id) FILTER (WHERE o.op = 'get' AND o.hit) AS n_read,
    count(*) FILTER (WHERE o.op = 'create') AS n_created,
    count(DISTINCT o.id) FILTER (WHERE o.op = 'update' AND o.hit) AS n_updated,
    count(DISTINCT o.id) FILTER (WHERE o.op = 'delete' AND o.hit) AS n_deleted
FROM numbered n LEFT JOIN outcomes o ON o.seq = n.seq
GROUP BY n.remote_addr, n.number
"""
