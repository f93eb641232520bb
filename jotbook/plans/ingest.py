"""Turn the raw request log into typed API commands and a quarantine.

The route and the body are classified with built-in expressions, where the log is
read; nothing leaves the JVM. Repeated deliveries (rows equal in ``seq``) are then
dropped after one shuffle by seq.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jotbook import schema as S
from jotbook.functions.payload import with_body
from jotbook.functions.routes import route
from jotbook.operators.delivery import distinct_deliveries
from jotbook.session import materialize
from jotbook.sources import read_note_requests


def classify_rows(rows: DataFrame) -> DataFrame:
    """Each row with ``op``, ``id``, payload fields and ``reason`` (NULL for
    a valid command, else ``route`` or ``payload``). Columns beyond the log's
    own (such as a stream's event time) are kept."""
    extra = [c for c in rows.columns if c not in S.NOTE_REQUESTS.fieldNames()]
    r = route(F.col("method"), F.col("path"), F.col("assigned_id"))
    routed = rows.withColumn("_route", r).withColumn("op", F.col("_route.op")) \
        .withColumn("id", F.col("_route.id"))
    writes = F.coalesce(F.col("op").isin(*S.WRITE_OPS), F.lit(False))
    parsed = with_body(routed, "payload", guard=writes)
    reason = (F.when(F.col("op").isNull(), F.lit("route"))
              .when(F.col("problem").isNotNull(), F.lit("payload")))
    return parsed.select(
        "seq", "ts", "method", "path", "payload", "remote_addr", "ingested_at",
        "op", "id", "title", "tags", "body", reason.alias("reason"), *extra)


def classify_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct seq, classified as by ``classify_rows``.

    Rows are classified before they are shuffled, and only those with a ``reason`` keep their
    ``method``, ``path`` and ``payload``: of commands, the parsed columns say it all.
    """
    refused = F.col("reason").isNotNull()
    rows = classify_rows(requests).withColumns({c: F.when(refused, F.col(c)) for c in ("method", "path", "payload")})
    return distinct_deliveries(rows, "seq")


def commands_of(classified: DataFrame) -> DataFrame:
    """Valid commands in the commands schema (or as many of its columns as there are)."""
    return classified.where(F.col("reason").isNull()).select(
        *[c for c in S.COMMAND_COLUMNS if c in classified.columns])


def quarantine_of(classified: DataFrame) -> DataFrame:
    """Rows that are not valid commands, with the reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "seq", "method", "path", "payload", "reason")


def ingest_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, deduplicated API commands from the raw request log.

    Writes the commands table, which it returns, and the quarantine table.
    """
    classified = materialize(classify_requests(read_note_requests(spark, folder)), "classified")
    materialize(quarantine_of(classified), "quarantine")
    return materialize(commands_of(classified), "commands")


def invalid_request_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Request log rows that are not valid commands, with the reason; written as the quarantine table."""
    return materialize(quarantine_of(classify_requests(read_note_requests(spark, folder))), "quarantine")


# Reference SQL (DuckDB, tables as views) for the body rules and the
# command log, as common table expressions. Repeated keys are resolved by
# listing the body's keys in order and keeping the last value of each.
def body_rules_cte(source: str, name: str) -> str:
    """CTEs ending in ``name``: for each ``source`` row (``seq, payload``),
    ``usable`` and the typed ``title``, ``tags`` and ``body``."""
    return f"""
{name}_obj AS (
    SELECT seq, CASE WHEN json_valid(payload)
                     THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS obj
    FROM {source}
),
{name}_fields AS (
    SELECT seq, key, arg_max(value::VARCHAR, id) AS value, arg_max(type, id) AS type
    FROM {name}_obj, json_each({name}_obj.obj)
    WHERE key IN ('title', 'tags', 'body')
    GROUP BY seq, key
),
{name} AS (
    SELECT b.seq,
        b.obj IS NOT NULL AND (tg.type IS NULL OR tg.type = 'NULL' OR (
            tg.type = 'ARRAY'
            AND len(list_filter(json_type(tg.value, '$[*]'), lambda t: t <> 'VARCHAR')) = 0)) AS usable,
        CASE ti.type WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(ti.value, '$')
                     ELSE ti.value END AS title,
        CASE WHEN tg.type = 'ARRAY' THEN json_extract_string(tg.value, '$[*]') END::VARCHAR[] AS tags,
        CASE bo.type WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(bo.value, '$')
                     ELSE bo.value END AS body
    FROM {name}_obj b
    LEFT JOIN {name}_fields ti ON ti.seq = b.seq AND ti.key = 'title'
    LEFT JOIN {name}_fields tg ON tg.seq = b.seq AND tg.key = 'tags'
    LEFT JOIN {name}_fields bo ON bo.seq = b.seq AND bo.key = 'body'
)"""


REQUEST_COMMANDS_CTE = """
delivered AS (
    SELECT DISTINCT ON (seq) seq, ts, method, path, assigned_id, payload, remote_addr
    FROM note_requests
),
routed AS (
    SELECT *,
        CASE WHEN method = 'POST' AND path = '/notes' THEN 'create'
             WHEN method = 'GET' AND path = '/notes' THEN 'list'
             WHEN item_id IS NOT NULL AND method = 'GET' THEN 'get'
             WHEN item_id IS NOT NULL AND method = 'PUT' THEN 'update'
             WHEN item_id IS NOT NULL AND method = 'DELETE' THEN 'delete'
        END AS op
    FROM (
        SELECT *, CASE WHEN regexp_matches(path, '^/notes/[^/]+$')
                       THEN try(url_decode(replace(regexp_extract(path, '^/notes/([^/]+)$', 1),
                                                   '+', '%2B')))
                  END AS item_id
        FROM delivered
    )
),
writes AS (SELECT seq, payload FROM routed WHERE op IN ('create', 'update')),""" + body_rules_cte(
    "writes", "payloads") + """,
commands AS (
    SELECT r.seq, r.ts, r.op,
        CASE r.op WHEN 'create' THEN r.assigned_id WHEN 'list' THEN NULL ELSE r.item_id END AS id,
        p.title, p.tags, p.body
    FROM routed r LEFT JOIN payloads p ON p.seq = r.seq
    WHERE r.op IS NOT NULL AND (r.op NOT IN ('create', 'update') OR p.usable)
)
"""

INGEST_REQUEST_LOG_SQL = "WITH " + REQUEST_COMMANDS_CTE + "SELECT * FROM commands"

INVALID_REQUEST_ROWS_SQL = "WITH " + REQUEST_COMMANDS_CTE + """
SELECT r.seq, r.method, r.path, r.payload,
    CASE WHEN r.op IS NULL THEN 'route' ELSE 'payload' END AS reason
FROM routed r LEFT JOIN payloads p ON p.seq = r.seq
WHERE r.op IS NULL OR (r.op IN ('create', 'update') AND NOT p.usable)
"""
