"""Map an HTTP method and path to an API command.

The service has five routes: ``POST /notes`` (create), ``GET /notes``
(list), and ``GET``, ``PUT`` and ``DELETE`` on ``/notes/{id}`` (get, update,
delete). Method and path must match exactly; anything else (preflights,
trailing slashes, extra segments, other prefixes) is not a command.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ITEM_PATH = r"^/notes/([^/]+)\z"


def percent_decode(segment: Column) -> Column:
    """Percent-decode a path segment as UTF-8; NULL when malformed.

    ``+`` is a literal plus in a path, so it is protected before decoding.
    """
    protected = F.replace(segment, F.lit("+"), F.lit("%2B"))
    return F.when(F.instr(segment, "%") == 0, segment).otherwise(
        F.try_url_decode(protected))


def item_id(path: Column) -> Column:
    """The decoded id of an item path such as ``/notes/ab%20``, else NULL."""
    return F.when(path.rlike(_ITEM_PATH), percent_decode(F.regexp_extract(path, _ITEM_PATH, 1)))


def route(method: Column, path: Column, assigned_id: Column) -> Column:
    """Struct ``(op, id)``; ``op`` is NULL when the row is not a command.

    On create the id is the one the server assigned; on list it is NULL;
    on item routes it is the decoded path segment, case and spaces kept.
    """
    item = item_id(path)
    op = (F.when((method == "POST") & (path == "/notes"), F.lit("create"))
          .when((method == "GET") & (path == "/notes"), F.lit("list"))
          .when(item.isNotNull(),
                F.when(method == "GET", F.lit("get"))
                .when(method == "PUT", F.lit("update"))
                .when(method == "DELETE", F.lit("delete"))))
    note_id = (F.when(op == "create", assigned_id)
               .when(op.isin("get", "update", "delete"), item))
    return F.struct(op.alias("op"), note_id.alias("id"))
