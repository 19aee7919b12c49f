"""Lending events: decoding logged messages, rejecting unusable ones,
validating posted bodies and admitting borrow and return requests.

All functions work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioflow.functions import (
    field,
    is_falsy_json,
    is_json_string,
    json_type,
    normalised_quantity,
    parse_object,
    string_or_null,
    strip_ws,
    utc_iso_text,
    utc_timestamp_from_text,
)
from biblioflow.functions.json import is_empty_object_text
from biblioflow.operators.joins import lookup_join, stream_lookup_join

# Fields every posted event must carry, in the order failures are listed.
REQUIRED_FIELDS = ("isbn", "action", "login")
# Actions that change stock: a loan and a return.
ACTIONS = ("pret", "retour")
# Request kinds of the service: borrow and return.
BORROW, RETURN = "emprunter", "retourner"
# Login written on events built from requests that carry none.
DEFAULT_LOGIN = "user1"


def _with_payload(messages: DataFrame, column: str) -> DataFrame:
    return messages.withColumn("_v", parse_object(F.col(column)))


def _keep_when(condition: Column, row: Column) -> Column:
    """Generator emitting ``row`` (a struct) when ``condition`` holds, nothing otherwise.

    A plain filter on a value derived from the parsed payload would be
    pushed below the projection and parse every payload twice; emitting
    through a generator keeps one parse per message.
    """
    return F.inline(F.when(condition, F.array(row)))


def _fields(df: DataFrame, names) -> DataFrame:
    """Add ``_<name>`` (the field's VARIANT) and ``_<name>_t`` (its JSON type) once per row."""
    v = F.col("_v")
    df = df.select("*", *[field(v, n).alias(f"_{n}") for n in names])
    return df.select("*", *[json_type(F.col(f"_{n}")).alias(f"_{n}_t") for n in names])


def decode_events(messages: DataFrame, payload: str = "payload", keep: tuple[str, ...] = (), texts: tuple[str, ...] = ()) -> DataFrame:
    """Usable messages as typed events.

    A message is usable when its payload is one JSON object without
    repeated keys and its ``isbn`` is a JSON string (empty or padded
    strings included).  Output: ``seq, isbn, action, login, quantite,
    timestamp, logged_at``; action and login are NULL unless JSON strings,
    the timestamp is the payload's ISO text read as UTC.  The payload is
    parsed once, and only the fields that are used later are read from it.
    ``keep`` names message columns to carry along, and ``texts`` further
    payload fields to read as text.
    """
    parsed = _fields(_with_payload(messages.select("seq", payload, "logged_at", *keep), payload), ["isbn"])
    isbn = string_or_null(F.col("_isbn"), F.col("_isbn_t")).alias("isbn")
    usable = parsed.select(_keep_when(is_json_string(F.col("_isbn"), F.col("_isbn_t")), F.struct("seq", isbn, "_v", "logged_at", *keep)))
    typed = _fields(usable, ["action", "login", "quantite", "timestamp", *texts])

    def text(n):
        return string_or_null(F.col(f"_{n}"), F.col(f"_{n}_t"))

    return typed.select(
        "seq",
        "isbn",
        text("action").alias("action"),
        text("login").alias("login"),
        normalised_quantity(F.col("_quantite"), F.col("_quantite_t")).alias("quantite"),
        utc_timestamp_from_text(text("timestamp")).alias("timestamp"),
        "logged_at",
        *keep,
        *[text(name).alias(name) for name in texts],
    )


def rejected_events(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Rejected messages: ``seq, value, reason``.

    ``reason`` is the first that holds: ``malformed`` (not one JSON object
    without repeated keys), ``bad_isbn`` (``isbn`` absent, null or not a
    string), ``unknown_action`` (``action`` absent, not a string, or not
    exactly ``pret`` or ``retour``).  Unknown-action
    events still reach the stock fold; the others never do.
    """
    parsed = _with_payload(messages.select("seq", payload), payload)
    typed = _fields(parsed, ["isbn", "action"])
    action = string_or_null(F.col("_action"), F.col("_action_t"))
    reason = (
        F.when(F.col("_v").isNull(), F.lit("malformed"))
        .when(F.coalesce(F.col("_isbn_t") != "STRING", F.lit(True)), F.lit("bad_isbn"))
        .when(action.isNull() | ~action.isin(*ACTIONS), F.lit("unknown_action"))
    )
    judged = typed.select(F.col("seq"), F.col(payload).alias("value"), reason.alias("reason"))
    return judged.select(
        _keep_when(F.col("reason").isNotNull(), F.struct("seq", "value", "reason"))
    )


def _names(conds) -> Column:
    """Array of the field names whose condition holds, in the required order."""
    return F.filter(
        F.array(*[F.when(c, F.lit(name)) for name, c in conds]), lambda x: x.isNotNull()
    )


def validate_posts(posts: DataFrame, body: str = "body") -> DataFrame:
    """Status of every posted body: adds ``status`` and ``fields`` (and ``_v``).

    First rule wins: ``no_data`` (NULL, unparsable, repeated key, or not a
    non-empty object), ``missing_fields`` (a required key absent),
    ``empty_fields`` (a required value null, "", 0, false, [] or {}),
    ``bad_isbn`` (isbn not a string), else ``accepted``.  ``fields`` lists
    the failing names in the order isbn, action, login.
    """
    v = F.col("_v")
    values = {name: field(v, name) for name in REQUIRED_FIELDS}
    absent = [(name, values[name].isNull()) for name in REQUIRED_FIELDS]
    empty = [(name, F.coalesce(is_falsy_json(values[name]), F.lit(False))) for name in REQUIRED_FIELDS]
    no_data = v.isNull() | is_empty_object_text(F.col(body))
    any_absent = values["isbn"].isNull() | values["action"].isNull() | values["login"].isNull()
    any_empty = empty[0][1] | empty[1][1] | empty[2][1]
    status = (
        F.when(no_data, F.lit("no_data"))
        .when(any_absent, F.lit("missing_fields"))
        .when(any_empty, F.lit("empty_fields"))
        .when(~is_json_string(values["isbn"]), F.lit("bad_isbn"))
        .otherwise(F.lit("accepted"))
    )
    no_fields = F.array().cast("array<string>")
    fields = (
        F.when(status == "missing_fields", _names(absent))
        .when(status == "empty_fields", _names(empty))
        .when(status == "bad_isbn", F.array(F.lit("isbn")))
        .otherwise(no_fields)
    )
    return _with_payload(posts, body).withColumn("status", status).withColumn("fields", fields)


def stamp_body(v: Column, at: Column) -> Column:
    """The body object as JSON text with every field kept and ``timestamp`` set to ``at``.

    ``at`` is written in UTC as ``yyyy-MM-ddTHH:mm:ss`` plus ``.ffffff`` only
    when the fraction is not zero, without offset.
    """
    fields_map = F.try_variant_get(v, "$", "map<string,variant>")
    kept = F.map_filter(fields_map, lambda k, _: k != "timestamp")
    stamp = F.parse_json(F.concat(F.lit('"'), utc_iso_text(at), F.lit('"')))
    return F.to_json(F.map_concat(kept, F.create_map(F.lit("timestamp"), stamp)))


def intake(posts: DataFrame, received_at: str = "received_at", body: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """Validate posted bodies and build the events to publish.

    One row per post: ``post_id, status, fields, key, value``.  Accepted
    posts carry ``key`` = the ISBN exactly and ``value`` = the stamped
    body; both are NULL otherwise.  The action's value and the ISBN's
    existence are not checked here.  ``keep`` names post columns to carry
    along.
    """
    checked = validate_posts(posts, body)
    accepted = F.col("status") == "accepted"
    return checked.select(
        "post_id",
        "status",
        "fields",
        F.when(accepted, string_or_null(field(F.col("_v"), "isbn"))).alias("key"),
        F.when(accepted, stamp_body(F.col("_v"), F.col(received_at))).alias("value"),
        *keep,
    )


def admit_requests(requests: DataFrame, books: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Judge borrow (``emprunter``) and return (``retourner``) requests against one book view.

    Every request sees the same stock and nothing is reserved, so two
    loans of a last copy both pass.  A borrow must name a book's ISBN
    exactly, then needs ``stock_actuel > 0``; a return is matched after
    stripping surrounding white space and needs no earlier loan.  Accepted
    requests carry the event to publish: ISBN as matched, action ``pret``
    or ``retour``, login or ``user1``, quantity 1, timestamp =
    ``requested_at``.  ``keep`` names request columns to carry along.
    """
    kind = F.col("kind")
    lookup = F.when(kind == RETURN, F.nullif(strip_ws(F.col("isbn")), F.lit(""))).otherwise(F.col("isbn"))
    extra = [c for c in keep if c not in ("request_id", "requested_at", "kind", "login")]
    reqs = requests.select("request_id", "requested_at", "kind", "login", *extra, lookup.alias("_lookup"))
    view = books.select(F.col("isbn").alias("_lookup"), F.col("stock_actuel").alias("_stock"), F.lit(True).alias("_known"))
    if requests.isStreaming:
        judged = stream_lookup_join(reqs, view, "_lookup")
    else:
        judged = lookup_join(reqs, view, "_lookup", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    status = (
        F.when(~kind.isin(BORROW, RETURN), F.lit("unknown_kind"))
        .when(~known, F.lit("unknown_isbn"))
        .when((kind == BORROW) & ~(F.coalesce(F.col("_stock"), F.lit(0)) > 0), F.lit("out_of_stock"))
        .otherwise(F.lit("accepted"))
    )
    ok = status == "accepted"
    return judged.select(
        "request_id",
        status.alias("status"),
        F.when(ok, F.col("_lookup")).alias("isbn"),
        F.when(ok, F.when(kind == BORROW, F.lit(ACTIONS[0])).otherwise(F.lit(ACTIONS[1]))).alias("action"),
        F.when(ok, F.coalesce(F.col("login"), F.lit(DEFAULT_LOGIN))).alias("login"),
        F.when(ok, F.lit(1).cast("bigint")).alias("quantite"),
        F.when(ok, F.col("requested_at")).alias("timestamp"),
        *[F.col(c).alias(f"request_{c}") for c in keep],
    )


def events_as_json(events: DataFrame) -> DataFrame:
    """Events as ``key`` (the ISBN) and ``value`` (JSON text) for publishing."""
    ts = utc_iso_text(F.col("timestamp"))
    payload = F.struct("isbn", "action", "login", "quantite", ts.alias("timestamp"))
    return events.select(F.col("isbn").alias("key"), F.to_json(payload).alias("value"), "*")


def late_events(events: DataFrame, min_delay_seconds: int = 3600) -> DataFrame:
    """Decoded events whose intake time is at least ``min_delay_seconds`` before the broker stored them.

    Such events were held back somewhere between intake and the topic;
    the stock fold applies them in log order regardless, so this report
    is for auditing the path.  Each row is judged on its own (no ordering
    of the whole log).  Output: ``seq, isbn, action, timestamp,
    logged_at, delay_seconds``.
    """
    delay = F.unix_micros(F.col("logged_at")) - F.unix_micros(F.col("timestamp"))
    return events.select(
        "seq", "isbn", "action", "timestamp", "logged_at", F.floor(delay / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")
    ).where(F.col("delay_seconds") >= min_delay_seconds)
