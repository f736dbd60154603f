"""Upload bodies to tables: screening, token attribution and flattening.

Bodies stay JSON text until Spark parses them on the executors: each body
is screened whole (accepted or rejected with a reason), its bearer token is
resolved against the account table with an equi-join, and accepted arrays
are exploded with their positions, so ``(batch_id, pos)`` identifies a row
even when a body was re-sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellkit.functions.time import timestamp_to_epoch_ms

EVENT_STRING_FIELDS = ["type", "url", "host", "category"]
EVENT_INT_FIELDS = ["ts", "tabId", "dwell_ms", "count"]
VISIT_REQUIRED = ["url", "startTime", "endTime"]
DIGITS_RE = r"^-?[0-9]+$"
# ISO-8601 date-time with an optional 'Z' or +hh:mm / -hh:mm offset.
ISO_DATETIME_RE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
                   r"(Z|[+-][0-9]{2}:[0-9]{2})?$")
ISO_OFFSET_RE = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def bearer_token(authorization: Column) -> Column:
    """Second piece of the header split on single spaces; null when absent or empty."""
    piece = F.try_element_at(F.split(authorization, " "), F.lit(2))
    return F.when(piece != "", piece)


def attribute_batches(batches: DataFrame, users: DataFrame,
                      id_col: str = "batch_id") -> DataFrame:
    """Resolve each upload's owner by token: ``token``, ``status``, ``user_id``.

    ``status`` is 'missing' without a token, 'unknown' when no account holds
    it, else 'ok'.  The account side is one row per token; Spark broadcasts
    it only when its measured size is under the broadcast threshold.
    """
    accounts = users.select(F.col("api_token").alias("token"), F.col("user_id").alias("owner"))
    with_token = batches.withColumn("token", bearer_token(F.col("authorization")))
    joined = with_token.join(accounts, "token", "left")
    status = F.when(F.col("token").isNull(), F.lit("missing")) \
        .when(F.col("owner").isNull(), F.lit("unknown")).otherwise(F.lit("ok"))
    return joined.withColumn("status", status).withColumn("user_id", F.col("owner")).drop("owner")


def _is_object_text(text: Column) -> Column:
    return F.get_json_object(text, "$").startswith("{")


def accept_repeated_keys(df: DataFrame) -> None:
    """JSON objects may repeat a key; Spark's parser rejects that unless told otherwise."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def _is_json(text: Column) -> Column:
    """True when the whole text is one JSON value.

    In a list with the text's own hash behind it, the hash is the second item
    only if the text neither closes the list nor adds items to it.
    """
    mark = F.md5(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    return F.coalesce(F.try_variant_get(listed, "$[1]", "string") == mark, F.lit(False))


def screen_batches(batches: DataFrame) -> DataFrame:
    """Accept or reject each body whole: adds ``accepted``, ``reason``, ``n_rows``, ``items``.

    Events bodies must be an object whose ``events`` key holds a non-empty
    array; visits bodies a JSON array (empty allowed) whose items all carry
    ``url``, ``startTime`` and ``endTime``.  ``items`` holds the raw JSON text
    of each array element, for the flattening step.
    """
    accept_repeated_keys(batches)
    body = F.col("body")
    parsed = F.get_json_object(body, "$").isNotNull() & _is_json(body)
    event_items = F.from_json(body, "events array<string>").getField("events")
    visit_items = F.from_json(body, "array<string>")
    is_events = F.col("format") == "events"
    items = F.when(is_events & _is_object_text(body), event_items) \
        .when(~is_events & F.get_json_object(body, "$").startswith("["), visit_items)
    missing = F.exists(items, lambda it: _any_null_field(it, VISIT_REQUIRED))
    reason = (F.when(~F.coalesce(parsed, F.lit(False)), F.lit("unparsable"))
              .when(items.isNull(), F.lit("not_array"))
              .when(is_events & (F.size(items) == 0), F.lit("empty"))
              .when(~is_events & missing, F.lit("missing_required")))
    return (batches.withColumn("items", items)
            .withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull())
            .withColumn("n_rows", F.when(F.col("accepted"), F.size("items")).otherwise(0)
                        .cast("long")))


def _any_null_field(item: Column, fields: list[str]) -> Column:
    schema = ", ".join(f"`{f}` string" for f in fields)
    s = F.from_json(item, schema)
    cond = None
    for f in fields:
        c = s.getField(f).isNull()
        cond = c if cond is None else (cond | c)
    return F.coalesce(s.isNull() | cond, F.lit(True))


def _integer_field(raw: Column, as_long: Column) -> Column:
    """A JSON integer, or text of base-10 digits; otherwise null."""
    return F.coalesce(as_long, F.when(raw.rlike(DIGITS_RE), raw.try_cast("long")))


def _string_field(raw: Column, as_double: Column, as_bool: Column) -> Column:
    """The value when it is a JSON string, else null."""
    looks_nested = (raw.startswith("{") | raw.startswith("[")) & \
        F.get_json_object(raw, "$").isNotNull()
    return F.when(as_double.isNull() & as_bool.isNull() & ~F.coalesce(looks_nested, F.lit(False)),
                  raw)


def _typed_item(item: Column, string_fields: list[str], int_fields: list[str],
                double_fields: list[str]) -> tuple[Column, Column, Column, Column]:
    names = string_fields + int_fields + double_fields
    raw = F.from_json(item, ", ".join(f"`{n}` string" for n in names))
    nums = F.from_json(item, ", ".join(
        [f"`{n}` double" for n in string_fields + double_fields] + [f"`{n}` long" for n in int_fields]))
    bools = F.from_json(item, ", ".join(f"`{n}` boolean" for n in string_fields))
    return raw, nums, bools, item


def flatten_event_batches(screened: DataFrame) -> DataFrame:
    """One row per element of accepted events bodies, with the collector's defaults.

    ``ts`` falls back to the batch's receive time, ``type`` to 'unknown';
    other absent or mistyped fields are null; 0 and '' are kept.
    """
    rows = screened.select("batch_id", "user_id", "received_at",
                           F.posexplode("items").alias("pos", "item"))
    raw, nums, bools, _ = _typed_item(F.col("item"), EVENT_STRING_FIELDS, EVENT_INT_FIELDS,
                                      ["speed_px_per_s"])
    rows = rows.select("batch_id", "pos", "user_id", "received_at", raw.alias("r"),
                       nums.alias("n"), bools.alias("b"), F.try_parse_json("item").alias("v"))
    r, n, b = F.col("r"), F.col("n"), F.col("b")

    def is_text(name: str) -> Column:
        value = F.try_variant_get(F.col("v"), f"$.{name}", "variant")
        return F.schema_of_variant(value) == "STRING"

    def s(name: str) -> Column:
        guessed = _string_field(r.getField(name), n.getField(name), b.getField(name))
        return F.when(is_text(name), r.getField(name)).when(is_text(name).isNull(), guessed)

    def i(name: str) -> Column:
        return _integer_field(r.getField(name), n.getField(name))

    return rows.select(
        "batch_id", F.col("pos").cast("int").alias("pos"), "user_id", "received_at",
        F.coalesce(i("ts"), timestamp_to_epoch_ms(F.col("received_at"))).alias("ts"),
        F.coalesce(s("type"), F.lit("unknown")).alias("type"),
        s("url").alias("url"), s("host").alias("host"), s("category").alias("category"),
        i("tabId").alias("tabId"), i("dwell_ms").alias("dwell_ms"),
        F.when(~F.coalesce(is_text("speed_px_per_s"), F.lit(False)), n.getField("speed_px_per_s"))
        .alias("speed_px_per_s"), i("count").alias("count"))


def iso_instant(text: Column) -> Column:
    """ISO-8601 date-time text to an instant; no offset means UTC; else null."""
    t = F.when(text.rlike(ISO_DATETIME_RE), text)
    with_zone = F.when(t.rlike(ISO_OFFSET_RE), t).otherwise(F.concat(t, F.lit("Z")))
    return with_zone.try_cast("timestamp")


def flatten_visit_batches(screened: DataFrame) -> DataFrame:
    """One row per element of accepted visits bodies: a page interval."""
    rows = screened.select("batch_id", "user_id", F.posexplode("items").alias("pos", "item"))
    raw, nums, _, _ = _typed_item(F.col("item"), ["url", "title", "startTime", "endTime"],
                                  ["duration_seconds", "tabId", "windowId"], [])
    rows = rows.select("batch_id", "pos", "user_id", raw.alias("r"), nums.alias("n"))
    r, n = F.col("r"), F.col("n")

    def i(name: str) -> Column:
        return _integer_field(r.getField(name), n.getField(name))

    return rows.select(
        "batch_id", F.col("pos").cast("int").alias("pos"), "user_id",
        r.getField("url").alias("url"), r.getField("title").alias("title"),
        iso_instant(r.getField("startTime")).alias("start_time"),
        iso_instant(r.getField("endTime")).alias("end_time"),
        i("duration_seconds").alias("duration_seconds"),
        i("tabId").alias("tab_id"), i("windowId").alias("window_id"))


def screen_and_attribute(batches: DataFrame, users: DataFrame, fmt: str) -> DataFrame:
    """Screen and attribute the uploads of one format; adds ``landed`` and ``reject_reason``."""
    screened = screen_batches(batches.where(F.col("format") == fmt))
    attributed = attribute_batches(screened, users)
    reject = F.when(~F.col("accepted"), F.col("reason")) \
        .when(F.col("status") != "ok", F.concat(F.col("status"), F.lit("_token")))
    return attributed.withColumn("reject_reason", reject) \
        .withColumn("landed", F.col("reject_reason").isNull())


PHQ9_MAX_SCORE = 27


def parse_phq9(submissions: DataFrame, users: DataFrame) -> DataFrame:
    """Attribute and check questionnaire uploads; adds ``total_score`` and ``reject_reason``.

    A valid body is a JSON object whose ``total_score`` is a JSON number with
    no fractional part between 0 and 27; text scores are rejected.
    """
    accept_repeated_keys(submissions)
    attributed = attribute_batches(submissions, users)
    body = F.col("body")
    score = F.from_json(body, "total_score double").getField("total_score")
    is_obj = F.coalesce(_is_object_text(body) & _is_json(body), F.lit(False))
    reason = (F.when(F.col("status") != "ok", F.concat(F.col("status"), F.lit("_token")))
              .when(~is_obj, F.lit("unparsable"))
              .when(score.isNull(), F.lit("score_not_a_number"))
              .when(score != F.floor(score), F.lit("score_fractional"))
              .when((score < 0) | (score > PHQ9_MAX_SCORE), F.lit("score_out_of_range")))
    return attributed.withColumn("total_score", score.cast("long")) \
        .withColumn("reject_reason", reason)


def valid_phq9(submissions: DataFrame, users: DataFrame) -> DataFrame:
    """The questionnaire table: valid submissions with user, time and total."""
    p = parse_phq9(submissions, users)
    return p.where(F.col("reject_reason").isNull()).select(
        "submission_id", "user_id", F.col("received_at").alias("submission_date"), "total_score")
