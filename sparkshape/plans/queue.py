"""Jobs over ``queue_requests``: raw bodies of message-queue API requests.

Client retries repeat a request exactly, so most jobs keep one row per
``request_id`` (an aggregate with a map-side partial step), after reducing the
body to what they need of it. Bodies are parsed
and decoded with the JVM expressions of ``functions.forms``; a malformed body
yields NULLs or a quarantine status, never a failed job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkshape.functions.forms import (
    field_decoded,
    form_entries,
    form_fields,
    form_value,
    last_per_key,
    md5_hex,
    url_decode,
)
from sparkshape.functions.json import document_text, parse_document
from sparkshape.functions.json_paths import document_summary, field_schemas, merge_summaries, schema_ddl
from sparkshape.operators.dedupe import drop_copies
from sparkshape.operators.windows import running_count
from sparkshape.session import allow_repeated_json_keys, fresh_path, send_package
from sparkshape.sources.files import read_split, read_table, stored, write_split
from sparkshape.sources.typed import read_typed, write_typed

MESSAGE_BODY = "MessageBody"
SEND_MESSAGE = "SendMessage"


def _requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "queue_requests")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; retries are exact copies."""
    return drop_copies(requests, ["request_id"])


def with_message(requests: DataFrame) -> DataFrame:
    """Add ``message`` (the decoded last MessageBody) and ``checksum`` (its lowercase hex MD5)."""
    return requests.withColumn("message", field_decoded("body", MESSAGE_BODY)).withColumn(
        "checksum", md5_hex(F.col("message"))
    )


def message_fields(requests: DataFrame, prefix: str = "Message") -> DataFrame:
    """``request_id, field, value``: fields whose key starts with ``prefix``, values still encoded."""
    return requests.select("request_id", F.explode(form_fields("body", prefix)).alias("field", "value"))


def send_message_status(requests: DataFrame) -> DataFrame:
    """Add ``status`` (no_body, not_send_message, missing_message, bad_encoding or ok) and
    ``md5_of_body`` (the checksum, for ok requests only)."""
    staged = requests.select(
        "*",
        field_decoded("body", "Action").alias("_action"),
        form_value("body", MESSAGE_BODY).alias("_encoded"),
    ).withColumn("_message", url_decode(F.col("_encoded")))
    status = (
        F.when(F.col("body").isNull(), F.lit("no_body"))
        .when(F.col("_action").isNull() | (F.col("_action") != SEND_MESSAGE), F.lit("not_send_message"))
        .when(F.col("_encoded").isNull(), F.lit("missing_message"))
        .when(F.col("_message").isNull(), F.lit("bad_encoding"))
        .otherwise(F.lit("ok"))
    )
    return (
        staged.withColumn("status", status)
        .withColumn("md5_of_body", F.when(F.col("status") == "ok", md5_hex(F.col("_message"))))
        .drop("_action", "_encoded", "_message")
    )


def answer_send_messages(requests: DataFrame, out_path: str) -> DataFrame:
    """Write answered send-message requests to ``out_path/table=responses`` and the rest, with their
    status, to ``out_path/table=quarantine``, in one pass (replacing both). Returns ``request_id,
    queue, status, md5_of_body`` read back."""
    answers = send_message_status(requests).select("request_id", "queue", "sent_at", "status", "md5_of_body")
    judged = distinct_requests(answers).withColumn(
        "table", F.when(F.col("status") == "ok", F.lit("responses")).otherwise(F.lit("quarantine"))
    )
    write_split(judged, out_path, "table")
    answered = read_split(judged, out_path, "table", "responses")
    refused = read_split(judged, out_path, "table", "quarantine")
    return answered.unionByName(refused).select("request_id", "queue", "status", "md5_of_body")


# Numbered message attribute keys: MessageAttribute.<N>.<part>.
ATTRIBUTE_KEY = r"^MessageAttribute\.([0-9]+)\.(Name|Value\.DataType|Value\.StringValue)$"


def message_attributes(requests: DataFrame) -> DataFrame:
    """``request_id, attr_index, name, data_type, string_value`` per numbered attribute, values decoded."""
    entries = F.filter(last_per_key(form_entries("body")), lambda e: e["key"].rlike(ATTRIBUTE_KEY))
    parts = requests.select("request_id", F.explode(entries).alias("e")).select(
        "request_id",
        F.regexp_extract("e.key", ATTRIBUTE_KEY, 1).cast("int").alias("attr_index"),
        F.regexp_extract("e.key", ATTRIBUTE_KEY, 2).alias("part"),
        url_decode(F.col("e.value")).alias("v"),
    )
    return parts.groupBy("request_id", "attr_index").agg(
        F.max(F.when(F.col("part") == "Name", F.col("v"))).alias("name"),
        F.max(F.when(F.col("part") == "Value.DataType", F.col("v"))).alias("data_type"),
        F.max(F.when(F.col("part") == "Value.StringValue", F.col("v"))).alias("string_value"),
    )


def action_counts(requests: DataFrame) -> DataFrame:
    """Per queue and decoded Action: distinct requests and rows (retries included).

    Rows are first counted per request, then requests per (queue, action):
    two partial aggregates, so a hot queue never gathers in one task.
    """
    per_request = requests.groupBy("queue", field_decoded("body", "Action").alias("action"), "request_id").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return per_request.groupBy("queue", "action").agg(
        F.count(F.lit(1)).alias("n_requests"), F.sum("_rows").alias("n_rows")
    )


def repeated_messages(requests: DataFrame) -> DataFrame:
    """Per queue, message checksums shared by two or more distinct requests, with the first send time."""
    checked = with_message(requests).where(F.col("checksum").isNotNull())
    msgs = distinct_requests(checked.select("request_id", "queue", "sent_at", "checksum"))
    return (
        msgs.groupBy("queue", "checksum")
        .agg(F.count(F.lit(1)).alias("n_requests"), F.min("sent_at").alias("first_sent"))
        .where(F.col("n_requests") >= 2)
    )


def distinct_messages_approx(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per queue, a HyperLogLog estimate of distinct decoded messages (relative error about ``rsd``)."""
    msgs = requests.select("queue", field_decoded("body", MESSAGE_BODY).alias("m")).where(F.col("m").isNotNull())
    return msgs.groupBy("queue").agg(F.approx_count_distinct("m", rsd).alias("approx_distinct"))


def hourly_volume(requests: DataFrame) -> DataFrame:
    """Per queue and hour: distinct SendMessage requests and the UTF-8 bytes of their decoded messages."""
    size = F.octet_length(field_decoded("body", MESSAGE_BODY)).alias("size")
    sends = distinct_requests(
        requests.where(field_decoded("body", "Action") == SEND_MESSAGE).select("request_id", "queue", "sent_at", size)
    )
    hour = F.make_timestamp_ntz(
        F.year("sent_at"), F.month("sent_at"), F.dayofmonth("sent_at"), F.hour("sent_at"), F.lit(0), F.lit(0)
    )
    return sends.groupBy("queue", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("n_bytes"),
    )


def request_sequence(requests: DataFrame) -> DataFrame:
    """``request_id, queue, seq``: each queue's distinct requests numbered by (sent_at, request_id)."""
    distinct = distinct_requests(requests.select("request_id", "queue", "sent_at"))
    numbered = running_count(distinct, ["sent_at", "request_id"], partition_by=["queue"], ties="distinct", out="seq")
    return numbered.select("request_id", "queue", "seq")


def fifo_group_sequence(requests: DataFrame) -> DataFrame:
    """``request_id, queue, message_group, seq``: the send-message requests of each message group of the
    FIFO queues, numbered by (sent_at, request_id). Retries count once."""
    groups = requests.where(
        F.col("queue").endswith(".fifo") & (field_decoded("body", "Action") == SEND_MESSAGE)
    ).select("request_id", "queue", "sent_at", field_decoded("body", "MessageGroupId").alias("message_group"))
    numbered = running_count(
        distinct_requests(groups.where(F.col("message_group").isNotNull())),
        ["sent_at", "request_id"],
        partition_by=["queue", "message_group"],
        ties="distinct",
        out="seq",
    )
    return numbered.select("request_id", "queue", "message_group", "seq")


# --- jobs over the queue_requests table ---------------------------------------------------------


def parse_json_messages(requests: DataFrame, out_dir: str) -> DataFrame:
    """Write each queue's JSON messages to a typed table; return ``queue, field, type, n_messages, n_filled``.

    Kept are messages that hold one JSON object. Each queue's schema covers all of its messages.
    The number of jobs doesn't grow with the queues.
    """
    spark = requests.sparkSession
    allow_repeated_json_keys(spark)
    send_package(spark)
    messages = requests.select("request_id", "queue", document_text(field_decoded("body", MESSAGE_BODY)).alias("message"))
    kept = messages.where(F.col("message").startswith("{") & parse_document("message").isNotNull())
    kept = stored(drop_copies(kept, ["request_id"]), "json-messages")
    merged = merge_summaries(document_summary(kept, "message", ["queue"]), ["queue"])
    fields = F.udf(lambda nodes: field_schemas(nodes), "map<string,string>")
    rows = merged.select("queue", "n_docs", schema_ddl("nodes").alias("schema"), fields("nodes").alias("fields")).collect()
    schemas = {r["queue"]: r["schema"] for r in rows}
    folders = write_typed(kept, "queue", "message", schemas, out_dir)
    counts = [
        filled_fields(read_typed(kept, "queue", "message", schemas, r["queue"], folders[r["queue"]]), r["fields"]).select(
            F.lit(r["queue"]).alias("queue"), "field", "type", F.lit(r["n_docs"]).alias("n_messages"), "n_filled"
        )
        for r in rows
        if r["fields"]
    ]
    empty = spark.createDataFrame([], "queue string, field string, type string, n_messages bigint, n_filled bigint")
    return reduce(DataFrame.unionByName, counts, empty)


def filled_fields(typed: DataFrame, fields: dict[str, str]) -> DataFrame:
    """``field, type, n_filled`` for the fields of the struct ``value``: in how many rows each is not NULL."""
    names = list(fields)
    counts = typed.agg(F.array(*[F.count(F.col("value").getField(n)) for n in names]).alias("n"))
    table = F.arrays_zip(F.array(*map(F.lit, names)).alias("field"), F.array(*[F.lit(fields[n]) for n in names]).alias("type"), F.col("n").alias("n_filled"))
    return counts.select(F.inline(table).alias("field", "type", "n_filled"))


def queue_json_messages_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The typed columns of each queue's JSON messages, and how often they are filled."""
    return parse_json_messages(_requests(spark, sf_dir), fresh_path(spark, "typed-messages"))


def queue_form_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fields starting with Message of each distinct request, values encoded."""
    return message_fields(distinct_requests(_requests(spark, sf_dir)))


def queue_message_checksum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decoded message body and its MD5 per distinct request."""
    return with_message(distinct_requests(_requests(spark, sf_dir))).select("request_id", "message", "checksum")


def queue_send_message_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Answers to send-message requests, and a quarantine of those that cannot be answered."""
    return answer_send_messages(_requests(spark, sf_dir), fresh_path(spark, "queue-responses"))


def queue_retry_dedupe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each request once, all columns unchanged."""
    return distinct_requests(_requests(spark, sf_dir))


def queue_repeated_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Message bodies sent by more than one request, per queue."""
    return repeated_messages(_requests(spark, sf_dir))


def queue_message_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Numbered message attributes of each distinct request."""
    return message_attributes(distinct_requests(_requests(spark, sf_dir)))


def queue_action_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct requests and rows per queue and action."""
    return action_counts(_requests(spark, sf_dir))


def queue_distinct_messages_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct message bodies per queue."""
    return distinct_messages_approx(_requests(spark, sf_dir))


def queue_hourly_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Send-message requests and decoded bytes per queue and hour."""
    return hourly_volume(_requests(spark, sf_dir))


def queue_request_sequence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each queue's distinct requests numbered in send order."""
    return request_sequence(_requests(spark, sf_dir))


def queue_fifo_group_sequence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each message group's requests numbered in send order."""
    return fifo_group_sequence(_requests(spark, sf_dir))


# Reference SQL (DuckDB dialect, tables as views by name) stating what each job returns.

RETRY_DEDUPE_SQL = "SELECT DISTINCT request_id, queue, sent_at, body FROM queue_requests"

REQUEST_SEQUENCE_SQL = """
SELECT request_id, queue, row_number() OVER (PARTITION BY queue ORDER BY sent_at, request_id) AS seq
FROM (SELECT DISTINCT request_id, queue, sent_at FROM queue_requests)
"""

FORM_FIELDS_SQL = """
SELECT request_id, field, value FROM (
  SELECT request_id, field, value, row_number() OVER (PARTITION BY request_id, field ORDER BY pos DESC) AS rn
  FROM (
    SELECT request_id, pos,
           CASE WHEN strpos(piece, '=') > 0 THEN piece[1:strpos(piece, '=') - 1] ELSE piece END AS field,
           CASE WHEN strpos(piece, '=') > 0 THEN piece[strpos(piece, '=') + 1:] ELSE '' END AS value
    FROM (
      SELECT request_id, unnest(string_split(body, '&')) AS piece,
             unnest(range(1, len(string_split(body, '&')) + 1)) AS pos
      FROM (SELECT DISTINCT request_id, body FROM queue_requests WHERE body IS NOT NULL)
    ) WHERE piece <> ''
  )
) WHERE rn = 1 AND starts_with(field, 'Message')
"""
