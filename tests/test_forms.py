"""Form-encoded bodies, checked against a plain Python decoder on made-up bodies."""

import hashlib

from pyspark.sql import functions as F

from sparkshape.functions.forms import field_decoded, form_fields, md5_hex

# Made-up request bodies, including broken ones.
BODIES = [
    "Action=SendMessage&MessageBody=hello+world&Version=1",
    "MessageBody=a%zzb",
    "MessageBody=%C3%A9t%C3%A9&MessageBody=x%FF",
    "MessageBody=&Action=X&",
    "MessageBody=a=b=c&messagebody=q",
    None,
    "Action=SendMessage",
    "MessageBody=%E2%82%AC%20ok%2B",
    "MessageBody=café",
    "&&MessageBody=%e2%82%ac&",
    "MessageBody=%",
    "MessageBody=%4",
    "MessageGroupId=g1&MessageBody",
]


def python_fields(body):
    if body is None:
        return None
    out = {}
    for piece in body.split("&"):
        if piece == "":
            continue
        key, _, value = piece.partition("=")
        out[key] = value
    return out


def python_decode(value):
    if value is None:
        return None
    raw = bytearray()
    i = 0
    while i < len(value):
        c = value[i]
        if c == "%":
            h = value[i + 1 : i + 3]
            if len(h) < 2 or any(x not in "0123456789abcdefABCDEF" for x in h):
                return None
            raw.append(int(h, 16))
            i += 3
        else:
            raw += (" " if c == "+" else c).encode("utf-8")
            i += 1
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return None


def test_fields_and_decoding_match_python(spark):
    df = spark.createDataFrame([(b,) for b in BODIES], "body string")
    rows = df.select(
        "body",
        form_fields("body", "Message").alias("m"),
        field_decoded("body", "MessageBody").alias("msg"),
        md5_hex(field_decoded("body", "MessageBody")).alias("md5"),
    ).collect()
    for r in rows:
        fields = python_fields(r["body"])
        expected_m = None if fields is None else {k: v for k, v in fields.items() if k.startswith("Message")}
        assert r["m"] == expected_m, r["body"]
        expected_msg = None if fields is None else python_decode(fields.get("MessageBody"))
        assert r["msg"] == expected_msg, r["body"]
        expected_md5 = None if expected_msg is None else hashlib.md5(expected_msg.encode("utf-8")).hexdigest()
        assert r["md5"] == expected_md5, r["body"]


def test_known_checksums(spark):
    df = spark.createDataFrame([("MessageBody=hello+world",), ("MessageBody=",)], "body string")
    got = [r[0] for r in df.select(md5_hex(field_decoded("body", "MessageBody"))).collect()]
    assert got == ["5eb63bbbe01eeed093cb22bb8f5acdc3", "d41d8cd98f00b204e9800998ecf8427e"]


def test_decoding_stays_in_the_jvm(spark):
    df = spark.createDataFrame([("MessageBody=x",)], "body string")
    plan = df.select(md5_hex(field_decoded("body", "MessageBody")))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_queue_checksums_match_python_on_odd_rows(spark, odd_dir):
    from sparkshape.plans.queue import queue_message_checksum, queue_send_message_responses

    src = spark.read.parquet(f"{odd_dir}/queue_requests.parquet").dropDuplicates(["request_id"]).collect()
    bodies = {r["request_id"]: r["body"] for r in src}
    got = {r["request_id"]: r for r in queue_message_checksum(spark, odd_dir).collect()}
    assert set(got) == set(bodies)
    for rid, body in bodies.items():
        fields = python_fields(body)
        msg = None if fields is None else python_decode(fields.get("MessageBody"))
        assert got[rid]["message"] == msg
        assert got[rid]["checksum"] == (None if msg is None else hashlib.md5(msg.encode()).hexdigest())
    answered = {r["request_id"]: r for r in queue_send_message_responses(spark, odd_dir).collect()}
    assert set(answered) == set(bodies)
    for rid, body in bodies.items():
        fields = python_fields(body)
        if fields is None:
            status = "no_body"
        elif python_decode(fields.get("Action")) != "SendMessage":
            status = "not_send_message"
        elif "MessageBody" not in fields:
            status = "missing_message"
        elif python_decode(fields["MessageBody"]) is None:
            status = "bad_encoding"
        else:
            status = "ok"
        assert answered[rid]["status"] == status, body
