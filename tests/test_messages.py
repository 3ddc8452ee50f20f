"""The JSON wire format and the topics. The corrupted messages are made up for the tests."""

import json
import math
import random

import pytest

from swipelake.operators.messages import (
    get_alert_messages,
    decode_messages,
    encode_messages,
    with_rejection_reason,
)
from swipelake.plans.ingest import publish_transactions
from swipelake.queries.feeds import publish_transaction_messages
from swipelake.schemas import MESSAGE_SCHEMA, TRANSACTION_SCHEMA
from swipelake.sources.archive import read_feed
from swipelake.sources.topics import (
    ConnectorMissingError,
    FolderTopic,
    KafkaTopic,
    StartAt,
    open_topic,
)
from tests.comparing import assert_same_rows, collect_dicts, collect_rows
from tests.samples import (
    NAN,
    START,
    make_feed_df,
    make_df,
    make_message,
    make_raw_df,
    make_transaction,
)

UNREADABLE_PAYLOADS = [
    None,
    b"",
    b"null",
    b'"text"',
    b'[{"card_id": "C1"}]',
    b'{"card_id": "C1"',
    b'{"card_id": "C1",}',
    b"{'card_id': 'C1'}",
    b'{"card_id": "C1"} tail',
    b'{"card_id": "C1"}}',
    b'{"card_id": "C1"}]',
    b'{"card_id": "C1"}{"card_id": "C2"}',
    b'{"card_id": "C1"},{"card_id": "C2"}',
    b'{"card_id": "C1", "amount": NaN}',
    b'{"card_id": "C1", "merchant": "bad \\q}',
    b'{"card_id": "C1", "merchant": "\xc3"}',
    b'{"is_high_risk": 1}],"x":[',
    b'],"values":[{"is_high_risk": 1}',
    b'{"is_high_risk": 1}],"closed":true} garbage',
    b'{"is_high_risk": 1},{"card_id": "guess"}],"closed":true}',
    b'{"is_high_risk": 1, "x": [1',
]

READABLE_PAYLOADS = {
    b" {} ": {},
    b'{"amount": 5, "risk_score": 1e-1, "extra": [1]}': {
        "amount": 5.0,
        "risk_score": 0.1,
    },
    b'{"amount": "5", "risk_score": "NaN", "card_id": ""}': {"card_id": ""},
    b'{"amount": {"value": 5}, "card_id": "C1"}': {"card_id": "C1"},
    b'{"is_high_risk": 1.0, "card_id": 7}': {"card_id": "7"},
    b'{"is_high_risk": 4294967297, "card_id": true}': {"card_id": "true"},
    b'{"Card_Id": "C1", "merchant": {"a":[1]}}': {"merchant": '{"a":[1]}'},
    b'{"merchant": "\\u00c9\\n"}': {"merchant": "É\n"},
}


def make_topic_df(spark, payloads):
    return make_feed_df(
        spark,
        "topic_messages",
        [make_message(i, payload) for i, payload in enumerate(payloads)],
    )


def decode_payloads(spark, payloads):
    rows = sorted(
        collect_dicts(decode_messages(make_topic_df(spark, payloads))),
        key=lambda r: r["msg_offset"],
    )
    return [
        (
            row["is_readable"],
            {key: row[key] for key in TRANSACTION_SCHEMA.names if row[key] is not None},
        )
        for row in rows
    ]


def test_malformed_payloads_decode_to_nulls(spark):
    assert decode_payloads(spark, UNREADABLE_PAYLOADS) == [(False, {})] * len(
        UNREADABLE_PAYLOADS
    )


def test_malformed_messages_are_rejected_without_alerting(spark):
    messages_df = make_topic_df(
        spark, [payload for payload in UNREADABLE_PAYLOADS if payload]
    )
    assert get_alert_messages(messages_df).isEmpty()
    assert set(collect_rows(with_rejection_reason(messages_df).select("reason"))) == {
        ("MALFORMED",)
    }


def test_fuzzed_payloads_are_readable_iff_valid_json_objects(spark):
    rng = random.Random(0)
    fragments = [*'{}[]",:\\ 1e-', "", "],", '"x":', "null", '"a":[{']
    valid_json = json.dumps(
        {"card_id": "C1", "amount": 5.5, "merchant": {"a": [1]}, "is_high_risk": 1}
    )

    def mutate_payload(text):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = text[:pos] + rng.choice(fragments) + text[pos + rng.randrange(2) :]
        return text.encode()

    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    payloads = [mutate_payload(valid_json) for _ in range(20_000)]
    results = zip(payloads, decode_payloads(spark, payloads))
    assert [
        payload
        for payload, (is_readable, _) in results
        if is_readable != is_json_object(payload)
    ] == []


def test_missing_kafka_connector_error_names_required_package(spark):
    topic = KafkaTopic("broker.invalid:9092")
    with pytest.raises(
        ConnectorMissingError, match="--packages org.apache.spark:spark-sql-kafka"
    ):
        topic.stream(spark)
    with pytest.raises(ConnectorMissingError):
        publish_transactions(make_raw_df(spark, [make_transaction()]), topic)


def test_type_mismatch_does_not_affect_other_fields(spark):
    assert decode_payloads(spark, READABLE_PAYLOADS) == [
        (True, fields) for fields in READABLE_PAYLOADS.values()
    ]


def test_alert_filter_handles_whitespace_and_unicode_escapes(spark):
    flagged = [
        b'{"is_high_risk":1}',
        b'{"is_high_risk"\n:\t1 }',
        b'{"is\\u005Fhigh_ris\\u006b": 1}',
    ]
    unflagged = [
        b'{"is_high_risk": 10}',
        b'{"is_high_risk": 1e0}',
        b'{"a": {"is_high_risk": 1}}',
    ]
    alerts_df = get_alert_messages(make_topic_df(spark, flagged + unflagged))
    assert sorted(row["msg_value"] for row in collect_dicts(alerts_df)) == sorted(
        flagged
    )


def test_non_finite_numbers_are_encoded_as_null(spark):
    raw_df = make_raw_df(
        spark, [make_transaction(amount=NAN, risk_score=float("-inf"), merchant=None)]
    )
    ((payload,),) = collect_rows(encode_messages(raw_df))
    decoded = json.loads(payload)
    assert list(decoded) == TRANSACTION_SCHEMA.names
    assert (decoded["amount"], decoded["risk_score"], decoded["merchant"]) == (
        None,
        None,
        None,
    )


def test_published_messages_match_source_rows(spark, archive):
    source_df = read_feed(spark, archive, "raw_transactions").select(
        *TRANSACTION_SCHEMA.names
    )
    expected = [
        tuple(None if isinstance(v, float) and not math.isfinite(v) else v for v in row)
        for row in collect_rows(source_df)
    ]
    published = collect_rows(publish_transaction_messages(spark, archive))
    assert {row[:2] for row in published} == {("transactions", None)}
    assert_same_rows(
        [tuple(json.loads(row[2]).values()) for row in published], expected
    )
    assert_same_rows([row[3:] for row in published], expected)


def test_folder_topic_assigns_unique_partition_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path), "payments")
    for _ in range(2):
        assert (
            publish_transactions(make_raw_df(spark, [make_transaction()] * 30), topic)
            == 30
        )
    positions = collect_rows(
        topic.read(spark).select("msg_topic", "msg_partition", "msg_offset")
    )
    assert len(set(positions)) == 60
    assert {name for name, _, _ in positions} == {"payments"}


def test_publish_raises_on_write_failure(spark, tmp_path):
    (tmp_path / "file").write_text("not a folder")
    with pytest.raises(Exception, match="file"):
        publish_transactions(
            make_raw_df(spark, [make_transaction()]),
            FolderTopic(f"{tmp_path}/file/topic"),
        )


def test_kafka_options_and_schemas(spark):
    # The broker address is a placeholder; no connection is made.
    assert open_topic("kafka://a.invalid:9092", "t") == KafkaTopic(
        "a.invalid:9092", "t"
    )
    topic = KafkaTopic("a.invalid:9092", max_messages_per_batch=500)
    assert topic.source_options(StartAt.LATEST) == {
        "kafka.bootstrap.servers": "a.invalid:9092",
        "subscribe": "transactions",
        "startingOffsets": "latest",
        "maxRecordsPerPartition": "500000",
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.sink_options()["topic"] == "transactions"

    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    incoming_df = topic.incoming(
        make_df(spark, kafka_schema, [(None, b"{}", "transactions", 3, 9, START)])
    )
    assert incoming_df.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert collect_rows(incoming_df) == [(3, 9, "transactions", START, None, b"{}")]
    assert topic.outgoing(incoming_df).dtypes == [("value", "binary")]
