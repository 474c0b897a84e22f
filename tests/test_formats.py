"""Edge cases for JSON and Avro records. All payloads, including malformed ones, are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col

from keyrelay import schemas
from keyrelay.functions.text import broker_partition
from keyrelay.jobs import records, translation
from keyrelay.operators.rejects import RejectedRecordError
from keyrelay.sources.json_records import decode_json
from keyrelay.sources.wire_records import (
    WriterSchema,
    decode_wire,
    encode_wire,
    upgrade_wire,
    load_writer_schemas,
)
from tests import avro_model, models
from tests.avro_model import (
    OPTIONAL_TEXT,
    add_wire_header,
    encode_long,
    record_type,
    registration_schemas,
)
from tests.support import frame, make_log_df, make_record, registration, collect_rows

GOOD_JSON = [
    b"{}",
    b' \t\r\n{ "action" : " a " }\n',
    b'{"source":null,"location":[null,""],"unknown":{"deep":[1,2e999,{"a":1,"a":2}]}}',
    b'{"source":{"kind":"K","pv":"\\u00e9\\ud83d\\ude00\\/\\u0000"},"location":[]}',
    b'{"action":5,"action":"last counts"}',
    b'{"source":"wrong","source":{"pv":"first","pv":"second"}}',
    b'{"action":"first","action":null}',
    b'{"Action":5,"SOURCE":[],"source":{"Kind":1}}',
    b'{"\\u0061ction":"escaped name","location":[null]}',
    b'{"unknown":' + b"9" * 400 + b"}",
    b'{"action":"a","unknown":' + b"9" * 1001 + b"}",
    b'{"action":"a","' + b"n" * 50_001 + b'":1}',
]
BAD_JSON = [
    *(
        b"",
        b" ",
        b"null",
        b"5",
        b'"{}"',
        b"[{}]",
        b"{",
        b"{}}",
        b"{} x",
        b"{}{}",
        b"{},{}",
    ),
    *(
        b"{}]",
        b"{},0]",
        b"{},",
        b'{"a":1,}',
        b"{'action':'a'}",
        b'{action:"a"}',
        b"{/**/}",
    ),
    *(
        b'{"a":NaN}',
        b'{"a":01}',
        b'{"a":"\t"}',
        b'{"a":"\\x"}',
        b'{"a":"\xff"}',
        b"\xef\xbb\xbf{}",
    ),
    *(
        b'{"action":5}',
        b'{"action":true}',
        b'{"action":{}}',
        b'{"action":"a","action":[]}',
    ),
    *(
        b'{"source":"{}"}',
        b'{"source":[]}',
        b'{"source":{"pv":1.5}}',
        b'{"source":{"kind":["K"]}}',
    ),
    *(
        b'{"location":"a"}',
        b'{"location":{}}',
        b'{"location":["a",1]}',
        b'{"location":[["a"]]}',
    ),
]

SCHEMA = record_type(
    "Alarm",
    source=["null", record_type("EPICSSource", pv=OPTIONAL_TEXT)],
    location={"type": "array", "items": "string"},
)
# Every Avro type that registrations do not use, placed before the fields they do use.
EVERY_TYPE = {
    "type": "record",
    "name": "plant.Alarm",
    "fields": [
        {"name": "on", "type": "boolean", "default": True},
        {"name": "gain", "type": "float", "default": 1.0},
        {"name": "limit", "type": "double", "default": -2.0},
        {
            "name": "since",
            "type": {"type": "long", "logicalType": "time-micros"},
            "default": -65,
        },
        {
            "name": "id",
            "type": {"type": "fixed", "name": "Id", "size": 2},
            "default": "\xff\x01",
        },
        {"name": "parent", "type": ["Id", "null"], "default": "ab"},
        {
            "name": "tags",
            "type": {"type": "map", "values": "bytes"},
            "default": {"k": "v"},
        },
        {
            "name": "steps",
            "type": {"type": "array", "items": "int"},
            "default": [1, -1],
        },
        {
            "name": "action",
            "type": {"type": "enum", "name": "Action", "symbols": ["log", "base"]},
        },
        {"name": "source", "type": [record_type("other.EPICSSource", pv="string")]},
    ],
}


def decoded(spark, decoder, values: list, *args) -> list[dict]:
    raw = [
        {"log_offset": n, "raw_key": b"a", "raw_value": value}
        for n, value in enumerate(values)
    ]
    return collect_rows(
        decoder(frame(spark, raw, schemas.RAW_LOG_SCHEMA), *args).orderBy("log_offset")
    )


def test_decodes_valid_json(spark):
    for payload, row in zip(
        GOOD_JSON, decoded(spark, decode_json, GOOD_JSON), strict=True
    ):
        assert row["status"] == "ok", payload
        assert models.fields(row["registration"]) == models.fields(json.loads(payload))


def test_json_decoding_handles_deep_nesting_and_unpaired_surrogates(spark):
    def build_nested_json(inner: bytes) -> bytes:
        return (
            b'{"action":"]","unknown":'
            + b'[{"a":' * 20_000
            + inner
            + b"}]" * 20_000
            + b"}"
        )

    expected = {
        build_nested_json(b"9" * 5000): "]",
        build_nested_json(b"oops"): None,
        build_nested_json(b"[1}"): None,
        build_nested_json(b"1")[:-3]: None,
        b'{"action":"\\ud800?\\udc00"}': "\ufffd?\ufffd",
        b'{"action":"\\\\ud83d\\ude00"}': "\\ud83d\ufffd",
    }
    rows = decoded(spark, decode_json, list(expected))
    assert [models.fields(row["registration"])["action"] for row in rows] == list(
        expected.values()
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_invalid_json_is_not_treated_as_tombstone(spark):
    rows = decoded(spark, decode_json, [*BAD_JSON, None])
    statuses = {row["raw_value"]: row["status"] for row in rows}
    assert statuses == {**dict.fromkeys(BAD_JSON, "bad_payload"), None: "tombstone"}


def test_fuzzed_json_decoding_matches_standard_library(spark, sample):
    rng, values = random.Random(0), []
    noise = [
        *(bytes([byte]) for byte in b'{}[]",:\\0-e.\x00\x0c\xc2 '),
        b"",
        b"null",
        b"\\u00",
    ]
    noise += [b'"pv":1,', b'"source":{},', b',"action":null', b',"location":["x"]']
    for raw in sample.records("json_records") * 5:
        value = bytearray(raw["raw_value"] or b"")
        for _ in range(rng.randrange(1, 3)):
            index = rng.randrange(len(value) + 1)
            value[index : index + rng.randrange(2)] = rng.choice(noise)
        values.append(bytes(value))
    for row in decoded(spark, decode_json, values):
        expected = models.decode_json(row)
        assert row["status"] == expected["status"], row["raw_value"]
        assert models.fields(row["registration"]) == models.fields(
            expected["registration"]
        )


def test_avro_status_identifies_corruption_type(spark):
    expected = {
        None: "tombstone",
        b"": "bad_frame",
        b"\x00\x00\x00\x01": "bad_frame",
        b"\x01\x00\x00\x00\x01\x00\x00": "bad_frame",
        add_wire_header(2, b"\x00\x00"): "unknown_schema",
        add_wire_header(2**32 - 1, b""): "unknown_schema",
        add_wire_header(1, b""): "bad_body",
        add_wire_header(1, b"\x04\x00"): "bad_body",
        add_wire_header(1, b"\x01\x00\x00"): "bad_body",
        add_wire_header(1, b"\x02\x02\x01\x00"): "bad_body",
        add_wire_header(1, b"\x02\x02\x08ab"): "bad_body",
        add_wire_header(1, b"\x00" + encode_long(2**60)): "bad_body",
        add_wire_header(1, b"\x80" * 11 + b"\x00\x00"): "bad_body",
        add_wire_header(1, b"\x00\x00"): "ok",
        add_wire_header(1, b"\x00\x00 trailing"): "ok",
    }
    rows = decoded(
        spark, decode_wire, list(expected), [WriterSchema(1, 1, json.dumps(SCHEMA))]
    )
    assert {row["raw_value"]: row["status"] for row in rows} == expected


@pytest.mark.parametrize(
    ("field", "valid", "invalid"),
    [
        ("boolean", ["00", "01"], ["07", "80"]),
        ("int", ["feffffff0f", "ffffffff0f"], ["8080808040", "8080808010"]),
        ("long", ["ffffffffffffffffff01"], ["ffffffffffffffffff02"]),
        ({"type": "array", "items": "int"}, ["01020000"], ["01010000"]),
        # Arrays of 5,000 and 2^62 zero-byte items.
        (
            {"type": "array", "items": "null"},
            ["904e00", "8080808080808080800100"],
            ["904e"],
        ),
    ],
)
def test_skipped_avro_fields_are_validated(spark, field, valid, invalid):
    versions = [WriterSchema(1, 1, json.dumps(record_type("Alarm", unread=field)))]
    rows = decoded(
        spark,
        decode_wire,
        [add_wire_header(1, bytes.fromhex(d)) for d in valid + invalid],
        versions,
    )
    assert [row["status"] for row in rows] == ["ok"] * len(valid) + ["bad_body"] * len(
        invalid
    )


def test_avro_decoding_handles_large_arrays(spark):
    locations = [f"p{n}" for n in range(100_000)]
    datum = avro_model.write(SCHEMA, {"location": locations})
    null_array_schema = record_type(
        "Alarm", location={"type": "array", "items": "null"}
    )
    versions = [
        WriterSchema(n, n, json.dumps(spec))
        for n, spec in ((1, SCHEMA), (2, null_array_schema))
    ]
    values = [
        add_wire_header(1, datum),
        add_wire_header(1, datum[:-9]),
        add_wire_header(2, b"\x90\x4e\x00"),
        add_wire_header(2, b"\x00"),
    ]
    rows = decoded(spark, decode_wire, values, versions)
    assert [models.fields(row["registration"])["location"] for row in rows] == [
        locations,
        None,
        [None] * 5000,
        [],
    ]


def test_schema_upgrade_promotes_types_reorders_fields_and_applies_defaults(spark):
    def make_level_enum(*symbols: str) -> dict:
        return {"type": "enum", "name": "Level", "symbols": symbols}

    tags = {"type": "map", "values": "int"}
    old_schema = record_type(
        "A",
        n="int",
        gain="float",
        gone="string",
        level=make_level_enum("x", "y"),
        tags=tags,
        raw="bytes",
    )
    new_schema = record_type(
        "A",
        raw="string",
        tags={**tags, "values": "long"},
        level=make_level_enum("z", "x"),
        gain="double",
        n=["null", "float"],
        added=OPTIONAL_TEXT,
    )
    versions = [
        WriterSchema(n, n, json.dumps(spec))
        for n, spec in ((1, old_schema), (2, new_schema))
    ]
    datums = [
        f"04 0000803f 0267 {symbol} 0106026102 02026204 00 02ff 99"
        for symbol in ("00", "02")
    ]
    rows = decoded(
        spark,
        upgrade_wire,
        [add_wire_header(1, bytes.fromhex(datum)) for datum in datums],
        versions,
    )
    assert [row["status"] for row in rows] == ["upgraded", "unfit"]
    expected = "06efbfbd 04026102026204 00 02 000000000000f03f 0200000040 00"
    assert rows[0]["raw_value"] == add_wire_header(2, bytes.fromhex(expected))


def test_fuzzed_avro_decoding_matches_reference_model(spark, sample):
    rng = random.Random(0)
    registry = sample.rows("schema_versions")
    values = []
    for raw in sample.records("wire_records") * 3:
        value = bytearray(raw["raw_value"] or b"")
        for _ in range(rng.randrange(3)):
            index = rng.randrange(5, 60)
            noise = rng.choices(b"\x00\x01\x02\x04\x80\xff", k=11)
            value[index : index + 1] = noise[: rng.choice([0, 1, 1, 11])]
        values.append(bytes(value))
    versions = load_writer_schemas(
        frame(spark, registry, schemas.TABLE_SCHEMAS["schema_versions"])
    )
    schemas_by_id = registration_schemas(registry)
    for row in decoded(spark, decode_wire, values, versions):
        expected = models.decode_wire(row, schemas_by_id)
        assert row["status"] == expected["status"], row["raw_value"]
        assert models.fields(row["registration"]) == models.fields(
            expected["registration"]
        )


def test_avro_decoding_handles_sized_array_blocks_and_invalid_utf8(spark):
    datum = b"\x02\x02\x04x\xff" + b"\x01\x04\x02a" + b"\x04\x02b\x00" + b"\x00"
    versions = [WriterSchema(1, 1, json.dumps(SCHEMA))]
    [row] = decoded(spark, decode_wire, [add_wire_header(1, datum)], versions)
    assert row["registration"] == registration(
        "x�", "EPICSSource", None, ["a", "b", ""], None
    )


def test_avro_defaults_of_all_types_are_encoded_and_skipped_on_read(spark):
    version = WriterSchema(1, 258, json.dumps(EVERY_TYPE))
    values = [registration("x"), registration("x", action="page"), registration(None)]
    log_df = make_log_df(
        spark, [make_record(n, "a", value) for n, value in enumerate(values)]
    )
    encoded_rows = collect_rows(encode_wire(log_df, version).orderBy("log_offset"))
    assert [row["status"] for row in encoded_rows] == ["ok", "unfit", "unfit"]
    assert encoded_rows[0]["raw_value"] == bytes.fromhex(
        "0000000102 01 0000803f 00000000000000c0 8101 ff01 006162 02026b027600 04020100 02 000278"
    )
    [row] = decoded(spark, decode_wire, [encoded_rows[0]["raw_value"]], [version])
    assert row["registration"] == registration("x", location=None, screen=None)


def test_broker_partition_matches_kafka_partitioner(spark):
    # MurmurHash2 values produced by Kafka's partitioner.
    hashes = {"21": -973932308, "foobar": -790332482, "abc": 479470107}
    keys_df = frame(spark, [{"key": key} for key in (*hashes, None)], "key string")
    partitions = dict(
        keys_df.select("key", broker_partition(col("key"), 1000)).collect()
    )
    assert partitions == {
        **{key: value % 2**31 % 1000 for key, value in hashes.items()},
        None: None,
    }


@pytest.mark.parametrize(
    "job",
    [
        records.decode_registrations,
        records.decode_wire_records,
        translation.translate_json_records,
        translation.translate_wire_records,
    ],
)
def test_strict_mode_raises_on_invalid_record(spark, awkward, job):
    with pytest.raises(RejectedRecordError):
        job(spark, awkward.path, strict=True)
