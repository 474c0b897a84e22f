"""Tests for the rules that translate registrations into commands."""

import getpass
import socket
from datetime import datetime, timezone

import pytest

from keyrelay.functions.commands import CommandFormat
from keyrelay.functions.headers import Provenance
from keyrelay.jobs import steps
from keyrelay.jobs.translation import translate_changelog
from keyrelay.operators.rejects import RejectedRecordError
from keyrelay.plans.channels import monitored_channels
from keyrelay.plans.rekeying import translate_with_retractions
from keyrelay.plans.translation import (
    TranslationRule,
    to_command_records,
    serialize_commands,
    translate,
)
from tests.support import (
    START,
    make_log_df,
    make_record,
    registration,
    collect_rows,
    parse_log_shorthand,
    to_command_shorthand,
    write_tables,
)

# Each case is (input log, expected commands, expected monitored channels).
CASES = {
    "registration": ("a=x", "x=a", "x=a"),
    "matched delete": ("a=x a=-", "x=a x=-", ""),
    "unmatched delete": ("a=-", "", ""),
    "other source": ("a=* a=-", "", ""),
    "delete comes first": ("a=- a=x", "x=a", "x=a"),
    "repeated delete": ("a=x a=- a=-", "x=a x=- x=-", ""),
    "channel change": ("a=x a=y a=-", "x=a y=a y=-", "x=a"),
    "source change": ("a=x a=*", "x=a", "x=a"),
    "source change, then delete": ("a=x a=* a=-", "x=a x=-", ""),
    "shared channel": ("a=x b=x a=-", "x=a x=b x=-", ""),
    "repeated registration": ("a=x a=x", "x=a x=a", "x=a"),
    "independent alarms": ("a=x b=y a=- c=-", "x=a y=b x=-", "y=b"),
}


def texts(commands_df) -> list[tuple]:
    sorted_rows = sorted(collect_rows(commands_df), key=lambda row: row["log_offset"])
    return [(row["command_key"], row["command_value"]) for row in sorted_rows]


@pytest.mark.parametrize("case", CASES)
def test_commands_and_monitored_channels(spark, case):
    input_log, expected_commands, expected_channels = CASES[case]
    log_df = make_log_df(spark, parse_log_shorthand(input_log))
    assert to_command_shorthand(translate(log_df)) == expected_commands
    channels = collect_rows(monitored_channels(log_df))
    assert (
        " ".join(f"{row['channel']}={row['alarm']}" for row in channels)
        == expected_channels
    )


def test_commands_serialize_to_exact_json(spark):
    key = '{"topic":"alarm-activations","channel":"channel1"}'
    commands_df = serialize_commands(
        translate(make_log_df(spark, parse_log_shorthand("alarm1=channel1 alarm1=-")))
    )
    assert texts(commands_df) == [(key, '{"mask":"a","outkey":"alarm1"}'), (key, None)]


@pytest.mark.parametrize(
    ("escape", "written"),
    [(True, r"\"\\\n\t\b\u001F" + "\x7f/é😀%s"), (False, '"\\\n\t\b\x1f\x7f/é😀%s')],
)
def test_escapes_only_characters_required_by_json(spark, escape, written):
    name = '"\\\n\t\b\x1f\x7f/é😀%s'
    commands_df = translate(
        make_log_df(spark, [make_record(0, name, registration(name))])
    )
    assert texts(serialize_commands(commands_df, CommandFormat("t", "v", escape))) == [
        (
            '{"topic":"t","channel":"' + written + '"}',
            '{"mask":"v","outkey":"' + written + '"}',
        )
    ]


def test_null_pv_is_a_distinct_channel(spark):
    log = [
        *parse_log_shorthand("a=x"),
        make_record(1, "a", registration(None)),
        make_record(2, "a", None),
    ]
    assert (
        to_command_shorthand(translate(make_log_df(spark, log))) == "x=a null=a null=-"
    )


def test_all_null_struct_is_not_a_tombstone(spark):
    assert (
        to_command_shorthand(
            translate(
                make_log_df(
                    spark, [*parse_log_shorthand("a=x"), make_record(1, "a", {})]
                )
            )
        )
        == "x=a"
    )


def test_records_are_ordered_by_offset_and_deduplicated(spark):
    log = [
        make_record(2**40, "a", None, second=0),
        make_record(5, "a", registration("x"), second=99),
    ]
    assert to_command_shorthand(translate(make_log_df(spark, log * 3))) == "x=a x=-"


def test_partitions_do_not_share_state(spark):
    log = parse_log_shorthand("a=x") + parse_log_shorthand(
        "a=-", first_offset=1, partition=1
    )
    assert to_command_shorthand(translate(make_log_df(spark, log))) == "x=a"


def test_retractions_leave_at_most_one_monitored_channel(spark):
    log_df = make_log_df(spark, parse_log_shorthand("a=x a=x a=y a=* a=- a=z a=- a=-"))
    assert (
        to_command_shorthand(translate_with_retractions(log_df))
        == "x=a x=a x=- y=a y=- z=a z=-"
    )


def test_commands_have_processing_time_and_provenance_headers(spark):
    log = [
        {**row, "headers": [{"key": "user", "value": b"editor"}]}
        for row in parse_log_shorthand("a=x a=-")
    ]
    start_time = datetime.now(timezone.utc)
    records = collect_rows(to_command_records(translate(make_log_df(spark, log))))
    assert len(records) == 2
    for row in records:
        assert start_time <= row["stamped_at"] <= datetime.now(timezone.utc)
        assert [
            (header["key"], header["value"].decode()) for header in row["headers"]
        ] == [
            ("user", getpass.getuser()),
            ("producer", "keyrelay"),
            ("host", socket.gethostname()),
        ]


def test_timestamp_and_header_steps_run_independently(spark, tmp_path):
    input_dir = write_tables(tmp_path, registrations=parse_log_shorthand("b=- a=x"))
    provenance = Provenance("zoë", "tool", None, START)
    timestamps_df = steps.stamp_processing_time(spark, input_dir, provenance=provenance)
    assert collect_rows(timestamps_df) == [
        {"log_partition": 0, "log_offset": 1, "stamped_at": START}
    ]
    headers = steps.provenance_headers(
        spark, input_dir, provenance=provenance
    ).collect()
    assert sorted(row[2:] for row in headers) == [
        (1, "user", "zoë"),
        (2, "producer", "tool"),
        (3, "host", "unknown"),
    ]


def test_match_rule_new_key_topic_and_mask_are_configurable(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, registrations=parse_log_shorthand("a=* b=x a=- b=-")
    )
    rule = TranslationRule(
        "alarm",
        "registration",
        "registration.source.kind = 'ManualSource'",
        "registration.action",
    )
    commands_df = translate_changelog(
        spark, input_dir, rule=rule, command_format=CommandFormat("t", "v")
    )
    key = '{"topic":"t","channel":"base"}'
    assert texts(commands_df) == [(key, '{"mask":"v","outkey":"a"}'), (key, None)]


def test_null_key_changes_are_quarantined_or_fail_in_strict_mode(spark, tmp_path):
    null_key_records = [
        {**row, "alarm": None}
        for row in parse_log_shorthand("a=* a=x a=-", first_offset=1)
    ]
    input_dir = write_tables(
        tmp_path / "tables",
        registrations=parse_log_shorthand("a=x") + null_key_records * 2,
    )

    assert translate_changelog(spark, input_dir, str(tmp_path / "lenient")).count() == 1
    rejects = spark.read.parquet(str(tmp_path / "lenient" / "rejects")).collect()
    assert sorted((r.log_offset, r.reason) for r in rejects) == [
        (2, "null_key"),
        (3, "null_key"),
    ]

    with pytest.raises(
        RejectedRecordError, match="null_key in partition 0 at offset 2"
    ):
        translate_changelog(spark, input_dir, str(tmp_path / "strict"), strict=True)
    assert not (tmp_path / "strict").exists()
