"""Compare jobs that are hard to express in SQL against brute-force Python reference models."""

from collections import Counter, defaultdict
from datetime import timedelta

from keyrelay.jobs import (
    audits,
    broker,
    channels,
    command_log,
    records,
    rekeying,
    retention,
)
from keyrelay.jobs.translation import translate_json_records, translate_wire_records
from keyrelay.streaming.catch_up import CatchUpService
from keyrelay.streaming.service import read_halted_partitions
from tests import avro_model, models
from tests.models import channel, fields, filter_keyed_records, position
from tests.support import assert_same_rows, collect_rows, write_tables


def flatten_record(decoded: dict) -> dict:
    metadata = {
        name: value for name, value in decoded.items() if name != "registration"
    }
    return {**metadata, **fields(decoded["registration"])}


def decode_wire_records(dataset) -> list[dict]:
    schemas = avro_model.registration_schemas(dataset.rows("schema_versions"))
    return [models.decode_wire(raw, schemas) for raw in dataset.records("wire_records")]


def parse_command_key(command: dict) -> tuple[str, str] | None:
    key = models.parse_json_object(command["command_key"]) or {}
    topic_channel = key.get("topic"), key.get("channel")
    return (
        topic_channel if all(isinstance(part, str) for part in topic_channel) else None
    )


def test_json_decoding_matches_model(spark, dataset):
    expected = [
        flatten_record(models.decode_json(raw))
        for raw in dataset.records("json_records")
    ]
    assert_same_rows(records.decode_registrations(spark, dataset.path), expected)


def test_framed_avro_decoding_matches_model(spark, dataset):
    expected = [flatten_record(record) for record in decode_wire_records(dataset)]
    assert_same_rows(records.decode_wire_records(spark, dataset.path), expected)


def test_json_translation_quarantines_invalid_records(spark, dataset, tmp_path):
    valid, rejected = [], []
    for raw in dataset.records("json_records"):
        record = models.decode_json(raw)
        if record["status"] == "bad_payload":
            rejected.append({**raw, "reason": "bad_payload"})
        elif record["alarm"] is None:
            rejected.append({**raw, "reason": "null_key"})
        else:
            valid.append(record)
    result_df = translate_json_records(spark, dataset.path, str(tmp_path))
    assert_same_rows(result_df, models.commands(valid))
    assert_same_rows(spark.read.parquet(str(tmp_path / "quarantine")), rejected)


def test_service_translates_each_partition_until_it_halts(spark, dataset, tmp_path):
    processed, halts = models.apply_halts(decode_wire_records(dataset))
    assert processed and halts
    result_df = broker.translate_wire_service(spark, dataset.path, str(tmp_path))
    assert_same_rows(result_df, models.commands(processed))
    assert_same_rows(read_halted_partitions(spark, str(tmp_path / "state")), halts)


def test_find_halting_records_predicts_partition_halts(spark, dataset):
    decoded = decode_wire_records(dataset)
    expected = []
    for halt in models.apply_halts(decoded)[1]:
        partition, offset = position(halt).values()
        partition_records = (
            record for record in decoded if record["log_partition"] == partition
        )
        unread = [
            record for record in partition_records if record["log_offset"] >= offset
        ]
        expected.append(
            {
                "log_partition": partition,
                "halt_offset": offset,
                "reason": halt["reason"],
                "unread_records": len(unread),
                "blocking_records": sum(
                    len(models.apply_halts([r])[1]) for r in unread
                ),
            }
        )
    assert_same_rows(broker.find_halting_records(spark, dataset.path), expected)


def test_batch_avro_translation_skips_invalid_records(spark, dataset):
    valid = [
        record
        for record in decode_wire_records(dataset)
        if record["status"] in ("ok", "tombstone")
    ]
    assert_same_rows(
        translate_wire_records(spark, dataset.path), models.commands(valid)
    )


def test_halted_partitions_catch_up_incrementally(spark, dataset, tmp_path):
    raw_records = dataset.records("wire_records")
    decoded = decode_wire_records(dataset)
    old_schemas = avro_model.registration_schemas(dataset.rows("schema_versions"))
    old_schemas.popitem()
    first_run, first_halts = models.apply_halts(
        [models.decode_wire(raw, old_schemas) for raw in raw_records]
    )
    second_run, second_halts = models.apply_halts(decoded)
    third_run = [record for record in decoded if models.apply_halts([record])[0]]
    expected = {}
    for run_no, processed in enumerate((first_run, second_run, third_run), 1):
        for command in models.commands(processed):
            expected.setdefault(
                tuple(position(command).values()), {**command, "run_no": run_no}
            )
    for _ in range(2):
        result_df = broker.catch_up_halted_partitions(
            spark, dataset.path, str(tmp_path), batches=2
        )
        assert_same_rows(result_df, list(expected.values()))

    service = CatchUpService(spark, str(tmp_path))
    for run_no, halts in enumerate((first_halts, second_halts, []), 1):
        assert_same_rows(service.halts(run_no).read(), halts)
    quarantined = [
        {**halt, "raw_key": raw["raw_key"], "raw_value": raw["raw_value"]}
        for raw, record in zip(raw_records, decoded)
        for halt in models.apply_halts([record])[1]
    ]
    assert_same_rows(service.quarantine.read().drop("batch"), quarantined)


def test_log_upgrade_writes_expected_bytes_and_is_idempotent(spark, dataset, tmp_path):
    registry = dataset.rows("schema_versions")
    schemas = avro_model.registration_schemas(registry)
    target_id, expected = list(schemas)[-1], []
    for raw in dataset.records("wire_records"):
        status = models.decode_wire(raw, schemas)["status"]
        value = raw["raw_value"]
        if status == "ok" and (writer_id := int.from_bytes(value[1:5])) == target_id:
            status = "current"
        elif status == "ok":
            try:
                datum = avro_model.resolve(
                    value[5:], schemas[writer_id], schemas[target_id]
                )
                status, value = "upgraded", avro_model.add_wire_header(target_id, datum)
            except ValueError:
                status = "unfit"
        expected.append({**raw, "status": status, "raw_value": value})
    first_run_df = broker.upgrade_wire_log(spark, dataset.path, str(tmp_path))
    assert_same_rows(spark.read.parquet(str(tmp_path / "wire_records")), expected)

    upgraded_path = write_tables(
        tmp_path / "again", wire_records=expected, schema_versions=registry
    )
    assert_same_rows(
        broker.upgrade_wire_log(spark, upgraded_path).drop("status"),
        first_run_df.drop("status"),
    )


def test_published_json_round_trips_to_definitions(spark, dataset, tmp_path):
    definitions = sorted(
        dataset.rows("alarm_definitions"), key=lambda row: row["definition_id"]
    )
    expected, next_offset = [], Counter()
    for row in filter_keyed_records(definitions):
        partition = models.partition_of(row["alarm"], 24)
        log_position = {
            "log_partition": partition,
            "log_offset": next_offset[partition],
        }
        expected.append(
            {
                **flatten_record(row),
                **log_position,
                "is_tombstone": row["registration"] is None,
            }
        )
        next_offset[partition] += 1

    published = collect_rows(
        records.publish_registrations(spark, dataset.path, str(tmp_path))
    )
    for row in published:
        payload = row.pop("payload")
        assert (payload is None) == row["is_tombstone"]
        assert (
            fields(payload and models.parse_json_object(payload)).items() <= row.items()
        )
    assert_same_rows(published, expected)
    null_key_rows = [row for row in definitions if row["alarm"] is None]
    assert_same_rows(spark.read.parquet(str(tmp_path / "rejects")), null_key_rows)


def test_published_avro_matches_expected_bytes(spark, dataset):
    schemas = avro_model.registration_schemas(dataset.rows("schema_versions"))
    schema_id, schema = schemas.popitem()
    expected = []
    for row in dataset.rows("alarm_definitions"):
        status = "null_alarm" if row["alarm"] is None else "tombstone"
        value = None
        if row["alarm"] is not None and row["registration"] is not None:
            try:
                datum = avro_model.write(schema, row["registration"])
                status, value = (
                    "ok",
                    avro_model.add_wire_header(schema_id, datum).hex().upper(),
                )
            except ValueError:
                status = "unfit"
        expected.append(
            {
                "definition_id": row["definition_id"],
                "status": status,
                "key_hex": (
                    None
                    if row["alarm"] is None
                    else row["alarm"].encode().hex().upper()
                ),
                "value_hex": value,
            }
        )
    assert_same_rows(records.publish_wire_records(spark, dataset.path), expected)


def test_command_parsing_matches_model(spark, dataset):
    expected = []
    for command in dataset.records("command_log"):
        topic, channel_name = parse_command_key(command) or (None, None)
        value = models.parse_json_object(command["command_value"] or "") or {}
        mask = value.get("mask")
        outkey = value.get("outkey")
        if channel_name is None:
            status = "bad_key"
        elif command["command_value"] is None:
            status = "stop"
        else:
            is_valid = isinstance(mask, str) and isinstance(outkey, str | None)
            status = "start" if is_valid else "bad_value"
        expected.append(
            {
                "log_offset": command["log_offset"],
                "status": status,
                "topic": topic,
                "channel": channel_name,
                "mask": mask if status == "start" else None,
                "outkey": outkey if status == "start" else None,
            }
        )
    assert_same_rows(command_log.parse_commands(spark, dataset.path), expected)


def test_equivalent_command_keys_match_model(spark, dataset):
    key_variants, should_run = defaultdict(dict), {}
    for command in dataset.records("command_log"):
        if topic_channel := parse_command_key(command):
            should_run[topic_channel] = command["command_value"] is not None
            key_variants[topic_channel][command["command_key"]] = should_run[
                topic_channel
            ]
    expected = [
        {
            "command_key": key,
            "topic": topic_channel[0],
            "channel": topic_channel[1],
            "spellings": len(keys),
            "is_live": is_live,
            "missed_stop": is_live and not should_run[topic_channel],
        }
        for topic_channel, keys in key_variants.items()
        for key, is_live in keys.items()
        if len(keys) > 1
    ]
    assert expected
    assert_same_rows(command_log.equivalent_command_keys(spark, dataset.path), expected)


def test_shared_channel_ownership_transfers_to_longest_registered_alarm(spark, dataset):
    alarms_by_channel = defaultdict(list)
    channel_by_alarm = {}
    expected = []
    for record in models.in_merged_order(dataset.records("registrations")):
        alarm = record["alarm"]
        old = channel_by_alarm.get(record["alarm"])
        new = channel(record)
        channel_by_alarm[alarm] = new
        for channel_name, update in ((old, list.remove), (new, list.append)):
            if channel_name is not None and old != new:
                previous_owner = alarms_by_channel[channel_name][:1]
                update(alarms_by_channel[channel_name], alarm)
                if alarms_by_channel[channel_name][:1] != previous_owner:
                    owner = next(iter(alarms_by_channel[channel_name]), None)
                    expected.append(
                        {**position(record), "channel": channel_name, "outkey": owner}
                    )
    assert_same_rows(rekeying.translate_shared_channels(spark, dataset.path), expected)


def test_repartitioning_preserves_record_contents(spark, dataset, tmp_path):
    assignments = []
    new_log = []
    next_offset = Counter()
    for record in models.in_merged_order(dataset.records("registrations")):
        partition = models.partition_of(record["alarm"], 64)
        offset = next_offset[partition]
        next_offset[partition] += 1
        new_position = {"new_partition": partition, "new_offset": offset}
        assignments.append(
            {**position(record), "alarm": record["alarm"], **new_position}
        )
        new_log.append({**record, "log_partition": partition, "log_offset": offset})
    assert_same_rows(
        retention.repartition_changelog(spark, dataset.path, str(tmp_path)), assignments
    )
    output_df = spark.read.parquet(str(tmp_path / "registrations"))
    assert_same_rows(output_df.drop("moved_from"), new_log)


def test_alarm_groups_match_connected_components(spark, dataset):
    groups: dict[tuple, set] = {}
    for record in filter_keyed_records(dataset.records("registrations")):
        if channel(record) is not None:
            edge = ("alarm", record["alarm"]), ("channel", channel(record))
            merged_group = set().union(*(groups.get(node, {node}) for node in edge))
            groups.update(dict.fromkeys(merged_group, merged_group))
    expected = []
    for (node_type, name), group in groups.items():
        alarms = [member for member_type, member in group if member_type == "alarm"]
        sizes = {"alarms": len(alarms), "channels": len(group) - len(alarms)}
        if node_type == "alarm":
            expected.append(
                {"alarm": name, "group_alarm": min(alarms, key=str.encode), **sizes}
            )
    assert_same_rows(channels.alarm_channel_groups(spark, dataset.path), expected)


def test_channel_successors_match_model(spark, dataset):
    pv_by_key, transitions = {}, []
    for record in filter_keyed_records(dataset.records("registrations")):
        key = (record["log_partition"], record["alarm"])
        pv = fields(record["registration"])["pv"]
        if channel(record) is not None and pv is not None:
            if pv_by_key.setdefault(key, pv) != pv:
                transitions.append(
                    (record["log_time"], *position(record).values(), pv_by_key[key], pv)
                )
            pv_by_key[key] = pv
    successors = {old: new for *_, old, new in sorted(transitions)}
    expected = []
    for channel_name, successor in successors.items():
        node, hops = channel_name, 0
        while node in successors and hops <= len(successors):
            node, hops = successors[node], hops + 1
        resolution = {"final_channel": node, "hops": hops, "is_cyclic": False}
        if node in successors:
            resolution = {"final_channel": None, "hops": None, "is_cyclic": True}
        expected.append({"channel": channel_name, "successor": successor, **resolution})
    assert {row["is_cyclic"] for row in expected} == {True, False}
    assert_same_rows(channels.channel_successors(spark, dataset.path), expected)


def test_each_command_matches_at_most_one_input_record(spark, dataset):
    log = dataset.records("translator_input")
    inputs_by_position = {tuple(position(record).values()): record for record in log}
    unmatched = defaultdict(list)
    for command in dataset.records("translator_output"):
        match_key = command["command_key"], command["command_value"]
        unmatched[match_key].append((command["log_time"], command["log_offset"]))
    commands = [
        {**inputs_by_position[tuple(position(c).values())], **c}
        for c in models.commands(log, False)
    ]
    expected = []
    for command in sorted(commands, key=lambda command: command["log_time"]):
        input_time = command["log_time"]
        candidates = unmatched[command["command_key"], command["command_value"]]
        in_window = (
            c
            for c in candidates
            if input_time <= c[0] <= input_time + timedelta(hours=1)
        )
        output_time, offset = min(in_window, default=(None, None))
        if output_time:
            candidates.remove((output_time, offset))
        expected.append(
            {
                **position(command),
                "alarm": command["alarm"],
                "is_stop": command["command_value"] is None,
                "status": "answered" if output_time else "unanswered",
                "command_offset": offset,
                "latency_ms": output_time
                and (output_time - input_time) // timedelta(milliseconds=1),
            }
        )
    assert {row["status"] for row in expected} == {"answered", "unanswered"}
    assert_same_rows(audits.command_latency(spark, dataset.path), expected)
