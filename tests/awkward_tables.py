"""Small random edge-case tables that satisfy only the invariants the library relies on.

All data here, including the deliberately corrupted payloads, is synthetic.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from tests import avro_model, models
from tests.avro_model import OPTIONAL_TEXT, record_type
from tests.support import START, parse_log_shorthand, write_tables

EDGE_CASE_NAMES = [
    "",
    " ",
    "null",
    "a",
    "A",
    "a ",
    'q"uote',
    "back\\slash",
    "tab\t",
    "\x1f",
    "é",
    "é",
]
ALARMS = (
    EDGE_CASE_NAMES
    + ["😀", "Ａ", "line\n", "x" * 300]
    + [f"alarm{n}" for n in range(70)]
)
CHANNELS = (
    EDGE_CASE_NAMES + [" a", "ß", "É", "50%s", "alarm1"] + [f"pv{n}" for n in range(60)]
)
KINDS = ["EPICSSource"] * 8 + [
    "ArchiveSource",
    "ManualSource",
    "epicssource",
    "",
    "../é/",
    None,
]
LOCATIONS = ["north", "south", "North", "", "a,b", "a", "b", None]
HEADER_VALUES = [
    b"kim",
    b"lee",
    b"",
    b"unknown",
    b"\xff\xe2\x82",
    b"\xed\xa0\x80?",
    None,
]

_PV = {"pv": OPTIONAL_TEXT}
SCHEMAS = {
    7: record_type(
        "Alarm",
        source=[record_type("ManualSource"), record_type("EPICSSource", pv="string")],
        location={"type": "array", "items": "string"},
    ),
    2**32
    - 2: record_type(
        "Alarm",
        action=["string", "null"],
        note=OPTIONAL_TEXT,
        source=[
            "null",
            record_type("ArchiveSource", **_PV),
            record_type("EPICSSource", **_PV),
        ],
        location=["null", {"type": "array", "items": OPTIONAL_TEXT}],
        screencommand=OPTIONAL_TEXT,
    ),
}
FOREIGN_SCHEMA_ID = 9

# Cases that random data rarely leaves in the final state: an old delete, channels differing only
# by case, a chain and a cycle of renames, and two groups whose names differ only after a NUL.
SCRIPTED_LOG = (
    "gone=g gone=- upper=Twin lower=twin moved=m1 moved=m2 moved=m3 moved=m4 moved=m5"
    " back=b1 back=b2 back=b1 n\0a=one n\0b=one n\0c=two n\0d=two"
)


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    rng = _RandomDataGenerator(seed)
    registry = [
        {
            "schema_id": key,
            "subject": "alarms-value",
            "schema_version": n,
            "schema_text": text,
        }
        for n, (key, text) in enumerate(
            (key, json.dumps(schema)) for key, schema in SCHEMAS.items()
        )
    ]
    foreign_schema = {
        **registry[0],
        "schema_id": FOREIGN_SCHEMA_ID,
        "subject": "x",
        "schema_version": 9,
    }
    commits = [
        {
            "commit_offset": i * 3,
            "committed_at": START,
            "group_name": rng.choice(
                ["translator", "translator", "Translator", "", "console"]
            ),
            "log_partition": (partition := rng.choice([0, 1, 7])),
            "next_offset": rng.first_offset(partition) + rng.randrange(100, 700),
        }
        for i in range(40)
    ]
    return write_tables(
        output_dir,
        registrations=rng.log(900, rng.keyed_registration)
        + parse_log_shorthand(SCRIPTED_LOG, partition=5),
        state_backup=rng.log(
            80,
            lambda: {"alarm": rng.choice(ALARMS), "registration": rng.registration()},
        ),
        alarm_definitions=[
            {"definition_id": i * 7, **rng.keyed_registration()} for i in range(150)
        ],
        metadata_log=rng.log(300, rng.metadata_entry),
        command_log=rng.log(500, rng.command, partitions=1),
        json_records=rng.log(400, rng.json_record),
        wire_records=rng.log(600, rng.wire_record),
        consumer_commits=commits + commits[::5],
        schema_versions=[foreign_schema, *registry],
        translator_input=(translator_input := rng.log(700, rng.keyed_registration)),
        translator_output=rng.written_commands(translator_input),
    )


class _RandomDataGenerator(random.Random):
    def first_offset(self, partition: int) -> int:
        return 2**40 if partition == 1 else 0

    def log(self, size: int, make_payload, partitions: int = 3) -> list[dict]:
        """Generate a shuffled log with offset gaps, duplicates, and tied or out-of-order times."""
        offsets = [self.first_offset(partition) for partition in range(partitions)]
        rows, seconds = [], 0
        for _ in range(size):
            partition = self.randrange(partitions)
            offsets[partition] += self.choice([1, 1, 2, 5])
            seconds += self.choices(
                [0, 1, 300, 600, 3600, 86400], [40, 10, 20, 15, 10, 5]
            )[0]
            backdate_seconds = self.choices([0, 300, 86400 * 9], [88, 10, 2])[0]
            envelope = {
                "log_partition": partition,
                "log_offset": offsets[partition],
                "log_time": START + timedelta(seconds=seconds - backdate_seconds),
                "headers": self.headers(),
            }
            rows.extend(
                [{**envelope, **make_payload()}]
                * self.choices([1, 2, 9], [90, 9, 1])[0]
            )
        self.shuffle(rows)
        return rows

    def maybe(self, value, null_rate: float = 0.1):
        return None if self.random() < null_rate else value

    def alarm(self) -> str:
        return "a" if self.random() < 0.33 else self.choice(ALARMS)

    def headers(self):
        names = self.choices(
            ["user", "producer", "host", "User", None], k=self.randrange(5)
        )
        return self.maybe(
            [{"key": name, "value": self.choice(HEADER_VALUES)} for name in names]
        )

    def registration(self) -> dict:
        if self.random() < 0.25:
            source = self.choice(
                [None, {"kind": None}, {"kind": "EPICSSource", "pv": "shared"}]
            )
            return {"source": source}
        return {
            "source": {
                "kind": self.choice(KINDS),
                "pv": self.maybe(self.choice(CHANNELS)),
            },
            "action": self.choice(["page", "log", "(none)", "", None]),
            "location": self.maybe(
                self.choices(LOCATIONS, k=self.choice([0, 1, 1, 2, 3, 70]))
            ),
            "screencommand": self.choice(["/", "/", "é" * 9000, None]),
        }

    def keyed_registration(self) -> dict:
        value = self.maybe(self.registration(), 0.3)
        return {"alarm": self.maybe(self.alarm(), 0.03), "registration": value}

    def metadata_entry(self) -> dict:
        kind = self.choice(
            ["NativeAlarm", "NativeAlarm", "StreamsAlarm", "EPICSSource", None]
        )
        metadata = {
            "name": self.maybe(self.choice(EDGE_CASE_NAMES)),
            "type": self.maybe({"kind": kind, "pv": self.maybe(self.choice(CHANNELS))}),
            "location": self.choice(LOCATIONS),
            "screen_path": self.maybe("/"),
        }
        key = self.maybe(self.choice(["1", "1", "01", '"', *"23456789"]))
        return {"entry_key": key, "metadata": self.maybe(metadata, 0.3)}

    def command(self) -> dict:
        channel = self.choice(["shared", self.choice(CHANNELS), self.choice(CHANNELS)])
        canonical_key = '{"topic":"alarm-activations","channel":"%s"}' % channel
        other_keys = [
            json.dumps({"channel": channel, "topic": "alarm-activations"}),
            json.dumps({"topic": "other", "channel": channel}),
            canonical_key + " ",
            canonical_key + "x",
            "",
        ]
        canonical_value = '{"mask":"a","outkey":"%s"}' % self.alarm()
        other_values = [
            "",
            "null",
            '{"mask":"v"}',
            '{"mask":1}',
            '{"mask":"a","outkey":[]}',
        ]
        return {
            "command_key": self.choice([canonical_key] * 20 + other_keys),
            "command_value": self.maybe(
                self.choice([canonical_value] * 20 + other_values), 0.3
            ),
        }

    def written_commands(self, changelog: list[dict]) -> list[dict]:
        """Generate commands with drops, duplicates and delays around the 0 and 1 hour bounds."""
        records = {(row["log_partition"], row["log_offset"]): row for row in changelog}
        output_rows = []
        for command in models.commands(
            [records[position] for position in sorted(records)]
        ):
            source_time = records[command["log_partition"], command["log_offset"]][
                "log_time"
            ]
            for delay in self.choices(
                [-1, 0, 0, 0.0015, 300, 3600, 3601], k=self.choice([0, 1, 1, 2])
            ):
                envelope = {
                    "log_offset": len(output_rows),
                    "log_time": source_time + timedelta(seconds=delay),
                }
                output_rows += [{**command, **envelope}] * self.choice([1, 1, 2])
        return output_rows

    def raw_key(self, null_rate: float):
        return self.maybe(
            self.choice([self.alarm().encode()] * 9 + [b"\xff", b"\xfe"]), null_rate
        )

    def json_record(self) -> dict:
        text = json.dumps(
            self.registration(), ensure_ascii=self.random() < 0.5
        ).encode()
        corrupted = [
            text[:-1],
            text + b"}",
            b"",
            b" ",
            b"null",
            b"\xff" + text,
            b'{"action":1}',
        ]
        value = self.choice([text] * 40 + corrupted)
        return {"raw_key": self.raw_key(0.03), "raw_value": self.maybe(value, 0.3)}

    def wire_record(self) -> dict:
        while True:
            schema_id = self.choice(list(SCHEMAS))
            try:
                datum = avro_model.write(SCHEMAS[schema_id], self.registration())
                break
            except ValueError:
                continue
        value = avro_model.add_wire_header(schema_id, datum)
        corrupted = [
            value[:-1],
            b"",
            b"\x01" + value,
            avro_model.add_wire_header(FOREIGN_SCHEMA_ID, datum),
        ]
        value = self.choice(
            corrupted if self.random() < 0.008 else [value, value, value + b"\x07"]
        )
        return {"raw_key": self.raw_key(0.004), "raw_value": self.maybe(value, 0.3)}
