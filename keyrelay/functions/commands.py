"""JSON serialization of monitor command keys and values."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import format_string, left, length, lit, struct, to_json


@dataclass(frozen=True)
class CommandFormat:
    """Format for keys ``{"topic":"...","channel":"..."}`` and values ``{"mask":"...","outkey":"..."}``.

    Log compaction compares keys as bytes, so field order and spacing are fixed. ``topic`` is where
    the monitor publishes a channel's events and ``mask`` filters them. With ``escape=False``, names
    are inserted unescaped to match legacy keys, even if that produces invalid JSON.
    """

    topic: str = "alarm-activations"
    mask: str = "a"
    escape: bool = True

    def key(self, channel: Column) -> Column:
        return self._object(topic=lit(self.topic), channel=channel)

    def value(self, alarm: Column) -> Column:
        """Build the value of a start command. Stop commands have a null value."""
        return self._object(mask=lit(self.mask), outkey=alarm)

    def owns(self, key: Column) -> Column:
        """Check whether ``key`` has this format's prefix, up to the channel's opening quote."""
        empty_channel_key = self.key(lit(""))
        return key.startswith(
            left(empty_channel_key, length(empty_channel_key) - len('"}'))
        )

    def _object(self, **fields: Column) -> Column:
        if self.escape:
            return to_json(
                struct(*(value.alias(name) for name, value in fields.items()))
            )
        template = "{" + ",".join(f'"{name}":"%s"' for name in fields) + "}"
        return format_string(template, *fields.values())
