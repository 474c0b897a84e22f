"""Provenance headers identifying the user, producer and host that wrote a record."""

import getpass
import socket
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    coalesce,
    concat_ws,
    current_timestamp,
    get,
    lit,
    reverse,
    struct,
    transform,
)

from keyrelay.functions.text import utf8_text

# Header names in write order, and the placeholder for missing values.
HEADER_NAMES = ("user", "producer", "host")
UNKNOWN = "unknown"


def _user_name() -> str | None:
    try:
        return getpass.getuser()
    except (KeyError, OSError):
        return None


def _host_name() -> str | None:
    try:
        return socket.gethostname()
    except OSError:
        return None


@dataclass(frozen=True)
class Provenance:
    """Provenance metadata for output records. The defaults describe the running job."""

    user: str | None = field(default_factory=_user_name)
    producer: str = "keyrelay"
    host: str | None = field(default_factory=_host_name)
    clock: datetime | None = None

    def time(self) -> Column:
        """Return ``clock`` if set, otherwise the processing time of the query or micro-batch."""
        return current_timestamp() if self.clock is None else lit(self.clock)

    def headers(self) -> Column:
        """Build an ordered array of key/value headers with UTF-8 encoded values."""
        pairs = ((name, getattr(self, name) or UNKNOWN) for name in HEADER_NAMES)
        return array(
            *(
                struct(lit(name).alias("key"), lit(value.encode()).alias("value"))
                for name, value in pairs
            )
        )


def header_value(name: str) -> Column:
    """Decode the last header whose key equals ``name``; return 'unknown' if missing or null."""
    reverse_position = array_position(reverse("headers.key"), name).cast("int")
    value = get("headers", array_size("headers") - reverse_position)["value"]
    return coalesce(utf8_text(value), lit(UNKNOWN))


def header_text() -> Column:
    """Format all headers, in order, as semicolon-separated ``name=value`` pairs."""
    pairs = transform(
        "headers", lambda h: concat_ws("=", h["key"], utf8_text(h["value"]))
    )
    return array_join(pairs, ";")
