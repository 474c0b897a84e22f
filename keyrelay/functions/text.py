"""String and binary column expressions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    lit,
    make_valid_utf8,
    reflect,
    translate,
    trim,
    when,
    xxhash64,
)


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def needs_escaping(text: Column) -> Column:
    """Check whether the text contains characters that must be escaped in a JSON string."""
    return text.rlike(r'["\\\x00-\x1F]')


def normalise_name(text: Column) -> Column:
    """Trim leading and trailing spaces and uppercase ASCII letters only."""
    return translate(trim(text), string.ascii_lowercase, string.ascii_uppercase)


def safe_folder_name(text: Column) -> Column:
    """Build a readable, filesystem-safe directory name with a hash suffix to avoid collisions."""
    prefix = when(text.rlike(r"\A[A-Za-z0-9]{1,64}\z"), text).otherwise("other")
    return concat_ws("-", prefix, F.hex(xxhash64(text)))


def broker_partition(key: Column, num_partitions: int) -> Column:
    """Compute the partition that a Kafka producer assigns to a string key.

    Kafka uses 32-bit MurmurHash2 of the UTF-8 bytes with seed 0x9747b28c and clears the sign bit.
    Commons Codec, which ships with Spark, uses the same seed by default.
    """
    key_hash = reflect(
        lit("org.apache.commons.codec.digest.MurmurHash2"), lit("hash32"), key
    )
    return when(
        key.isNotNull(), key_hash.cast("int").bitwiseAND(0x7FFFFFFF) % num_partitions
    )
