"""Near-duplicate detection using SimHash and multi-index hashing.

Two fingerprints within Hamming distance ``d`` differ by at most ``d // m`` bits in one of their
``m`` segments (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing",
2012). Each segment is therefore used as a hash table key, and every fingerprint probes the small
Hamming ball around its own segment. Candidates are found by equi-join and verified on all 64 bits.
"""

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    explode_outer,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    struct,
    when,
    xxhash64,
)

from keyrelay.llm.components import label_components
from keyrelay.llm.documents import identity, filter_kept_rows, broadcast_if_small, texts
from keyrelay.llm.tasks import Batches, map_texts
from keyrelay.operators.skew import salted_lookup_join
from keyrelay.sources.storage import materialize

BITS = 64
SHINGLE_SEED = 42

_BLOCK_BYTES = 1 << 18
_WHITE_SPACE = re.compile(rb"\s")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    num_segments: int = 2,
    max_bucket_size: int = 2048,
) -> DataFrame:
    """Group rows into connected components, linking fingerprints within ``max_distance`` bits.

    Returns one row per input row with ``doc_id``, ``fingerprint`` (a signed long), ``component_id``
    (the component's smallest id), ``kept`` (true for the row with that id) and ``identity``. Null,
    empty and blank texts have fingerprint zero and are matched like any other. Null ids sort last,
    ties on the smallest id are broken by text hash, and identical rows get the same result. Empty
    input produces empty output. ``num_segments`` and ``max_bucket_size`` only affect performance.
    """
    rows = materialize(fingerprints(docs, shingle_words))
    sort_key = struct(isnull("identity.doc_id").alias("has_no_id"), "identity")
    # Deduplicate fingerprints so that the search cost does not depend on the number of copies.
    nodes = materialize(rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first")))

    pairs = find_near_pairs(
        nodes.select("fingerprint"), max_distance, num_segments, max_bucket_size
    )
    labels = label_components(
        pairs.select(*(xxhash64(column).alias(column) for column in pairs.columns))
    )
    # XXH64 of a single long is a bijection, so node ids map one-to-one to fingerprints.
    labelled = materialize(nodes.join(labels, xxhash64("fingerprint") == col("node")))
    min_keys = materialize(
        labelled.groupBy("component").agg(F.min("first").alias("group_first"))
    )
    assignments = salted_lookup_join(
        labelled, min_keys, ["component"], ["node"]
    ).select("fingerprint", "group_first")
    representatives = materialize(
        nodes.join(assignments, "fingerprint", "left").select(
            "fingerprint", coalesce("group_first", "first")["identity"].alias("keeper")
        )
    )
    return salted_lookup_join(
        rows, representatives, ["fingerprint"], ["identity"]
    ).select(
        "identity.doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        (col("identity") == col("keeper")).alias("kept"),
        "identity",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, with all columns unchanged."""
    return filter_kept_rows(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``identity`` and SimHash ``fingerprint``."""

    def fingerprint_partition(batches: Batches) -> Batches:
        for batch in batches:
            encoded = batch["text"].cast(pa.binary()).to_pylist()
            values = pa.array(
                [simhash(text, shingle_words) for text in encoded], pa.int64()
            )
            yield pa.record_batch(
                {"identity": batch["identity"], "fingerprint": values}
            )

    rows = texts(docs).select(identity().alias("identity"), "text")
    return map_texts(
        rows,
        fingerprint_partition,
        "identity struct<doc_id: long, row_key: long>, fingerprint long",
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the bitwise strict majority of the text's shingle hashes, as a signed long.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    shingle counts. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for shingles in _shingle_blocks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def find_near_pairs(
    distinct_fingerprints: DataFrame,
    max_distance: int = 3,
    num_segments: int = 2,
    max_bucket_size: int = 2048,
) -> DataFrame:
    """Find all (``left``, ``right``) pairs of distinct fingerprints within ``max_distance`` bits.

    The result may contain duplicate pairs.
    """
    masks = _split_mask((1 << BITS) - 1, num_segments)
    index = _assign_buckets(distinct_fingerprints, masks, radius=0)
    probes = _assign_buckets(
        distinct_fingerprints, masks, radius=max_distance // num_segments
    )

    free_masks = {~mask % (1 << BITS) for mask in masks}
    while all(mask.bit_count() > max_distance for mask in free_masks):
        bucket_sizes = index.groupBy("bucket").count()
        oversized = materialize(bucket_sizes.where(col("count") > max_bucket_size))
        if oversized.isEmpty():
            break
        submasks = {mask: _split_mask(mask, max_distance + 1) for mask in free_masks}
        oversized = broadcast_if_small(oversized)
        index, probes = (
            _split_oversized_buckets(rows, oversized, submasks)
            for rows in (index, probes)
        )
        free_masks = {mask ^ submask for mask in submasks for submask in submasks[mask]}

    candidates = probes.select("bucket", col("fingerprint").alias("left")).join(
        index.select("bucket", col("fingerprint").alias("right")), "bucket"
    )
    distance = bit_count(col("left").bitwiseXOR(col("right")))
    return candidates.where(distance.between(1, max_distance)).select("left", "right")


def _assign_buckets(
    distinct_fingerprints: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    """Emit a ``bucket`` per segment value within ``radius``, with the unused bits as ``free``."""
    hamming_ball = [
        struct(
            _signed_long(mask).alias("mask"), _signed_long(sum(flipped)).alias("flip")
        )
        for mask in masks
        for count in range(radius + 1)
        for flipped in combinations(_single_bits(mask), count)
    ]
    probe = col("fingerprint").bitwiseXOR(col("flip"))
    return (
        distinct_fingerprints.select("fingerprint", inline(array(*hamming_ball)))
        # Skip symmetric probes: of two neighbours, exactly one finds the other at a smaller value.
        .where(probe <= col("fingerprint")).select(
            "fingerprint",
            xxhash64("mask", probe.bitwiseAND(col("mask"))).alias("bucket"),
            bitwise_not("mask").alias("free"),
        )
    )


def _split_oversized_buckets(
    rows: DataFrame, oversized: DataFrame, submasks: dict[int, list[int]]
) -> DataFrame:
    """Split oversized buckets by extending the bucket key with each submask of the free bits.

    There are ``max_distance + 1`` submasks, so a near pair matches on one and still shares a bucket.
    """
    submask_map = map_from_arrays(
        array(*map(_signed_long, submasks)),
        array(*(array(*map(_signed_long, masks)) for masks in submasks.values())),
    )
    submask = explode_outer(when(isnotnull("count"), submask_map[col("free")]))
    sub_bucket = xxhash64("bucket", "part", col("fingerprint").bitwiseAND(col("part")))
    return (
        rows.join(oversized, "bucket", "left")
        .withColumn("part", submask)
        .select(
            "fingerprint",
            when(isnull("part"), col("bucket")).otherwise(sub_bucket).alias("bucket"),
            coalesce(col("free").bitwiseXOR(col("part")), "free").alias("free"),
        )
    )


def _shingle_blocks(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles one block of text at a time to limit memory use on long texts."""
    words, start, has_shingles = [], 0, False
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + _BLOCK_BYTES)
        end = separator.end() if separator else len(text)
        words += text[start:end].lower().split()
        start = end
        if len(words) >= width:
            yield map(b" ".join, zip(*(words[shift:] for shift in range(width))))
            words, has_shingles = words[len(words) - width + 1 :], True
    if words and not has_shingles:
        yield iter([b" ".join(words)])


def _split_mask(mask: int, count: int) -> list[int]:
    """Split the set bits of ``mask`` into ``count`` consecutive submasks of nearly equal size."""
    bits = _single_bits(mask)
    bounds = [len(bits) * i // count for i in range(count + 1)]
    return [sum(bits[low:high]) for low, high in zip(bounds, bounds[1:])]


def _single_bits(mask: int) -> list[int]:
    return [1 << bit for bit in range(BITS) if mask >> bit & 1]


def _signed_long(unsigned: int) -> Column:
    return lit(unsigned - (unsigned >> (BITS - 1) << BITS)).cast("bigint")
