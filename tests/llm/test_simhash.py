"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from keyrelay.llm import queries
from keyrelay.llm.components import label_components
from keyrelay.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_near_pairs,
)
from tests.llm.corpora import Corpus, make_documents_df, nulls_last, random_text
from tests.support import assert_same_rows, frame


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def brute_force(corpus: Corpus) -> list[dict]:
    fingerprints = [reference_fingerprint(text) for _, text in corpus]
    indices = range(len(corpus))
    edges = [
        (a, b)
        for a, b in combinations(indices, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    components = reference_components(indices, edges)
    return [
        {
            "doc_id": corpus[i][0],
            "fingerprint": f"{fingerprints[i]:016x}",
            "component_id": min(
                (corpus[member][0] for member in components[i]), key=nulls_last
            ),
        }
        for i in indices
    ]


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def test_sample_corpus_matches_reference(spark, sample, corpus):
    assert_same_rows(queries.near_duplicates(spark, sample.path), brute_force(corpus))


def test_handles_edge_case_rows_and_chained_near_duplicates(spark, odd, as_if_large):
    words = random_text(9, 900).split()
    corpus = odd + [(200 - n, " ".join(words[2 * n : 2 * n + 700])) for n in range(80)]
    result_df = find_near_duplicates(make_documents_df(spark, corpus)).selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )
    assert_same_rows(result_df, brute_force(corpus))


@pytest.mark.parametrize(
    ("distance", "segments", "max_bucket"), [(3, 2, 2048), (3, 2, 60), (6, 3, 2048)]
)
def test_finds_exactly_the_pairs_within_hamming_distance(
    spark, distance, segments, max_bucket
):
    rng, fingerprints = random.Random(distance), set()
    for centre, bits in ((0, 64), (2**64 - 1, 64), (rng.getrandbits(64), 32)):
        for _ in range(150):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(bits), rng.randrange(5)))
            )
    expected = {
        frozenset(map(signed, pair))
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    }
    fingerprints_df = frame(
        spark,
        [{"fingerprint": signed(value)} for value in fingerprints],
        "fingerprint long",
    )
    pairs_df = find_near_pairs(fingerprints_df, distance, segments, max_bucket)
    assert set(map(frozenset, pairs_df.collect())) == expected


def test_labels_connected_components_across_partitions(spark, as_if_large):
    nodes = random.Random(0).sample(range(-(10**9), 10**9), 400)
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((nodes[300], leaf) for leaf in nodes[301:390]),
    ]
    edges += combinations(nodes[390:], 2)
    edges_df = frame(
        spark, [{"left": a, "right": b} for a, b in edges], "left long, right long"
    )
    labels_df = label_components(edges_df.repartition(8), nodes_per_task=20)
    components = reference_components(nodes, edges)
    assert sorted(labels_df.collect()) == sorted(
        (node, min(components[node])) for node in nodes
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = random_text(1, 3000)
    other_text = random_text(2, 50)
    corpus = [
        (7, text),
        (3, text + " more"),
        (None, text.upper()),
        (5, other_text),
        (5, other_text),
        (6, None),
    ]
    expected = [(3, text + " more"), (5, other_text), (6, None)]
    assert_same_rows(
        drop_near_duplicates(make_documents_df(spark, corpus)),
        make_documents_df(spark, expected),
    )


def test_empty_corpus(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
