"""Deduplicate repeated passages across a corpus using line-level content-defined chunking.

A rolling hash over the last few line hashes determines chunk boundaries. Boundaries do not depend
on line numbers, so a passage is chunked the same way wherever it appears. There are two kinds:

- *Hash boundaries*, where the hash is a multiple of a fixed divisor. These split long passages.
- *Passage boundaries*, where consecutive hashes occur in different sets of documents. These separate
  a passage from the surrounding text, even if it is too short to contain two hash boundaries (based
  on Lu, Jin and Du, "Frequency based chunking for data de-duplication", 2010). A line on a passage
  boundary belongs to both adjacent chunks.

Only non-blank lines are hashed, counted and compared, so paragraph spacing does not affect
chunking. A *long* line is treated as a standalone passage: it forms its own chunk in addition to
being part of the surrounding chunks.

Only hashes are shuffled to find passage boundaries, and text with unique hashes is filtered out
early. The remaining chunks are compared byte for byte. Only built-in Spark SQL functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_prepend,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from keyrelay.llm.documents import identity, join_by_identity, with_key_in
from keyrelay.llm.expressions import elements, let
from keyrelay.operators.skew import salted_lookup_join
from keyrelay.sources.storage import materialize

_SPAN_BYTES = 32


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for grouping non-blank lines into chunks.

    The rolling hash of the last ``window`` lines selects about one line in ``one_in`` as a
    candidate boundary. A candidate is skipped if it is fewer than ``min_lines`` from the previous
    candidate, a passage boundary or either end of the text, so removing a passage leaves no orphan
    lines. A run without a boundary is split every ``max_lines``, and its last chunk is extended
    backwards to ``min_lines`` if needed. A line is long if it has more than ``short_line_words``
    whitespace-separated words.
    """

    window: int = 2
    one_in: int = 2
    min_lines: int = 2
    max_lines: int = 32
    short_line_words: int = 50


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Deduplicate multi-line chunks and long lines, keeping the first occurrence of each.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``removed_lines`` and the
    ``removed`` spans (zero-based ``first_line``, ``n_lines``). Lines are split on line feeds and
    compared exactly. Occurrences are ordered by id (nulls last), then by text hash for rows that
    share an id, then by line number. Rows with the same id and text count as one document and get
    the same result. Null text stays null, and text with every line removed becomes an empty
    string. Empty input produces empty output.

    Blank lines are removed if they are between two removed lines, or if no other lines remain.
    """
    rows = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    spans = collect_set(struct("first_line", "n_lines"))
    spans_by_doc = (
        find_repeated_chunks(rows, chunking)
        .groupBy("identity")
        .agg(spans.alias("spans"))
    )
    disjoint_spans = let(_drop_covered_spans(col("spans")), _trim_overlaps)
    duplicates = spans_by_doc.select("identity", disjoint_spans.alias("removed"))
    joined = join_by_identity(
        rows, materialize(duplicates), "left", size("removed") * _SPAN_BYTES
    )
    expanded_spans = when(isnotnull("removed"), _include_blank_lines(col("removed")))

    removed = coalesce("removed", array())
    return joined.withColumn("removed", expanded_spans).select(
        "doc_id",
        when(isnull("removed"), col("text"))
        .otherwise(_remove_spans_from_text(removed))
        .alias("text"),
        _count_span_lines(removed).alias("removed_lines"),
        removed.alias("removed"),
    )


def find_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the rows of ``line_chunks`` whose ``chunk`` duplicates an earlier occurrence."""
    chunks = materialize(
        line_chunks(docs, chunking).withColumn("chunk_hash", _chunk_hash())
    )
    sort_key = struct(
        isnull("identity.doc_id").alias("has_no_id"), "identity", "first_line"
    )
    dedup_keys = ["chunk_hash", "chunk"]
    first_occurrences = materialize(
        chunks.groupBy(dedup_keys).agg(F.min(sort_key).alias("first"))
    )
    joined = salted_lookup_join(
        chunks, first_occurrences.hint("merge"), dedup_keys, ["identity", "first_line"]
    )
    return joined.where(sort_key != col("first")).drop("chunk_hash", "first")


def line_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return candidate duplicate chunks as ``identity``, ``first_line``, ``n_lines`` and ``chunk``.

    Line numbers, line counts and chunk text all exclude blank lines.
    """
    rows = docs.select(identity().alias("identity"), "text")
    candidates = materialize(_find_candidate_passages(rows, chunking))
    doc_lines = with_key_in(
        rows, "identity", candidates, size("passages") * _SPAN_BYTES
    ).select(
        "identity",
        "passages",
        lit(0).alias("first_line"),
        _non_blank_lines().alias("lines"),
    )
    chunks = _slice_by_spans(
        _slice_by_spans(doc_lines, col("passages")),
        _chunk_spans(col("lines"), chunking),
    )
    return chunks.select(
        "identity",
        "first_line",
        size("lines").alias("n_lines"),
        array_join("lines", "\n").alias("chunk"),
    )


def _find_candidate_passages(rows: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return the ``passages`` and long lines with repeated hashes, per ``identity`` that has any."""
    # A passage spans at least one shingle, so passage boundaries never produce an undersized chunk.
    width = max(2, chunking.min_lines)
    shingles = materialize(_line_shingles(rows, width, chunking.short_line_words))
    # Compare locations instead of counting, since a duplicate row is not a second occurrence.
    location_hash = xxhash64("identity", "line")
    # The sum fingerprints the documents containing a hash. Truncating the keys avoids long overflow.
    doc_set_signature = F.sum(shiftright("identity.row_key", 40)).alias("holders")
    repeated_hashes = materialize(
        shingles.groupBy("break_hash")
        .agg(
            (F.min(location_hash) < F.max(location_hash)).alias("recurs"),
            doc_set_signature,
        )
        .where("recurs")
        .drop("recurs")
    )
    matched = salted_lookup_join(
        shingles, repeated_hashes, ["break_hash"], ["identity", "line"], "inner"
    )
    line = col("line")
    is_long_line = col("is_alone")
    shingles_by_doc = matched.groupBy("identity").agg(
        sort_array(collect_set(when(~is_long_line, struct("line", "holders")))).alias(
            "breaks"
        ),
        collect_set(when(is_long_line, _span(line, line + 1))).alias("long_lines"),
    )
    passages = concat(_merge_shingle_runs(col("breaks"), width), "long_lines")
    return shingles_by_doc.select("identity", passages.alias("passages"))


def _merge_shingle_runs(shingles: Column, width: int) -> Column:
    """Merge consecutive shingles that occur in the same documents into line spans."""

    def find_run_boundaries(step: int) -> Column:
        def is_boundary(shingle: Column, i: Column) -> Column:
            return ~get(shingles, i + step).eqNullSafe(
                shingle.withField("line", shingle["line"] + step)
            )

        return F.filter(shingles, is_boundary)["line"]

    return zip_with(
        find_run_boundaries(-1),
        find_run_boundaries(1),
        lambda first, last: _span(first, last + width),
    )


def _line_shingles(rows: DataFrame, width: int, short_line_words: int) -> DataFrame:
    """Return the start ``line`` and rolling hash (``break_hash``) of each ``width``-line shingle.

    Each long line gets an extra row, flagged ``is_alone``, with the hash of just that line.
    """
    long_line_pattern = rf"^\s*+(?:\S++\s++){{{short_line_words}}}\S"

    def build_entry(line: Column, hash_value: Column, is_long_line: bool) -> Column:
        flag = lit(is_long_line).alias("is_alone")
        return struct(line.alias("line"), hash_value.alias("break_hash"), flag)

    def build_entries(lines: Column, hashes: Column) -> Column:
        start_hashes = F.slice(
            hashes, 1, greatest(array_size(hashes) - width + 1, lit(0))
        )
        shingles = transform(
            start_hashes,
            lambda _, line: build_entry(
                line, _rolling_hash(hashes, line + width, width), False
            ),
        )
        single_lines = transform(
            hashes, lambda hash_value, line: build_entry(line, hash_value, True)
        )
        return concat(
            shingles,
            F.filter(
                single_lines, lambda _, line: lines[line].rlike(long_line_pattern)
            ),
        )

    def hash_shingles(lines: Column) -> Column:
        return let(_line_hashes(lines), lambda hashes: build_entries(lines, hashes))

    return rows.select("identity", inline(let(_non_blank_lines(), hash_shingles)))


def _slice_by_spans(df: DataFrame, spans: Column) -> DataFrame:
    """Explode rows of ``identity``, ``first_line`` and ``lines`` into one such row per span."""

    def slice_span(span: Column) -> Column:
        span_lines = elements(col("lines"), span["first_line"], span["n_lines"])
        first_line = col("first_line") + span["first_line"]
        return struct(first_line.alias("first_line"), span_lines.alias("lines"))

    return df.select("identity", inline(transform(spans, slice_span)))


def _chunk_spans(lines: Column, chunking: ChunkingConfig) -> Column:
    """Split a passage into chunk spans (``first_line``, ``n_lines``) that cover all its lines."""

    def find_boundaries(hashes: Column) -> Column:
        def is_candidate(end: Column) -> Column:
            return (
                pmod(_rolling_hash(hashes, end, chunking.window), chunking.one_in) == 0
            )

        def is_boundary(end: Column) -> Column:
            min_lines = chunking.min_lines
            is_selected = end.between(
                min_lines, size(hashes) - min_lines
            ) & is_candidate(end)
            for lag in range(1, min_lines):
                is_selected &= ~is_candidate(end - lag)
            return is_selected | (end == size(hashes))

        return F.filter(sequence(lit(1), size(hashes)), is_boundary)

    def split_by_max_lines(start: Column, end: Column) -> Column:
        max_start = greatest(start, end - chunking.min_lines)
        return transform(
            sequence(start, end - 1, lit(chunking.max_lines)),
            lambda first: _span(
                least(first, max_start), least(end, first + chunking.max_lines)
            ),
        )

    def build_spans(boundaries: Column) -> Column:
        starts = array_prepend(F.slice(boundaries, 1, size(boundaries) - 1), 0)
        return flatten(zip_with(starts, boundaries, split_by_max_lines))

    return let(let(_line_hashes(lines), find_boundaries), build_spans)


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _non_blank_lines() -> Column:
    return F.filter(split("text", "\n"), _is_non_blank)


def _line_hashes(lines: Column) -> Column:
    return transform(lines, lambda line: xxhash64(line))


def _rolling_hash(hashes: Column, end: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash (Buzhash) of the ``window`` line hashes before ``end``."""
    result = get(hashes, end - 1)
    for lag in range(1, window):
        lagged_hash = coalesce(get(hashes, end - 1 - lag), lit(0))
        rotated = shiftleft(lagged_hash, lag).bitwiseOR(
            shiftrightunsigned(lagged_hash, 64 - lag)
        )
        result = result.bitwiseXOR(rotated)
    return result


def _span(first_line: Column, end: Column) -> Column:
    return struct(first_line.alias("first_line"), (end - first_line).alias("n_lines"))


def _span_end(span: Column) -> Column:
    return span["first_line"] + span["n_lines"]


def _count_span_lines(spans: Column) -> Column:
    return aggregate(spans, lit(0), lambda total, span: total + span["n_lines"])


def _drop_covered_spans(spans: Column) -> Column:
    """Drop single-line spans contained in a multi-line span, and sort the result."""
    multi_line_spans = F.filter(spans, lambda span: span["n_lines"] > 1)
    single_lines = F.filter(spans, lambda span: span["n_lines"] == 1)["first_line"]
    covered = transform(
        multi_line_spans, lambda span: sequence(span["first_line"], _span_end(span) - 1)
    )
    uncovered = array_except(single_lines, flatten(covered))
    return array_sort(
        concat(
            multi_line_spans, transform(uncovered, lambda line: _span(line, line + 1))
        )
    )


def _trim_overlaps(spans: Column) -> Column:
    """Make sorted spans disjoint by assigning overlapping lines to the earlier span."""

    def trim_span(span: Column, i: Column) -> Column:
        return _span(
            greatest(span["first_line"], _span_end(get(spans, i - 1))), _span_end(span)
        )

    return transform(spans, trim_span)


def _include_blank_lines(spans: Column) -> Column:
    """Map sorted spans of non-blank lines to the spans to remove from ``text``, including blanks."""

    def remap_spans(lines: Column, line_numbers: Column) -> Column:
        def expand_span(span: Column, i: Column) -> Column:
            all_removed = _count_span_lines(spans) == size(line_numbers)
            start = when((i == 0) & all_removed, 0).otherwise(
                line_numbers[span["first_line"]]
            )
            end = (
                when(
                    get(spans, i + 1)["first_line"] == _span_end(span),
                    get(line_numbers, _span_end(span)),
                )
                .when((i == size(spans) - 1) & all_removed, size(lines))
                .otherwise(line_numbers[_span_end(span) - 1] + 1)
            )
            return _span(start, end)

        return transform(spans, expand_span)

    def resolve_spans(lines: Column) -> Column:
        non_blank_indices = F.filter(
            sequence(lit(0), size(lines) - 1), lambda n: _is_non_blank(lines[n])
        )
        return let(
            non_blank_indices, lambda line_numbers: remap_spans(lines, line_numbers)
        )

    return let(split("text", "\n"), resolve_spans)


def _remove_spans_from_text(spans: Column) -> Column:
    """Return ``text`` without the lines covered by the sorted spans."""

    def join_remaining_lines(lines: Column) -> Column:
        def slice_gap(i: Column) -> Column:
            prev_span = get(spans, i - 1)
            next_span = get(spans, i)
            start = coalesce(_span_end(prev_span), lit(0))
            return elements(
                lines, start, coalesce(next_span["first_line"], size(lines)) - start
            )

        return array_join(
            flatten(transform(sequence(lit(0), size(spans)), slice_gap)), "\n"
        )

    return let(split("text", "\n"), join_remaining_lines)


def _chunk_hash() -> Column:
    return xxhash64("chunk")
