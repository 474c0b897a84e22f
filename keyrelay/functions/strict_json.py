"""Strict JSON parsing using Spark's variant type.

``from_json`` coerces the number 5 to the string "5", accepts single quotes and ignores trailing
content after the first value. A stricter consumer would reject such input, so these expressions
do too.
"""

from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    make_valid_utf8,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from keyrelay.functions import json_pruning
from keyrelay.functions.json_pruning import prune_json

# Pickle the fallback parser by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(json_pruning)

# Matches escaped surrogates that may be unpaired.
_LONE_SURROGATE = r"(?i)\\ud[89ab]..(?!\\ud[c-f])|(?<![^\\]\\ud[89ab]..)\\ud[c-f]"


@dataclass(frozen=True)
class JsonValue:
    """A JSON path into a variant column. Index by field name to access nested values."""

    column: str
    path: str

    def __getitem__(self, name: str) -> "JsonValue":
        return JsonValue(self.column, f"{self.path}.{name}")

    def cast(self, data_type: str) -> Column:
        """Cast to ``data_type``, or null if absent or incompatible. Any value casts to string."""
        return try_variant_get(self.column, self.path, data_type)

    def is_missing(self) -> Column:
        """Check whether the value is absent or JSON null."""
        return self._is_one_of("VOID")

    def is_string(self) -> Column:
        return self._is_one_of("STRING")

    def is_integer(self) -> Column:
        return self._is_one_of("BIGINT")

    def is_optional_string(self) -> Column:
        return self._is_one_of("VOID", "STRING")

    def is_optional_string_list(self) -> Column:
        """Check whether the value is missing or an array containing only strings or nulls."""
        return self._is_one_of("VOID", "ARRAY<STRING>", "ARRAY<VOID>")

    def _is_one_of(self, *types: str) -> Column:
        return coalesce(schema_of_variant(self.cast("variant")), lit("VOID")).isin(
            *types
        )


def parse_strictly(
    df: DataFrame, text: Column, output_col: str, field_names: Collection[str]
) -> tuple[DataFrame, JsonValue]:
    """Parse ``text`` into ``output_col``. The result is null unless it is exactly one JSON value.

    ``field_names`` lists the fields that will be read, at any depth; other fields only need to be
    valid JSON. Duplicate keys resolve to the last value, and unpaired surrogates become U+FFFD.
    Only input that Spark cannot parse reliably falls back to the Python parser.
    """

    @arrow_udf("string")
    def prune(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and prune_json(text, field_names) for text in texts.to_pylist()],
            pa.string(),
        )

    # Stop the optimizer from merging the UDF calls for two columns and duplicating each first parse.
    prune = prune.asNondeterministic()
    raw_text = col("_text")
    needs_fallback = isnull(output_col) | (
        raw_text.contains("\\u") & raw_text.rlike(_LONE_SURROGATE)
    )
    parsed_df = (
        df.withColumn("_text", text)
        .withColumn(output_col, parse_with_sentinel(raw_text))
        .withColumn(
            output_col,
            when(ends_with_sentinel(col(output_col), raw_text), col(output_col)),
        )
        .withColumn("_pruned", prune(when(needs_fallback, make_valid_utf8(raw_text))))
        .withColumn(
            output_col, coalesce(parse_with_sentinel(col("_pruned")), output_col)
        )
    )
    return parsed_df.drop("_text", "_pruned"), JsonValue(output_col, "$[0]")


def parse_with_sentinel(text: Column) -> Column:
    """Parse ``text`` into a variant array ``[value, sentinel]``, or null if parsing fails."""
    return try_parse_json(concat(lit("["), text, lit(',"'), _sentinel(text), lit('"]')))


def ends_with_sentinel(parsed: Column, text: Column) -> Column:
    """Check that the sentinel (a hash of ``text``) directly follows the parsed value.

    The parser stops after one value, so this is needed to rule out trailing content.
    """
    return try_variant_get(parsed, "$[1]", "string") == _sentinel(text)


def _sentinel(text: Column) -> Column:
    return F.hex(xxhash64(text))
