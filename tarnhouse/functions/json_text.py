"""Helpers for parsing, serializing and hashing JSON strings."""

import hashlib
import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    pandas_udf,
    size,
    transform,
    when,
)

# Spark's parser accepts non-standard JSON by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's writer drops null fields and microseconds by default.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one well-formed JSON object.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the text is parsed as the
    first element of a two-element array: the second element is only reached if there is no trailing content.
    """
    items = from_json(
        concat(lit("["), text, lit(",{}]")), "array<struct<>>", _STRICT_JSON_OPTIONS
    )
    return transform(items, lambda item: item.isNotNull()).eqNullSafe(
        array(lit(True), lit(True))
    )


def parse_json_object(text: Column | str, schema: str) -> Column:
    """Parse the text as a struct or map with the given DDL schema, or return null if it fails `is_json_object`.

    Missing keys and values of the wrong type become null. Valid input is parsed once; only input that fails is
    reparsed, to distinguish a type mismatch from malformed JSON.
    """
    wrapped = from_json(
        concat(lit('{"items":['), text, lit(",{}]}")),
        f"items array<{schema}>, error string",
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "error"},
    )

    def unwrap(parsed: Column) -> Column:
        valid_value = when(size(parsed["items"]) == 2, get(parsed["items"], 0))
        fallback_value = when(
            is_json_object(text), from_json(text, schema, _STRICT_JSON_OPTIONS)
        )
        return when(parsed["error"].isNull(), valid_value).otherwise(fallback_value)

    return transform(array(wrapped), unwrap)[0]


def canonical_sha256(text: Column | str, without_key: str) -> Column:
    """Return the hex SHA-256 of a JSON object, excluding one top-level key, or null if the text is not a JSON object.

    The object is hashed in canonical form (keys sorted recursively, ASCII escapes, ', ' and ': ' as separators),
    so indentation and key order do not matter. Spark's built-in JSON writer cannot produce that form.
    """

    def hash_document(document: str | None) -> str | None:
        try:
            parsed = json.loads(document)
        except (TypeError, ValueError, RecursionError):
            return None
        if not isinstance(parsed, dict):
            return None
        parsed.pop(without_key, None)
        return hashlib.sha256(json.dumps(parsed, sort_keys=True).encode()).hexdigest()

    @pandas_udf("string")
    def hash_documents(documents: pd.Series) -> pd.Series:
        return documents.map(hash_document)

    return hash_documents(text)
