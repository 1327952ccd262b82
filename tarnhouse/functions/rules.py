"""Classification using ordered rules, keyword lists and small lookup mappings."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lower, when

from tarnhouse.functions.parsing import as_column


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first matching (condition, value) rule, or `default`. Null conditions do not match."""
    (condition, value), *remaining_rules = rules
    result = when(condition, value)
    for condition, value in remaining_rules:
        result = result.when(condition, value)
    return result.otherwise(default)


def translate_code(code: Column | str, mapping: Mapping[str, object]) -> Column:
    """Look up a code in a small mapping of literals. Unmapped codes become null."""
    code = as_column(code)
    return first_match((code == key, value) for key, value in mapping.items())


def contains_any(text: Column | str, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any of the keywords as a substring, ignoring case."""
    return lower(text).rlike(
        "|".join(re.escape(keyword.lower()) for keyword in keywords)
    )


def matches_any_glob(path: Column | str, patterns: Iterable[str]) -> Column:
    """Check whether the full path matches any glob pattern, where `*` matches any characters except '/'."""
    regexes = ("[^/]*".join(map(re.escape, pattern.split("*"))) for pattern in patterns)
    return as_column(path).rlike(rf"^(?:{'|'.join(regexes)})\z")
