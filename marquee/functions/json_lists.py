"""Parsing the JSON list columns (genres, cast, crew, keywords).

The exports hold JSON arrays of objects as text.  Parsing is schema-on-read
with every field declared as a string, so ``18`` and ``"18"`` both read as the
text ``18`` and are cast afterwards.  ``from_json`` alone stops at the end of
the first value and ignores what follows, so the text is parsed as the only
element of an array that another field follows: text after the list changes the
number of elements or fields, or hides the one that follows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


END = "after the list"


def _with_fields(c: Column, element_schema: str, mode: str, result: Callable[[Column, Column], Column]) -> Column:
    """``result`` of the parsed list and of whether the text is one value and nothing else.

    The lambda binds the parsed text to a variable, so that it is parsed once however
    often the result refers to it.
    """
    parsed = F.from_json(F.concat(F.lit('{"list":['), c, F.lit(f'],"{END}":[]}}')),
                         f"map<string,array<{element_schema}>>", {"mode": mode, "allowSingleQuotes": "false"})

    def checked(fields: Column) -> Column:
        whole = (F.size(fields) == 2) & (F.size(fields["list"]) == 1) & (F.size(fields[END]) == 0)
        return result(F.get(fields["list"], F.lit(0)), F.coalesce(whole, F.lit(False)))

    return F.get(F.transform(F.array(parsed), checked), F.lit(0))


def parse_list(col: Column | str, element_schema: str, what: str) -> Column:
    """Parse a JSON array column, failing on text that is not an array as a whole."""
    c = F.col(col) if isinstance(col, str) else col
    error = F.raise_error(F.concat(F.lit(f"{what} is not a JSON array: "), F.substring(c, 1, 200)))
    return F.when(c.isNotNull(), _with_fields(
        c, element_schema, "FAILFAST", lambda parsed, whole: F.when(whole & parsed.isNotNull(), parsed).otherwise(error)))


def try_list(col: Column | str, element_schema: str) -> Column:
    """The parsed list, or null if the text is null or is not, as a whole, a JSON array of objects."""
    c = F.col(col) if isinstance(col, str) else col
    return _with_fields(c, element_schema, "PERMISSIVE", lambda parsed, whole: F.when(
        whole & F.forall(parsed, lambda e: e.isNotNull()), parsed))


def is_array_of_objects(col: Column | str) -> Column:
    """True when the text is, as a whole, a JSON array whose elements are all objects.

    Used by the validation job, which must not fail on bad rows.
    """
    return try_list(col, "array<map<string,string>>").isNotNull()
