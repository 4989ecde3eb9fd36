"""Text helpers: delimited fields, null stand-ins and catalog text cleanup.

Everything here builds Catalyst expressions, so the work stays inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def field_pattern(sep: str) -> str:
    """Regex whose matches are the fields of one RFC 4180 line.

    A field starts at the line start or right after a separator.  It is either
    a quoted run ending at a separator or the line end, or any run without a
    separator.  The lookbehind keeps empty fields (``a,,b``) as matches.
    """
    d = re.escape(sep)
    # Unrolled and possessive, so long quoted fields do not recurse per character.
    return f'(?<=^|{d})("[^"]*+(?:""[^"]*+)*+"(?={d}|$)|[^{d}]*+)'


def unquote_field(field: Column) -> Column:
    """Remove RFC 4180 quoting from one field: outer quotes, doubled inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, 2, F.greatest(F.length(field) - 2, F.lit(0)))
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_delimited(line: Column, sep: str) -> Column:
    """Split a delimited line into its unquoted fields (array<string>)."""
    raw = F.regexp_extract_all(line, F.lit(field_pattern(sep)), 1)
    return F.transform(raw, unquote_field)


def split_delimited_by(line: Column, sep: Column, seps: Iterable[str]) -> Column:
    """Like ``split_delimited`` with the separator chosen per row among ``seps``."""
    seps = list(seps)
    expr = split_delimited(line, seps[-1])
    for s in reversed(seps[:-1]):
        expr = F.when(sep == s, split_delimited(line, s)).otherwise(expr)
    return expr


def null_if_in(col: Column, tokens: Iterable[str]) -> Column:
    """Null a cell that equals one of ``tokens`` exactly; white space is not blank."""
    tokens = list(tokens)
    return F.when(col.isin(tokens), F.lit(None).cast("string")).otherwise(col)


def strip_characters(col: Column, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(col, chars, "")


def expand_abbreviation(col: Column, short: str, long: str) -> Column:
    """Append the long form to each whole-word occurrence of ``short``.

    Word boundaries are those of ASCII letters, digits and underscore.
    Applying it twice expands twice, as the original cleanup did.
    """
    pattern = f"(?<![A-Za-z0-9_]){re.escape(short)}(?![A-Za-z0-9_])"
    return F.regexp_replace(col, pattern, f"{short} ({long})")


def clean_value_labels(col: Column) -> Column:
    """Tidy printed value-label vectors such as ``c(Yes = 1, No = 2)``.

    In order: delete every ``c(``; rewrite ``=`` + optional single white-space
    character + N + ``)`` as ``=N`` for N in 1-5 and 10 (6 to 9 keep their
    closing parenthesis); a whole cell ``numeri0)`` (what deleting ``c(`` leaves
    of ``numeric(0)``) becomes ``Numeric``.
    """
    out = F.regexp_replace(col, "c\\(", "")
    out = F.regexp_replace(out, "=\\s?(10|[1-5])\\)", "=$1")
    return F.when(out == "numeri0)", F.lit("Numeric")).otherwise(out)


def combine_references(ref: Column, found: Column) -> Column:
    """Join free-text references and found names with one space; nulls count as empty."""
    return F.concat(F.coalesce(ref, F.lit("")), F.lit(" "), F.coalesce(found, F.lit("")))


def fallback_if_blank(col: Column, other: Column) -> Column:
    """Use ``other`` where ``col`` is null or exactly empty."""
    return F.when(col.isNull() | (col == ""), other).otherwise(col)


def related_variables(trend_var: Column, ref_variables: Column) -> Column:
    """Counterpart and references joined with ', ', nulls left out, '' when both null."""
    return F.concat_ws(", ", trend_var, ref_variables)


def first_quoted_span(col: Column) -> Column:
    """The first span between two double quotes, quotes removed; null if none."""
    span = F.regexp_substr(col, F.lit('"[^"]*"'))
    return F.substring(span, F.lit(2), F.length(span) - 2)
