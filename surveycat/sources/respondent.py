"""Respondent files given as raw lines: selection, headers and parsing.

A respondent file arrives as rows ``(file_name, modified, line_no, line)``,
one per physical line.  Line 1 is the header.  Cycle 1 files end ``1.csv``
and use ``,``; cycle 2 files end ``2.csv`` and use ``;``.  Fields follow
RFC 4180 quoting.  Parsing is a pure Catalyst expression (a regex field split
plus unquoting), so the largest table never leaves the JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveycat.functions.text import split_delimited, split_delimited_by
from surveycat.sources.sizing import bounded_broadcast


@dataclass(frozen=True)
class CycleFiles:
    """How one survey cycle's respondent files are named and delimited."""

    cycle: int
    suffix: str
    sep: str


# The two cycles: file-name suffix (case-sensitive) and field delimiter.
DEFAULT_CYCLES = (CycleFiles(1, "1.csv", ","), CycleFiles(2, "2.csv", ";"))

COUNTRY_COLUMN = "CNTRYID"
RESPONDENT_COLUMN = "SEQID"
# Columns that identify respondents instead of holding answers.
ID_COLUMNS = (COUNTRY_COLUMN, RESPONDENT_COLUMN)


def _cycle_of(file_name: Column, cycles) -> tuple[Column, Column]:
    cycle = F.lit(None).cast("int")
    sep = F.lit(None).cast("string")
    for spec in reversed(cycles):
        hit = file_name.endswith(spec.suffix)
        cycle = F.when(hit, F.lit(spec.cycle)).otherwise(cycle)
        sep = F.when(hit, F.lit(spec.sep)).otherwise(sep)
    return cycle, sep


def select_respondent_lines(lines: DataFrame, cycles=DEFAULT_CYCLES) -> DataFrame:
    """Keep lines of files whose name ends with a cycle suffix; add ``cycle`` and ``sep``."""
    cycle, sep = _cycle_of(F.col("file_name"), cycles)
    return (lines.withColumn("cycle", cycle).withColumn("sep", sep)
            .filter(F.col("cycle").isNotNull()))


def _split(cycles) -> Column:
    return split_delimited_by(F.col("line"), F.col("sep"), [c.sep for c in cycles])


def file_headers(selected: DataFrame, cycles=DEFAULT_CYCLES) -> DataFrame:
    """One row per file: ``cycle, file_name, names`` (header names in order).

    A name repeated within one header keeps its first position; later copies
    become null so that every cell maps to at most one column.
    """
    raw = selected.filter(F.col("line_no") == 1).select("cycle", "file_name", _split(cycles).alias("raw_names"))
    names = F.transform(
        "raw_names",
        lambda n, i: F.when(F.array_position(F.col("raw_names"), n) == i + 1, n),
    )
    return raw.select("cycle", "file_name", names.alias("names"), F.col("raw_names"))


def raw_fields(line: Column, sep: Column, cycles=DEFAULT_CYCLES) -> Column:
    """Split a line into its unquoted fields; ``cell_value`` then finds the nulls.

    Lines without a quote character take Spark's plain ``split``; only quoted
    lines need the RFC 4180 field regex and a step per field.
    """
    out = F.lit(None).cast("array<string>")
    for spec in reversed(cycles):
        plain = F.split(line, re.escape(spec.sep), -1)
        out = F.when(sep == spec.sep, F.when(F.instr(line, '"') > 0, split_delimited(line, spec.sep)).otherwise(plain)).otherwise(out)
    return out


# Fields that are empty or ``NA`` stand for null.
NULL_FIELDS = ["", "NA"]


def cell_value(field: Column) -> Column:
    """An unquoted field as a cell: empty and ``NA`` as null.

    Wide tables have this expression once per column, so it must stay small: the JVM leaves long methods uncompiled.
    """
    return F.when(~field.isin(NULL_FIELDS), field)


def attach_headers(data: DataFrame, headers: DataFrame) -> DataFrame:
    """Add ``names``, the header of each line's file; lines of files without a header go.

    The header side is broadcast only after its size is measured.
    """
    headers = bounded_broadcast(
        headers.select("cycle", "file_name", "names"),
        size_expr=F.lit(64) + F.aggregate(F.col("names"), F.lit(0),
                                          lambda acc, n: acc + F.coalesce(F.length(n), F.lit(0)) + 8),
    )
    return data.join(headers, ["cycle", "file_name"], "inner")


def parse_respondent_lines(lines: DataFrame, cycles=DEFAULT_CYCLES, headers: DataFrame | None = None) -> DataFrame:
    """Parse respondent lines into ``cycle, file_name, line_no, names, fields, country``.

    ``fields`` holds the unquoted cells (see ``cell_value``), so
    the per-line work is one split.  ``names`` is the file's header, found in
    ``lines`` unless ``headers`` (``file_headers``) is given.  ``country`` is the ``CNTRYID`` cell read as a
    number (``276.0`` is 276); missing or non-numeric codes give null.
    Empty lines are skipped.
    """
    selected = select_respondent_lines(lines, cycles)
    data = (selected.filter((F.col("line_no") > 1) & (F.col("line") != ""))
            .select("cycle", "file_name", "line_no", raw_fields(F.col("line"), F.col("sep"), cycles).alias("fields")))
    joined = attach_headers(data, file_headers(selected, cycles) if headers is None else headers)
    number = named_cell(COUNTRY_COLUMN).try_cast("double")
    country = F.when(number == F.floor(number), number.try_cast("bigint"))
    return joined.withColumn("country", country)


def named_cell(name: str) -> Column:
    """The cell of a parsed line in the column ``name``; null if its file has no such column."""
    # Place 0, for a name that the header lacks, becomes -1, where ``get`` gives null.
    at = F.array_position(F.col("names"), F.lit(name)).cast("int") - 1
    return cell_value(F.get(F.col("fields"), at))


def respondent_cells(parsed: DataFrame, carried=()) -> DataFrame:
    """Long form of parsed lines: one row per non-null cell.

    Columns ``cycle, file_name, line_no, country, variable, value`` and ``carried``.  Cells
    beyond the header are dropped and missing trailing cells are null.
    """
    pairs = F.arrays_zip(F.col("names").alias("variable"), F.col("fields").alias("raw"))
    # ``inline_outer`` keeps Spark from inferring a size filter that would re-run the split.
    exploded = parsed.select("cycle", "file_name", "line_no", "country", *carried, F.inline_outer(pairs))
    return (exploded.select("cycle", "file_name", "line_no", "country", *carried, "variable", cell_value(F.col("raw")).alias("value"))
            .filter(F.col("variable").isNotNull() & F.col("value").isNotNull()))


# Field index used for a column absent from a file: past any line's end.
ABSENT = 2147483647


def union_positions(parsed: DataFrame, headers: DataFrame, names: list[str]) -> DataFrame:
    """Attach ``pos``: for each of ``names``, its 1-based place in the line's header.

    A column absent from a file gets an index past any line's end, so indexing
    the fields gives null without a separate test.

    Computed once per file from ``headers`` (``file_headers``) and joined
    back, so each line only indexes its fields.
    """
    wanted = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    per_file = (headers.select("cycle", "file_name",
                        F.transform(wanted, lambda n: F.when(F.array_position(F.col("names"), n) > 0,
                                                             F.array_position(F.col("names"), n))
                                    .otherwise(F.lit(ABSENT)).cast("int")).alias("pos")))
    per_file = bounded_broadcast(per_file, size_expr=F.lit(64) + 4 * F.size("pos"))
    return parsed.drop("names").join(per_file, ["cycle", "file_name"])


def raw_cell_at(pos_index: int) -> Column:
    """The field of the line at header place ``pos[pos_index]`` (null when absent)."""
    return F.try_element_at(F.col("fields"), F.element_at(F.col("pos"), pos_index + 1))
