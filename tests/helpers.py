"""Comparison helpers for tests."""

from __future__ import annotations

import csv
import math
import os
import re
from collections import Counter, defaultdict


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == int(v):
            return int(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in records)


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return rows_of([r.asDict() for r in df.select(*columns).collect()], columns)


def duck_rows(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return rows_of([dict(zip(names, t)) for t in rel.fetchall()], columns)


def diff(a, b, limit=5):
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in spark: {only_a}\nonly in reference: {only_b}"


def table(spark, folder, name):
    """The rows of a stored table."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()


def respondents(spark, folder):
    """Cycle, file, line number, country and filled cells of each data line, and all header names by cycle."""
    files, headers, lines = defaultdict(list), defaultdict(set), []
    for r in table(spark, folder, "response_lines"):
        if r["file_name"].endswith(("1.csv", "2.csv")):
            files[r["file_name"]].append((r["line_no"], r["line"]))
    for name, rows in files.items():
        cycle, rows = int(name[-5]), sorted(rows)
        cut = {n: next(csv.reader([line], delimiter=",;"[cycle - 1]), []) for n, line in rows}
        header = cut[1]
        headers[cycle].update(header)
        for n, line in rows:
            if n == 1 or line == "":
                continue
            cells = {}
            for column, value in zip(header, cut[n], strict=False):
                if column not in cells:
                    cells[column] = value
            cells = {k: v for k, v in cells.items() if v not in ("", "NA")}
            code = cells.get("CNTRYID", "")
            country = int(float(code)) if re.fullmatch(r"[0-9]+(\.0*)?", code) else None
            lines.append((cycle, name, n, country, cells))
    return lines, headers


def distance(a, b):
    """The least number of characters to insert, delete or replace."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]
