"""File-based readers feed the same parser as the stored line tables."""

from __future__ import annotations

import os
import tempfile
from surveycat.sources.files import lines_from_files, read_csv_table


def test_lines_keep_their_numbers_and_charset(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    with open(os.path.join(folder, "a.txt"), "wb") as fh:
        fh.write("Größe\r\n\nlast".encode("latin-1"))
    got = lines_from_files(spark, folder, "ISO-8859-1").orderBy("line_no").select("file_name", "line_no", "line").collect()
    assert [tuple(r) for r in got] == [("a.txt", 1, "Größe"), ("a.txt", 2, ""), ("a.txt", 3, "last")]


def test_csv_table_dialect(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "patch.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('﻿variable,label\n A ,"say ""hi"", twice"\nB,NA\n"C","two\nlines"\n')
    rows = sorted(tuple(r) for r in read_csv_table(spark, path).collect())
    assert rows == [("A", 'say "hi", twice'), ("B", None), ("C", "two\nlines")]
