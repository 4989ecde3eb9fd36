"""Property: any row written by a CSV writer splits back into the same fields."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from surveycat.sources.respondent import cell_value, raw_fields

FIELD = st.text(alphabet=st.sampled_from(list('ab ,;"xÄ.R')), max_size=6)


def _line(fields, sep):
    buf = io.StringIO()
    csv.writer(buf, delimiter=sep, quotechar='"', lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=25, deadline=None)
@given(rows=st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=8))
def test_written_rows_split_back(spark, rows):
    data = []
    for i, fields in enumerate(rows):
        for sep in (",", ";"):
            line = _line(fields, sep)
            if line != "":
                data.append((i, sep, line, fields))
    if not data:
        return
    df = spark.createDataFrame([(i, s, l) for i, s, l, _ in data], "i int, sep string, line string")
    got = df.select(F.transform(raw_fields(F.col("line"), F.col("sep")), cell_value).alias("f")).collect()
    for (_, _, _, fields), row in zip(data, got):
        want = [None if f in ("", "NA") else f for f in fields]
        if len(fields) == 1 and fields[0] == "":
            want = [None]
        assert row["f"] == want
