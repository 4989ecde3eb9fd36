"""The microdata codebook: recorded answers against the options that questionnaires offer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveycat.columns import CYCLE_1, CYCLE_2
from surveycat.operators.microdata import header_columns
from surveycat.operators.questionnaire import cleaned_name
from surveycat.sources.respondent import respondent_cells
from surveycat.sources.sizing import bounded_broadcast


def plain_code(code: Column) -> Column:
    """A code without leading zeros if it has only digits: ``01`` is ``1``, ``00`` is ``0``."""
    # The first test is cheap and spares most cells the two expressions.
    return F.when(code.startswith("0") & code.rlike(r"^[0-9]+\z"), F.regexp_replace(code, "^0+(?=[0-9])", "")).otherwise(code)


def offered_options(items: DataFrame, language: str = "en") -> DataFrame:
    """Distinct options by variable: ``cycle`` (1 or 2), ``variable`` in upper case, ``code``, ``label``.

    Of an item found in several documents, the first one with options counts, as when languages are merged.
    """
    cycle = F.when(F.col("cycle") == CYCLE_1, 1).when(F.col("cycle") == CYCLE_2, 2)
    first = (items.filter((F.col("language") == language) & (F.size("options") > 0))
             .groupBy("variable", "cycle").agg(F.min_by("options", F.struct("doc_id", "item_pos")).alias("options")))
    each = first.select(cycle.alias("cycle"), F.upper(cleaned_name()).alias("variable"), F.explode("options").alias("option"))
    return each.select("cycle", "variable", plain_code(F.col("option.code")).alias("code"), F.col("option.text").alias("label")).distinct()


def answer_labels(options: DataFrame) -> DataFrame:
    """The text of each answer: ``cycle, upper_name, code, label``; the first in binary order of several."""
    return options.groupBy("cycle", F.col("variable").alias("upper_name"), "code").agg(F.min("label").alias("label"))


def codebook(parsed: DataFrame, headers: DataFrame, options: DataFrame) -> DataFrame:
    """How often each option was recorded, and recorded values that no option explains (null label).

    Covers variables with an option (``offered_options``) and a column in the same cycle.  A
    code with several labels has a row for each, all with the same count.
    """
    columns = header_columns(headers).select("cycle", F.upper("column_name").alias("variable")).distinct()
    covered = options.join(columns, ["cycle", "variable"], "left_semi")
    names = bounded_broadcast(covered.select("cycle", "variable").distinct())
    recorded = (respondent_cells(parsed).select("cycle", F.upper("variable").alias("variable"), plain_code(F.col("value")).alias("code"))
                .join(names, ["cycle", "variable"]).groupBy("cycle", "variable", "code").agg(F.count("*").alias("responses")))
    return covered.join(recorded, ["cycle", "variable", "code"], "full").select(
        F.col("cycle").cast("int"), "variable", "code", "label", F.coalesce("responses", F.lit(0)).alias("responses"))
