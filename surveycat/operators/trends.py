"""Comparing the two survey cycles: links the crosswalk lacks, and averages side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveycat.columns import CYCLE_1, CYCLE_2
from surveycat.operators.codebook import answer_labels, plain_code
from surveycat.operators.crosswalk import trend_groups
from surveycat.operators.microdata import header_columns
from surveycat.operators.similar import similar_sets, words
from surveycat.session import checkpointed
from surveycat.sources.respondent import ID_COLUMNS, respondent_cells
from surveycat.sources.sizing import bounded_broadcast

LEAST_SIMILARITY = 0.8
NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def crosswalk_pairs(crosswalk: DataFrame) -> DataFrame:
    """Distinct pairs of linked names in upper case: ``var_c1, var_c2``."""
    return (crosswalk.select(F.upper("var_c1").alias("var_c1"), F.upper("var_c2").alias("var_c2"))
            .filter("var_c1 != '' AND var_c2 != ''").distinct())


def trend_candidates(catalog: DataFrame, crosswalk: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Entries of the two cycles whose English questions share most words, unless the crosswalk links them.

    Every pair of entries that reaches ``least`` counts.  Case, punctuation, order and
    repetition of words play no part.
    """
    def questions(cycle: str) -> DataFrame:
        return catalog.filter(F.col("cycle") == cycle).select(F.col("row_ord").alias("id"), words(F.col("question_text_en")).alias("items"))

    def names(side: str) -> DataFrame:
        return catalog.select(F.col("row_ord").alias(f"row_ord_{side}"), F.col("variable").alias(f"variable_{side}"))

    pairs = similar_sets(questions(CYCLE_1), questions(CYCLE_2), least).select(
        F.col("id_left").alias("row_ord_c1"), F.col("id_right").alias("row_ord_c2"), "similarity")
    named = pairs.join(names("c1"), "row_ord_c1").join(names("c2"), "row_ord_c2")
    linked = crosswalk_pairs(crosswalk)
    return (named.join(linked, (F.upper("variable_c1") == F.col("var_c1")) & (F.upper("variable_c2") == F.col("var_c2")), "left_anti")
            .select("row_ord_c1", "row_ord_c2", "variable_c1", "variable_c2", "similarity"))


def number_averages(parsed: DataFrame) -> DataFrame:
    """Count and mean of the numbers in each column: ``cycle, country, variable, n, mean``.

    Names are in upper case; columns that differ only in case count as one.  Missing codes
    such as ``.R`` are no numbers.
    """
    cells = respondent_cells(parsed).withColumn("variable", F.upper("variable"))
    numbers = cells.filter(F.col("value").rlike(NUMBER) & ~F.col("variable").isin(*ID_COLUMNS))
    return numbers.groupBy("cycle", "country", "variable").agg(F.count("*").alias("n"), F.avg(F.col("value").cast("double")).alias("mean"))


def trend_comparison(parsed: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Each country's averages in both cycles, for names in both and names that the crosswalk links."""
    averages = checkpointed(number_averages(parsed))  # small: one row for each country and column

    def cycle(number: int) -> DataFrame:
        return averages.filter(F.col("cycle") == number).select(
            F.col("country").alias(f"country_{number}"), F.col("variable").alias(f"var_c{number}"),
            F.col("n").alias(f"n_c{number}"), F.col("mean").alias(f"mean_c{number}"))

    first, second = cycle(1), cycle(2)
    same = first.select("var_c1").distinct().withColumn("var_c2", F.col("var_c1"))
    pairs = same.unionByName(crosswalk_pairs(crosswalk)).distinct()
    return (first.join(pairs, "var_c1")
            .join(second, (pairs["var_c2"] == second["var_c2"]) & F.col("country_1").eqNullSafe(F.col("country_2")))
            .select("var_c1", second["var_c2"], F.col("country_1").alias("country"), "n_c1", "mean_c1", "n_c2", "mean_c2"))


def common_names(headers: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Columns of respondent files that exist in both cycles: ``cycle, variable, common_name``.

    Names that the crosswalk links, ignoring case and over any number of links, have the smallest
    of them in common.  Other names have their upper-case form.
    """
    families = trend_groups(crosswalk).select(F.col("variable").alias("upper_name"), "group_id")
    columns = header_columns(headers).filter(~F.col("column_name").isin(*ID_COLUMNS)).select("cycle", F.col("column_name").alias("variable")).distinct()
    named = checkpointed(columns.withColumn("upper_name", F.upper("variable")).join(families, "upper_name", "left")
                         .select("cycle", "variable", F.coalesce("group_id", "upper_name").alias("common_name")))
    both = named.groupBy("common_name").agg(F.countDistinct("cycle").alias("cycles")).filter("cycles = 2")
    return named.join(both, "common_name", "left_semi").select("cycle", "variable", "common_name")


def harmonized_microdata(parsed: DataFrame, headers: DataFrame, crosswalk: DataFrame, options: DataFrame) -> DataFrame:
    """Both cycles' answers under common names, with their texts; one row per filled cell.

    Covers the columns of ``common_names``.  ``options`` (``codebook.offered_options``) gives the texts; values that no
    option explains have none.  Codes are not recoded between cycles.
    """
    names = bounded_broadcast(checkpointed(common_names(headers, crosswalk)))
    labels = bounded_broadcast(checkpointed(answer_labels(options)))
    cells = (respondent_cells(parsed).join(names, ["cycle", "variable"])
             .withColumns({"upper_name": F.upper("variable"), "code": plain_code(F.col("value"))}))
    return cells.join(labels, ["cycle", "upper_name", "code"], "left").select(
        F.col("cycle").cast("int"), "file_name", "line_no", "country", "common_name", "variable", "value", "label")
