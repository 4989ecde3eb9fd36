"""Average skills by questionnaire answer, from plausible values.

A respondent's skill is not one score but ten plausible values, each in a column of its
own.  An average is taken per column; the spread between the columns is part of its error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from surveycat.operators.codebook import plain_code
from surveycat.operators.microdata import header_columns
from surveycat.operators.trends import NUMBER
from surveycat.session import checkpointed, many_columns
from surveycat.sources.respondent import ID_COLUMNS, cell_value
from surveycat.sources.sizing import bounded_broadcast

PLAUSIBLE_VALUES = 10
# Literacy, numeracy and adaptive problem solving: skill and start of its column names.
SKILLS = {"LIT": "PVLIT", "NUM": "PVNUM", "APS": "PVAPS"}
RESULT = ("cycle int, country long, variable string, code string, skill string, "
          "respondents long, mean_score double, std_error double")


def _cell(place: Column) -> Column:
    return cell_value(F.try_element_at(F.col("fields"), place))


def _code(place: Column) -> Column:
    return plain_code(_cell(place))


def _score_columns(headers: DataFrame) -> dict[str, list[str]]:
    """The score columns that some file has, by skill; at most ten each."""
    names = {f"{start}{i + 1}": skill for skill, start in SKILLS.items() for i in range(PLAUSIBLE_VALUES)}
    held = {r[0] for r in header_columns(headers).filter(F.col("column_name").isin(*names)).select("column_name").distinct().collect()}
    return {skill: found for skill in SKILLS if (found := [n for n in names if names[n] == skill and n in held])}


def _file_layouts(headers: DataFrame, options: DataFrame, scores: list[str]) -> DataFrame:
    """Where each file holds answers and scores: ``questions`` (variable, place, twins) and ``at``.

    Names that differ only in case are one variable; ``twins`` are its places before this one.
    """
    asked = options.select("variable").distinct()
    columns = (header_columns(headers).select("file_name", F.upper("column_name").alias("variable"), (F.col("col_pos") + 1).alias("place"))
               .filter(~F.col("variable").isin(*ID_COLUMNS)).join(asked, "variable", "left_semi"))
    earlier = Window.partitionBy("file_name", "variable").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    questions = (columns.withColumn("twins", F.collect_list("place").over(earlier))
                 .groupBy("file_name").agg(F.collect_list(F.struct("variable", "place", "twins")).alias("questions")))
    places = [F.array_position("names", F.lit(name)).cast("int") for name in scores]
    return headers.select("file_name", F.array(*[F.when(at > 0, at) for at in places]).alias("at")).join(questions, "file_name")


def scored_answers(parsed: DataFrame, headers: DataFrame, options: DataFrame, scores: list[str]) -> DataFrame:
    """One row per line and offered answer: ``cycle, country, variable, code`` and the numbers in the columns ``scores``."""
    layouts = bounded_broadcast(checkpointed(_file_layouts(headers, options, scores)), size_expr=F.lit(512) + 64 * F.size("questions"))
    cells = {name: _cell(F.get("at", F.lit(i))) for i, name in enumerate(scores)}
    lines = (parsed.join(layouts, "file_name").select("cycle", "country", "fields", "questions", *[c.alias(n) for n, c in cells.items()])
             .withColumns({n: F.when(F.col(n).rlike(NUMBER), F.col(n).cast("double")) for n in scores}))
    asked = (lines.filter(F.coalesce(*scores).isNotNull())
             .select("cycle", "country", "fields", *scores, F.inline_outer("questions")).withColumn("code", _code(F.col("place"))))
    # A line counts once for an answer, even if several of its columns give it.
    repeated = F.when(F.size("twins") > 0, F.exists("twins", lambda p: _code(p).eqNullSafe(F.col("code")))).otherwise(False)
    offered = bounded_broadcast(options.select("cycle", "variable", "code").distinct())
    return asked.filter(~repeated).join(offered, ["cycle", "variable", "code"], "left_semi").select("cycle", "country", "variable", "code", *scores)


def skills_by_answer(parsed: DataFrame, headers: DataFrame, options: DataFrame) -> DataFrame:
    """Average score and its standard error for each cycle, country, answer and skill.

    ``options`` (``codebook.offered_options``) says which cells are answers.  ``respondents`` counts lines
    with the answer and a number in any of the skill's columns.  The error combines the
    sampling variance within columns with the variance between their means; it is null if a
    column has a single number.
    """
    skills = _score_columns(headers)
    if not skills:
        return parsed.sparkSession.createDataFrame([], RESULT)

    def measured(name: str) -> Column:
        return F.struct(F.count(name).alias("n"), F.avg(name).alias("mean"), F.var_samp(name).alias("variance"))

    found = [F.struct(F.lit(skill).alias("skill"), F.count(F.coalesce(*names)).alias("respondents"), F.array(*map(measured, names)).alias("columns"))
             for skill, names in skills.items()]
    answers = scored_answers(parsed, headers, options, [n for names in skills.values() for n in names])
    with many_columns(parsed.sparkSession):
        grouped = checkpointed(answers.groupBy("cycle", "country", "variable", "code").agg(F.array(*found).alias("found")))

    def total(each) -> Column:
        return F.aggregate("used", F.lit(0.0), lambda so_far, c: so_far + each(c))

    used = (grouped.select("cycle", "country", "variable", "code", F.inline("found")).filter("respondents > 0")
            .withColumn("used", F.filter("columns", lambda c: c["n"] > 0)).withColumn("m", F.size("used")))
    averaged = used.withColumn("mean_score", total(lambda c: c["mean"]) / F.col("m"))
    within = total(lambda c: c["variance"] / c["n"]) / F.col("m")
    squares = total(lambda c: F.pow(c["mean"] - F.col("mean_score"), 2))
    between = F.when(F.col("m") > 1, squares / F.nullif(F.col("m") - 1, F.lit(0))).otherwise(0.0)
    return averaged.select(F.col("cycle").cast("int"), "country", "variable", "code", "skill", "respondents", "mean_score",
                           F.sqrt(within + (1 + 1 / F.col("m")) * between).alias("std_error"))
