"""Jobs that compare the two survey cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveycat.operators import trends
from surveycat.sources.respondent import parse_respondent_lines
from surveycat.sources.tables import read_table


def trend_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries of both cycles with like question wording that the crosswalk does not link yet."""
    return trends.trend_candidates(read_table(spark, base_dir, "var_catalog"), read_table(spark, base_dir, "trend_map"))


def trend_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each country's averages in both cycles for every shared or linked variable."""
    parsed = parse_respondent_lines(read_table(spark, base_dir, "response_lines"))
    return trends.trend_comparison(parsed, read_table(spark, base_dir, "trend_map"))
