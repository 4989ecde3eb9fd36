"""Catalog jobs: merges, crosswalk, corrections and cleanup over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveycat.columns import BASE_COLUMNS, BASE_TEXT_COLUMNS, BOTH, CATALOG_COLUMNS
from surveycat.functions.text import (
    clean_value_labels,
    combine_references as combine_refs,
    expand_abbreviation,
    null_if_in,
    strip_characters,
)
from surveycat.operators import corrections as corr
from surveycat.operators import crosswalk as xw
from surveycat.operators import labels as lb
from surveycat.operators import merge as mg
from surveycat.operators.mentions import find_mentions as mentions_of, mention_pairs, vocabulary
from surveycat.plans.labels import label_sequence
from surveycat.plans.questionnaires import merged_items
from surveycat.sources.sinks import save_snapshot, save_stage, write_csv_report
from surveycat.sources.tables import read_table

OUT_COLUMNS = ["row_ord", "variable", "question_text_de", "question_text_en", "responses_de", "responses_en",
               "constructed_vars", "ref_variables", "generic_label_de", "generic_label_en", "cycle",
               "soft_trend_explanation", "trend", "trend_var"]

# Final cleanup constants: C1 control characters left by Windows quotes read
# as Latin-1, the abbreviation spelled out, and the renamed trend status.
CONTROL_CHARS = "\u0084\u0093"
ABBREVIATION = ("CBA", "Computer-based assessment")
TREND_RECODE = {"trend": {"New in Cy2": "Cy2 only"}}


def _catalog(spark, base_dir):
    return read_table(spark, base_dir, "var_catalog")


def _rules(spark, base_dir):
    return read_table(spark, base_dir, "fix_rules")


def _expanded(spark, base_dir):
    return xw.expand_crosswalk(read_table(spark, base_dir, "trend_map"))


# -- cleanup ------------------------------------------------------------------

def clean_text(df: DataFrame) -> DataFrame:
    """Final text cleanup of a catalog."""
    return (df.withColumn("responses_de", null_if_in(strip_characters(F.col("responses_de"), CONTROL_CHARS), ["#VALUE!"]))
            .withColumn("generic_label_en", expand_abbreviation(F.col("generic_label_en"), *ABBREVIATION))
            .transform(lambda d: corr.recode(d, TREND_RECODE))
            .withColumn("responses_en", clean_value_labels(F.col("responses_en"))))


def clean_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the stored catalog and save it as a snapshot and as the current copy."""
    cleaned = clean_text(_catalog(spark, base_dir)).select("row_ord", *CATALOG_COLUMNS)
    return save_snapshot(cleaned, "catalog")


def normalize(df: DataFrame) -> DataFrame:
    """Null stand-ins become nulls; a null trend of a 'both' row becomes 'Strict'."""
    return mg.sentinels_to_null(df).transform(
        lambda d: mg.default_where(d, "trend", F.col("cycle") == BOTH, "Strict"))


def normalize_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize(_catalog(spark, base_dir)).select("row_ord", *CATALOG_COLUMNS)


# -- corrections --------------------------------------------------------------

def override_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    out = corr.override_cells(_catalog(spark, base_dir), _rules(spark, base_dir))
    return out.select("row_ord", "variable", *BASE_TEXT_COLUMNS)


def override_where(spark: SparkSession, base_dir: str) -> DataFrame:
    out = corr.override_where(_catalog(spark, base_dir), _rules(spark, base_dir))
    return out.select("row_ord", "variable", "cycle", "trend", "trend_var", "soft_trend_explanation")


def rename_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _catalog(spark, base_dir).withColumn("old_variable", F.col("variable"))
    return corr.rename_keys(cat, _rules(spark, base_dir)).select("row_ord", "old_variable", "variable")


def link_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    out = corr.link_pairs(_catalog(spark, base_dir), _rules(spark, base_dir))
    return out.select("row_ord", "variable", "trend_var", "ref_variables", "trend")


def copy_from_row(spark: SparkSession, base_dir: str) -> DataFrame:
    out = corr.copy_from_row(_catalog(spark, base_dir), _rules(spark, base_dir))
    return out.select("row_ord", "variable", "generic_label_en", "generic_label_de", "question_text_en")


def exclude_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return corr.exclude_rows(_catalog(spark, base_dir), _rules(spark, base_dir)).select("row_ord", "variable")


def recode_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return corr.recode_values(_catalog(spark, base_dir), _rules(spark, base_dir))


# -- merges -------------------------------------------------------------------

def derived_catalog_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return mg.derived_catalog_rows(read_table(spark, base_dir, "extra_vars")).select(OUT_COLUMNS[1:])


def merge_coalesce(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _catalog(spark, base_dir).select(*OUT_COLUMNS)
    derived = mg.derived_catalog_rows(read_table(spark, base_dir, "extra_vars"))
    return mg.merge_coalesce(cat, derived).select(OUT_COLUMNS)


def replace_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert curated rows and save the result as a new snapshot."""
    cat = _catalog(spark, base_dir).select(*OUT_COLUMNS)
    extra = read_table(spark, base_dir, "extra_vars")
    curated = (extra.filter(F.col("list_name") == "replacement")
               .select(F.lit(None).cast("long").alias("row_ord"), *OUT_COLUMNS[1:]))
    return save_snapshot(mg.replace_rows(cat, curated).select(OUT_COLUMNS), "catalog_upserted")


def fill_from_patch(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["row_ord", "variable", "generic_label_de", "generic_label_en", "cycle",
            "soft_trend_explanation", "trend_var", "trend"]
    cat = _catalog(spark, base_dir).select(*cols)
    return mg.fill_from_patch(cat, read_table(spark, base_dir, "catalog_patch")).select(cols)


def merge_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return mg.merge_labels(_catalog(spark, base_dir), read_table(spark, base_dir, "cycle2_labels"))


def merge_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    out = mg.merge_trends(_catalog(spark, base_dir), _expanded(spark, base_dir))
    return out.select("row_ord", "xw_ord", "xw_cycle", "variable", "cycle", "generic_label_en",
                      "generic_label_de", "trend", "trend_var", "soft_trend_explanation")


# -- crosswalk ----------------------------------------------------------------

def expand_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    return _expanded(spark, base_dir)


def trend_table_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return xw.trend_table(_expanded(spark, base_dir), _rules(spark, base_dir))


def trend_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trend table, saved as a stage."""
    return save_stage(trend_table_of(spark, base_dir), "trend_table")


def unmatched_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crosswalk entries matching no catalog name; also written as CSV for hand repair."""
    orphans = xw.unmatched_keys(_expanded(spark, base_dir), _catalog(spark, base_dir))
    write_csv_report(orphans, "unmatched_crosswalk")
    return orphans


def trend_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return xw.trend_groups(read_table(spark, base_dir, "trend_map"))


def restore_spelling(spark: SparkSession, base_dir: str) -> DataFrame:
    spellings = xw.preferred_spellings(_expanded(spark, base_dir))
    return xw.restore_spelling(_catalog(spark, base_dir), spellings).select("row_ord", "variable")


# -- mentions -----------------------------------------------------------------

def find_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _catalog(spark, base_dir)
    return mentions_of(cat, vocabulary(cat)).select("row_ord", "c_vars")


def routing_references(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _catalog(spark, base_dir)
    pairs = mention_pairs(cat, vocabulary(cat))
    names = cat.select("row_ord", "variable")
    return (pairs.join(names, "row_ord")
            .select("row_ord", "variable", F.col("name").alias("mentioned"), F.col("vocab_pos").alias("mention_pos")))


def combine_references(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _catalog(spark, base_dir)
    found = mentions_of(cat, vocabulary(cat))
    c_vars = F.coalesce(F.col("c_vars"), F.lit(""))
    refs = combine_refs(F.col("ref_variables"), c_vars)
    return found.select("row_ord", F.when(refs.isNull() | (refs == ""), c_vars).otherwise(refs).alias("ref_variables"),
                        c_vars.alias("c_vars"))


# -- catalog build stages -----------------------------------------------------

def labelled_items(spark: SparkSession, base_dir: str, preferred=()) -> DataFrame:
    """Questionnaire items with their labels; names in ``preferred`` take those of cycle 2."""
    items = merged_items(spark, base_dir, report=False)
    labels = lb.label_table(lb.prefer_cycle(label_sequence(spark, base_dir), preferred))
    return mg.join_label_table(items, labels)


def catalog_with_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questionnaire items joined with the label table, saved as a stage."""
    return save_stage(labelled_items(spark, base_dir), "catalog_with_labels")


def with_trends(labelled: DataFrame, trends: DataFrame, patch: DataFrame, spellings: DataFrame) -> DataFrame:
    """Add trends, drop crosswalk-only rows, fill from the patch, restore spellings, drop empty rows."""
    joined = mg.merge_trends(labelled, trends).filter(F.col("variable").isNotNull())
    filled = mg.fill_from_patch(joined, patch)
    respelled = xw.restore_spelling(filled, spellings)
    return mg.drop_uninformative(respelled)


def catalog_with_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled items with trend status, repaired from the patch; saved as a stage.

    Crosswalk entries left unmatched are written for review.
    """
    labelled = save_stage(labelled_items(spark, base_dir), "catalog_with_labels")
    trends = trend_table_of(spark, base_dir)
    write_csv_report(xw.unmatched_keys(trends, labelled), "unmatched_crosswalk")
    spellings = xw.preferred_spellings(_expanded(spark, base_dir))
    out = with_trends(labelled, trends, read_table(spark, base_dir, "catalog_patch"), spellings)
    cols = ["variable", "cycle", "question_text_de", "question_text_en", "responses_de", "responses_en",
            "constructed_vars", "generic_label_de", "generic_label_en", "soft_trend_explanation", "trend", "trend_var"]
    return save_stage(out.select(cols), "catalog_with_trends")
