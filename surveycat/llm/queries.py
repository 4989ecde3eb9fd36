"""The operators applied to whole folders of input tables: ``(spark, base_dir) -> DataFrame``.

Tables are Parquet files ``<base_dir>/<name>.parquet``.  Tokenizer files come
from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveycat.llm import (bpe, exact_dedup, fill_middle, mixing, ngram_classifier, personal_data, quality, repeated_spans, simhash,
                           token_files)
from surveycat.session import new_run_dir
from surveycat.sources.tables import read_table


def word_model() -> str:
    """The path of the word BPE model."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the id of the copy that stays and the size of its group."""
    return exact_dedup.mark_copies(read_table(spark, base_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files and list from them where each one's tokens lie."""
    path = f"{new_run_dir(spark, 'token_files')}/files"
    token_files.write_token_files(read_table(spark, base_dir, "documents"), path, word_model())
    return token_files.read_token_files(spark, path)


def unrepeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the long strings that stand elsewhere too."""
    left = repeated_spans.remove_repeated(read_table(spark, base_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def personal_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts, and all spans as text and as a digest of the base kinds."""
    base = [*personal_data.KINDS[:4]]
    found = personal_data.find_personal_data(read_table(spark, base_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    spans = F.col("personal")
    return found.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
                        F.sha2(listed(of(*base)), 256).alias("base_sha256"),
                        listed(spans).alias("spans"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its SimHash and the smallest id of its group of near-duplicates."""
    groups = simhash.near_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document to token ids and decode them again; digests of both."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    coded = bpe.decode(bpe.encode(docs, word_model()).drop("text"), word_model())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a mix of all sources by target weights takes from every document."""
    return mixing.plan_mix(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The counts behind the quality rules for every document, and whether it passes."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    trees = quality.fit_quality(docs, read_table(spark, base_dir, "labels"))
    return quality.judge(docs, trees).drop("text")


def middles_moved(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rearrange every document for fill-in-the-middle and rebuild its text from the result; digests of both."""
    out = fill_middle.fill_in_middle(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                      F.sha2("arranged", 256).alias("output_sha256"),
                      F.sha2(fill_middle.restore(F.col("arranged"), F.col("form")), 256).alias("restored_sha256"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is of good quality, learnt from four fifths of the labels."""
    def held_out(doc_id: str) -> Column:
        return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))

    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").filter(~held_out("doc_id"))
    scored = ngram_classifier.score_texts(docs, ngram_classifier.fit_classifier(docs, labels, "quality"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
