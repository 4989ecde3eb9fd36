"""Finding alike sets and alike spellings without comparing everything with everything.

Both joins are exact: a cheap signature that every wanted pair must share finds
the candidates, and the measure itself then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Guards ceilings against rounding, as in 0.8 * 5.
_SLACK = 1e-9


def words(text: Column, pattern: str = r"[\p{L}\p{Nd}]+") -> Column:
    """The distinct lower-cased words of a text; null for null."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.lower))


def similar_sets(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """Pairs of equal or alike sets: ``id_left, id_right, similarity``.

    Both sides have ``id`` and ``items``, an array of distinct strings.  Similarity is the
    number of shared items divided by that of all items of the two, and pairs
    reaching ``least`` (above 0) are returned.  Empty and null sets match nothing.

    Sets that are that alike differ in few items.  So if all items are put in one
    order, rarest first, two such sets share one of the first few, and their sizes
    are close.  Rare items keep the candidate lists short.  Equal sets are compared
    once, however many rows have them.
    """
    sides = {side: df.select("id", F.array_sort("items").alias("items")).filter(F.size("items") > 0)
             for side, df in (("left", left), ("right", right))}
    sets = {side: df.select("items").distinct() for side, df in sides.items()}
    use = (sets["left"].unionByName(sets["right"]).select(F.explode("items").alias("item"))
           .groupBy("item").agg(F.count("*").alias("sets")))

    def first_items(side: str) -> DataFrame:
        size = F.size("items")
        ranked = (sets[side].select("items", F.explode("items").alias("item")).join(use, "item")
                  .groupBy("items").agg(F.array_sort(F.collect_list(F.struct("sets", "item"))).alias("ranked")))
        count = size - F.ceil(size * F.lit(least) - _SLACK) + 1
        return ranked.select(F.col("items").alias(side), F.explode(F.slice("ranked", F.lit(1), count.cast("int"))["item"]).alias("item"))

    a, b = F.size("left"), F.size("right")
    shared = F.size(F.array_intersect("left", "right"))
    pairs = (first_items("left").join(first_items("right"), "item")
             .filter((F.least(a, b) >= F.greatest(a, b) * least - _SLACK)).select("left", "right").distinct()
             .withColumn("similarity", shared / (a + b - shared)).filter(F.col("similarity") >= least))
    return (pairs.join(sides["left"].select(F.col("id").alias("id_left"), F.col("items").alias("left")), "left")
            .join(sides["right"].select(F.col("id").alias("id_right"), F.col("items").alias("right")), "right")
            .select("id_left", "id_right", "similarity"))


def near_spellings(asked: DataFrame, known: DataFrame, most: int = 2) -> DataFrame:
    """Strings of ``asked`` with those of ``known`` at most ``most`` edits away: ``text, word, distance``.

    ``asked`` has distinct ``text``, ``known`` distinct ``word``.  An edit inserts, deletes or
    replaces one character.  If a word is cut into one part more than there may be edits, one part
    is untouched and stands in the text as it is, shifted by ``most`` places at most.
    So texts and words meet on such parts, and only those that do are compared.
    """
    parts = most + 1

    def start(length: Column, part: Column) -> Column:
        return F.floor(length * part / parts).cast("int")

    def cut(text: Column, length: Column, part: Column, shift: Column) -> Column:
        at = start(length, part)
        return F.struct(length.alias("length"), part.alias("part"), F.substring(text, at + shift + 1, start(length, part + 1) - at).alias("piece"))

    numbers, shifts = F.array(*map(F.lit, range(parts))), F.array(*map(F.lit, range(-most, most + 1)))
    word, text = F.col("word"), F.col("text")
    words_cut = known.select("word", F.explode(F.transform(numbers, lambda p: cut(word, F.length(word), p, F.lit(0)))).alias("cut"))
    tried = F.flatten(F.flatten(F.transform(shifts, lambda grown: F.transform(numbers, lambda p: F.transform(
        F.filter(shifts, lambda s: start(F.length(text) + grown, p) + s >= 0), lambda s: cut(text, F.length(text) + grown, p, s))))))
    texts_cut = asked.select("text", F.explode(F.array_distinct(tried)).alias("cut"))
    return (texts_cut.join(words_cut, "cut").select("text", "word").distinct()
            .withColumn("distance", F.levenshtein("text", "word")).filter(F.col("distance") <= most))
