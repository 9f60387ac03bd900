"""Titles that are one typing error away from a misspelled link target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions import target_text

#: From this length on, names are looked up by their halves instead of by every letter left out.
LONG = 200
WHOLE, HALF = -1, -2


def _key(text: Column, place: Column | int) -> Column:
    return F.struct(F.xxhash64(text).alias("key"), (F.lit(place) if isinstance(place, int) else place).alias("place"))


def _left_out(text: Column) -> Column:
    """Keys of the text itself and of what is left when each letter in turn is left out."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    rest = F.transform(places, lambda i: _key(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))), i))
    return F.concat(F.array(_key(text, WHOLE)), rest)


def _halves(text: Column, length: Column) -> Column:
    """Keys of the start and the end of the text, cut as the halves of a name of that length."""
    half = F.floor(length / 2).cast("int")
    start, end = F.substring(text, F.lit(1), half), F.substring(text, F.length(text) - (length - half) + 1, length)
    return F.array(*(_key(F.concat_ws("\t", F.lit(side), length, part), HALF) for side, part in (("start", start), ("end", end))))


def _spread(texts: DataFrame, text: str, keys: Column) -> DataFrame:
    """``(<text>_hash, key, place)``: a row of numbers for each key of each text."""
    return texts.select(F.xxhash64(text).alias(f"{text}_hash"), keys.alias("keys")).select(f"{text}_hash", F.inline("keys"))


def near_titles(targets: DataFrame, pages: DataFrame) -> DataFrame:
    """``(target, title)``: titles whose name is exactly one edit away from the target.

    A name is a title without spaces and brackets; an edit inserts, deletes or replaces one
    character. Two texts one edit apart agree once a letter is left out of one of them, or of
    both at the same place. Long ones share their first or second half. So each text gives a
    few keys, equal keys meet, and no two texts are compared without a reason. Keys travel with
    a hash of their text; the texts themselves join the few pairs that are found.
    """
    none = F.array().cast("array<struct<key:bigint,place:int>>")
    name, target = F.col("name"), F.col("target")
    named = pages.select("title", target_text("title").alias("name"))
    names = named.select("name").distinct()
    length = F.length(name)
    name_keys = F.when(length < LONG, _left_out(name)).otherwise(_halves(name, length))
    names = _spread(names, "name", name_keys).select("name_hash", "key", F.col("place").alias("name_place"))
    length = F.length(target)
    long_keys = F.flatten(F.array(*(F.when(length + d >= LONG, _halves(target, length + d)).otherwise(none) for d in (-1, 0, 1))))
    keys = F.concat(F.when(length <= LONG, _left_out(target)).otherwise(none), long_keys)
    texts = targets.select("target").distinct()
    wanted = _spread(texts, "target", keys)
    same_place = (F.col("place") == F.col("name_place")) & (F.col("place") != WHOLE)
    one_whole = (F.col("place") == WHOLE) != (F.col("name_place") == WHOLE)
    # Merged, since a table of names that looks small gives many times its size in keys.
    near = wanted.join(names.hint("merge"), "key").where(same_place | one_whole).select("target_hash", "name_hash").distinct()
    near = near.join(texts.withColumn("target_hash", F.xxhash64("target")), "target_hash")
    near = near.join(named.withColumn("name_hash", F.xxhash64("name")), "name_hash")
    return near.where(F.levenshtein("target", "name", 1) == 1).select("target", "title")
