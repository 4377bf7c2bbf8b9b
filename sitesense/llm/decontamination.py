"""Benchmark questions in documents, also with other numbers, names or units.

Texts are reduced to templates: numbers, names and units become typed placeholders
and all else lower-case words. Documents are cut into consecutive windows of five
template words and joined by hash with every window of the benchmark items. Windows of
mostly placeholders would fit any table or list. In their place count the same words
with their values, which finds verbatim copies, and the longer template stretches around
them that hold three plain words, one of which starts where a copy does. Each hit gives a
place where the item would lie. There, four fifths of the item's five-word template
shingles must occur, and equal values must be replaced by equal ones.

Items with fewer than three plain words in their first forty are only found with their
own values. A capitalised first word isn't plain, as it looks like a name inside a sentence.
Items of fewer than five words have no such window; they are found word for word.

Everything runs as DataFrame expressions in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, stored, texts_of

SHINGLE = 5
SIMILARITY = 0.8
# Longest template stretch that is searched for three plain words.
STRETCH = 40
# Words around the expected place that are searched too, for added or lost words.
MARGIN = 10
# Marks before the value of a name, a number and a unit.
NAME, NUMBER, UNIT = "\u0001", "\u0002", "\u0003"
UNITS = ("mm|cm|km|m|miles?|inch(?:es)?|feet|foot|yards?|mg|kg|g|grams?|kilograms?|tons?|pounds?|ounces?|ml|l|lit(?:er|re)s?|"
         "gallons?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|dollars?|cents?|euros?|percent|degrees?|"
         "met(?:er|re)s?|kilomet(?:er|re)s?|mph|kmh|watts?|volts?")


def typed_words(text: Column) -> Column:
    """Lower-case words joined by blanks, with a mark before names (capitalised words
    inside a sentence), numbers and the units after them."""
    text = F.regexp_replace(text, r"(?<=[\p{L}\p{N},;] )(?=\p{Lu}\p{Ll})", NAME)
    text = F.regexp_replace(F.lower(text), r"\p{N}+(?:[.,:/]\p{N}+)*+", f" {NUMBER}$0 ")
    text = F.regexp_replace(text, rf"({NUMBER}[^ ]+) +(?=(?:{UNITS})(?!\p{{L}}))", f"$1 {UNIT}")
    return F.trim(F.regexp_replace(text, rf"(?:[^\p{{L}}\p{{M}}\p{{N}}{NAME}-{UNIT}]|(?<!\p{{N}})[.,:/]|[.,:/](?!\p{{N}}))+", " "))


def template(typed: Column) -> Column:
    """Typed words without the values behind the marks."""
    return F.regexp_replace(typed, rf"(?<=[{NAME}-{UNIT}])[^ ]+", "")


def shingles(words: Column, size: int = SHINGLE) -> Column:
    """All windows of ``size`` words, as strings."""
    last = F.size(words) - size
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                                         lambda i: F.array_join(F.slice(words, i + 1, size), " "))
                  ).otherwise(F.array().cast("array<string>"))


def specific(window: Column) -> Column:
    """Whether at least three of a window's words aren't placeholders."""
    return ~window.rlike(rf"(?:[{NAME}-{UNIT}][^{NAME}-{UNIT}]*+){{{SHINGLE - 2}}}")


def stretch(words: Column, at: Column) -> Column:
    """The shortest template from word ``at`` with five words, three of them plain. NULL
    if there is none."""
    ahead = template(F.array_join(F.slice(words, at + 1, STRETCH), " "))
    five = F.regexp_extract(ahead, rf"^[^ ]+(?: [^ ]+){{{SHINGLE - 1}}}", 0)
    plain = F.regexp_extract(ahead, rf"^(?:(?:[{NAME}-{UNIT}] )*+[^ {NAME}-{UNIT}]+(?: |$)){{3}}", 0)
    # Both start alike, so the greater one is the longer.
    return F.when((five != "") & (plain != ""), F.greatest(five, F.rtrim(plain)))


def window_at(words: Column, at: Column, others: Column) -> Column:
    """What to search for at word ``at``, as an array of (at, window): its five-word
    template or, if that is unspecific, the words with their values and the stretches
    from the words ``others``."""
    typed = F.array_join(F.slice(words, at + 1, SHINGLE), " ")
    place = lambda at, window: F.struct(at.cast("int").alias("at"), window.alias("window"))
    return F.when(specific(typed), F.array(place(at, template(typed)))).otherwise(
        F.concat(F.array(place(at, typed)), F.transform(others, lambda i: place(i, stretch(words, i)))))


def windows_of(typed: Column, step: int) -> Column:
    """The windows at every ``step``-th word. Stretches start at all words since the
    window before, so that one starts with any copy."""
    def cut(words: Column) -> Column:
        last = F.size(words) - SHINGLE
        return F.when(last >= 0, F.flatten(F.transform(
            F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(step)),
            lambda i: window_at(words, i, F.sequence(F.greatest(i - step + 1, F.lit(0)), i)))))
    # As a lambda's argument, the text is cut into words only once.
    return F.element_at(F.transform(F.array(F.split(typed, " ")), cut), 1)


def consistent(pairs: Column) -> Column:
    """Whether equal item values have equal document values in (item value, document
    value) pairs."""
    return (F.size(F.array_distinct(F.transform(pairs, lambda p: p["item"]))) == F.size(F.array_distinct(pairs)))


def slot_pairs(item: Column, around: Column, shift: Column) -> Column:
    """(item value, document value) of the placeholders in equal template shingles of two
    word arrays. Of several equal shingles, the one counts whose distance from the item's
    place is most like that of the shingle before, at first ``shift``."""
    def matched(v: Column) -> Column:
        def follow(state: Column, i: Column) -> Column:
            same = F.filter(F.sequence(F.lit(0), F.size(v["around"]) - 1),
                            lambda j: F.get(v["found"], j) == F.get(v["wanted"], i))
            best = F.array_min(F.transform(same, lambda j: F.struct(F.abs(j - i - state["shift"]).alias("far"), j.alias("at"))))
            return F.element_at(F.transform(F.array(best), lambda b: F.when(b.isNull(), state).otherwise(F.struct(
                (b["at"] - i).alias("shift"), F.concat(state["pairs"], F.zip_with(
                    F.split(F.get(v["item"], i), " "), F.split(F.get(v["around"], b["at"]), " "),
                    lambda x, y: F.struct(x.alias("item"), y.alias("doc")))).alias("pairs")))), 1)

        none = F.array().cast("array<struct<item: string, doc: string>>")
        return F.aggregate(F.sequence(F.lit(0), F.size(v["item"]) - 1),
                           F.struct(shift.cast("int").alias("shift"), none.alias("pairs")), follow, lambda state: state["pairs"])

    plain = lambda words: shingles(F.split(template(F.array_join(words, " ")), " "))
    both = F.struct(shingles(item).alias("item"), shingles(around).alias("around"),
                    plain(item).alias("wanted"), plain(around).alias("found"))
    return F.filter(F.element_at(F.transform(F.array(both), matched), 1), lambda p: p["item"].rlike(f"^[{NAME}-{UNIT}]"))


def typed_items(benchmark: DataFrame) -> DataFrame:
    """The typed words of every item of five words or more. A capitalised first word is a
    name to documents that have the item inside a sentence, so there are two forms."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    inside = F.substring(typed_words(F.concat(F.lit("a "), text)), 3, 2 ** 31 - 1)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"),
                             F.explode(F.array_distinct(F.array(typed_words(text), inside))).alias("item"))
    return items.where(F.size(F.split("item", " ")) >= SHINGLE)


def verbatim_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """Documents that hold items of fewer than five words, joined by the words themselves
    whatever their case. None if there are no such items."""
    plain = F.translate(typed_words(F.coalesce(F.col("text").cast("string"), F.lit(""))), NAME + NUMBER + UNIT, "")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), plain.alias("phrase"))
    items = items.where((F.col("phrase") != "") & (F.size(F.split("phrase", " ")) < SHINGLE))
    sizes = sorted(row[0] for row in items.select(F.size(F.split("phrase", " "))).distinct().collect())
    if not sizes:
        return None
    phrases = F.transform(F.array(F.split(plain, " ")), lambda words: F.array_distinct(
        F.concat(*(shingles(words, size) for size in sizes))))
    return (docs.select("doc_id", F.explode(F.element_at(phrases, 1)).alias("phrase")).join(items, "phrase")
            .select("doc_id", "item_id", F.lit(1.0).alias("similarity"), F.lit(False).alias("altered")).distinct())


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Documents that contain a benchmark item: ``doc_id``, ``item_id``, the share of the
    item's template shingles found (``similarity``) and whether values were replaced
    (``altered``). One row per document and item. NULL and empty texts contain nothing.
    Rows without an id can't be named and are left out."""
    docs = texts_of(docs).where("doc_id is not null")
    items = typed_items(benchmark)
    # Consecutive windows hold one that lies inside any nine words. Shorter items need closer ones.
    shortest = items.select(F.min(F.size(F.split("item", " ")))).first()[0] or 2 * SHINGLE
    step = max(1, min(SHINGLE, shortest - SHINGLE))
    places = docs.select("doc_id", F.inline(windows_of(typed_words(F.col("text")), step))).where("window is not null").select(
        "doc_id", F.col("at").alias("place"), F.xxhash64("window").alias("hash"))
    keys = items.select("item_id", F.inline(F.concat(windows_of(F.col("item"), 1), F.array(F.struct(
        F.lit(0).alias("at"), stretch(F.split("item", " "), F.lit(0)).alias("window")))))).where("window is not null").select(
        "item_id", "at", F.xxhash64("window").alias("hash")).distinct()
    hits = stored(places.join(keys, "hash").select(
        "doc_id", "item_id", (F.col("place") - F.col("at")).alias("begin")).distinct(), "leak-places")
    found, short = verified(docs, hits, items, similarity), verbatim_leaks(docs, benchmark)
    return found if short is None else found.unionByName(short)


def verified(docs: DataFrame, hits: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """Compare each item with the document's words at the place of the hit."""
    # Stored, or else the text would be cut into words again for every word compared.
    texts = docs.join(hits.select("doc_id").distinct(), "doc_id", "left_semi")
    words = stored(texts.select("doc_id", F.split(typed_words(F.col("text")), " ").alias("words")), "leak-words")
    near = (hits.join(items, "item_id").join(words, "doc_id")
            .withColumn("item", F.split("item", " ")).withColumn("size", F.size("item")))
    low = F.greatest(F.col("begin") - MARGIN, F.lit(0))
    around = F.slice("words", (low + 1).cast("int"), (F.col("begin") + F.col("size") + MARGIN - low).cast("int"))
    plain = lambda words: F.split(template(F.array_join(words, " ")), " ")
    wanted = F.array_distinct(shingles(plain(F.col("item"))))
    share = F.size(F.array_intersect(wanted, shingles(plain(around)))) / F.size(wanted)
    alike = near.select("doc_id", "item_id", "item", around.alias("around"), (F.col("begin") - low).alias("shift"),
                        share.alias("similarity")).where(F.col("similarity") >= similarity)
    pairs = slot_pairs(F.col("item"), F.col("around"), F.col("shift"))
    return (alike.withColumn("pairs", pairs).where(consistent(F.col("pairs")))
            .select("doc_id", "item_id", "similarity", F.exists("pairs", lambda p: p["item"] != p["doc"]).alias("altered"))
            .groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"), F.min("altered").alias("altered")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains an item of the benchmark table."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
