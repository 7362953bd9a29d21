"""Detection of benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders and the
other words lose their letter case.  Windows of a question's template are looked up in
the documents' templates, and where a run of windows matches, its placeholders must stand
for the question's values consistently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 5
SHARE = 0.8
BROADCAST_WINDOWS = 500_000
#: An item with fewer words besides its placeholders is found with its own values only, as most texts have "the" and a name.
TELLING_WORDS = 2

#: Units of measure and currencies that follow a number.
UNITS = (
    "mm|cm|m|km|inch|inches|foot|feet|miles?|mg|g|kg|pounds?|ml|l|litres?|seconds?|minutes?|hours?|days?|weeks?|months?|years?"
    "|percent|%|dollars?|euros?|cents?"
)

#: Words that are no names where they are capitalised: articles, pronouns, question words and other openings of sentences.
OPENINGS = "|".join(
    """
    A An The This That These Those There Here I You He She It We They My Your His Her Its Our Their One Each Every All Both Some Any No Not
    What Which Who Whom Whose When Where Why How Is Are Was Were Am Be Do Does Did Has Have Had Can Could Would Should Shall Must Might
    If Then Else So And Or But As At By For From In Into Of On To With Without After Before During While Since Until Because Although
    Once Over Under Between Among About Also Only Yes Let Given Suppose
    El La Los Las Un Una Unos Unas Lo Qué Quién Cuál Cuáles Cuándo Dónde Cómo Cuánto Cuántos Cuántas Es Son En De Del Por Para Con Si Y Se Su
    Le Les L Une Des Du Ce Cette Ces Il Elle Ils Elles On Nous Vous Qui Que Quoi Quel Quelle Quels Quelles Quand Où Comment Combien Pourquoi Est Sont Dans Et Si
    Der Die Das Den Dem Ein Eine Einer Einen Er Sie Es Wir Ihr Wer Was Wen Wem Wann Wo Wie Warum Welche Welcher Welches Ist Sind Im Am Und Wenn Mit Von Zu
    """.split()
)

NUMBER, NAME, UNIT = "\u0001", "\u0002", "\u0003"


def template(text: Column) -> Column:
    """The text with placeholders, one for each number, name and unit word.

    A name is a capitalised word, also a possessive, that is not among ``OPENINGS``; what
    stands before it does not matter.  A unit follows a number.  No word is joined or
    split, so that a template has the words' positions.
    """
    name = rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}'’-])(?!(?:{OPENINGS})(?!\p{{L}}))\p{{Lu}}[\p{{L}}'’-]*\p{{Ll}}['’]?(?![\p{{L}}\p{{N}}'’-])"
    named = F.regexp_replace(text, name, NAME)
    numbered = F.regexp_replace(named, r"(?<!\S)[$€£]?\d[\d.,]*(?=[\s.,;:!?%]|$)", NUMBER)
    return F.lower(F.regexp_replace(numbered, rf"(?<={NUMBER}[ ])({UNITS})(?=[\s.,;:!?]|$)", UNIT))


def windows(texts: DataFrame, lengths: list[int] | None, *keys: str) -> DataFrame:
    """For every window of words: ``keys``, ``place``, ``length``, ``window`` (the template's hash) and ``values``.

    ``values`` holds the words that placeholders stand for, at their places in the window,
    and null elsewhere.  Windows have the given ``lengths``; without these, they have five
    words, or all words of a shorter text.  A text without words has none.
    """
    split = lambda c: F.split(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+")
    cut = texts.where(F.col("text").rlike(r"\S")).select(*keys, split(F.col("text")).alias("said"), split(template(F.col("text"))).alias("words"))
    size = F.size("words")
    if not lengths:
        length = F.least(size, F.lit(WINDOW_WORDS))
    else:
        length = F.lit(lengths[0]) if len(lengths) == 1 else F.explode(F.array(*map(F.lit, lengths)))
    cut = cut.select(*keys, "said", "words", F.explode(F.sequence(F.lit(0), size - 1)).alias("place")).select("*", length.alias("length"))
    cut = cut.where(F.col("place") + F.col("length") <= size)

    def value(k: int) -> Column:
        at = F.col("place") + k
        return F.when((F.col("length") > k) & F.get("words", at).rlike(r"[\u0001-\u0003]"), F.get("said", at))

    window = F.xxhash64(F.slice("words", F.col("place") + 1, F.col("length")))
    return cut.select(*keys, "place", "length", window.alias("window"), F.array(*map(value, range(WINDOW_WORDS))).alias("values"))


def _asked(benchmark: DataFrame) -> DataFrame:
    """The windows of all items, each also as it reads in other letter case.

    ``part`` numbers an item's distinct windows whatever their case; ``size`` counts them.
    ``strict`` items have too few words besides their placeholders to be known by those.
    """
    text = F.ltrim(F.col("text"))
    first, rest = F.substring(text, 1, 1), F.expr("substring(ltrim(text), 2)")
    cases = F.array(text, F.lower(text), F.concat(F.lower(first), rest), F.concat(F.upper(first), rest))
    items = benchmark.select("item_id", F.xxhash64("item_id", "text").alias("item"), "text").distinct()
    found = windows(items.select("item_id", "item", F.posexplode(cases).alias("case", "text")), None, "item_id", "item", "case")
    plain = found.where("case = 0").select("item", "place", F.col("window").alias("part"), "length", "values")
    telling = F.col("length") - F.size(F.array_compact("values"))
    sizes = plain.groupBy("item").agg(F.countDistinct("part").alias("size"), (F.max(telling) < TELLING_WORDS).alias("strict"))
    found = found.select("item_id", "item", "place", "length", "window", "values").distinct()
    found = found.join(plain.select("item", "place", "part"), ["item", "place"]).join(sizes, "item")
    return found.withColumnsRenamed({"place": "asked_place", "values": "asked"})


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The pairs of ``doc_id`` and ``item_id`` where the document holds the item, with ``share``.

    ``share`` is how much of the item's distinct template windows the document has, with
    the item's own values or in consistent runs; pairs with 0.8 or more are returned.  A run
    is a set of windows at the same distance from their places in the item; it is consistent
    if each value in the item's slots always stands for one value in the document's.  Items
    of fewer than five words are looked up in windows of their own length, and items with
    fewer than two words besides numbers, names and units only with their own values.

    The windows of documents are never shuffled while the benchmark has at most 500,000,
    those for other letter case included, which then go to all tasks; beyond that both
    sides meet by hash.  Items that are null
    or empty leak nowhere, and null texts hold nothing.  Rows equal in ``doc_id`` and text
    give one pair; equal ``item_id`` with different texts are judged as one item each and
    give one pair.
    """
    asked = _asked(benchmark)
    counts = {r["length"]: r["count"] for r in asked.groupBy("length").count().collect()}
    asked = asked.drop("length")
    if sum(counts.values()) <= BROADCAST_WINDOWS:
        asked = F.broadcast(asked)
    held = windows(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), "text"), sorted(counts) or [WINDOW_WORDS], "doc_id", "doc")
    met = held.drop("length").join(asked, "window").withColumn("shift", F.col("place") - F.col("asked_place"))
    # One value has several forms: Lena, Lena's; hour, hours; foot, feet.
    plain = lambda c: F.regexp_replace(F.replace(F.lower(c), F.lit("feet"), F.lit("foot")), r"(?<=\p{L})e?['’]?s?['’]?[^\p{L}\p{N}%]*$|[^\p{L}\p{N}%]+$", "")
    pairs = F.filter(F.zip_with("asked", "values", lambda a, v: F.struct(plain(a).alias("asked"), plain(v).alias("held"))), lambda p: p["asked"].isNotNull() & p["held"].isNotNull())
    met = met.withColumn("pairs", pairs).withColumn("same", F.forall("pairs", lambda p: p["asked"] == p["held"]))
    run = ["doc_id", "doc", "item_id", "item", "size", "strict", "shift"]
    runs = met.groupBy(*run).agg(
        F.collect_set("part").alias("parts"),
        F.collect_set(F.when(F.col("same"), F.col("part"))).alias("same"),
        F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"),
    )
    values = F.array_distinct(F.transform("pairs", lambda p: p["asked"]))
    consistent = ~F.col("strict") & (F.size("pairs") == F.size(values))
    runs = runs.withColumn("parts", F.when(consistent, F.col("parts")).otherwise(F.col("same")))
    found = runs.groupBy("doc_id", "doc", "item_id", "item", "size").agg(F.size(F.array_distinct(F.flatten(F.collect_list("parts")))).alias("n"))
    leaks = found.withColumn("share", F.col("n") / F.col("size")).where(F.col("share") >= SHARE)
    return leaks.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))
