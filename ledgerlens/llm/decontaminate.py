"""Benchmark decontamination by template.

Questions leak into training text word for word, and also re-parameterised:
with other numbers, names or units.  Both sides are turned into templates, in
which such tokens are typed placeholders, and windows of template tokens are
joined by hash.  Where enough of a benchmark item's windows occur in a
document, the two texts are lined up and the values behind the placeholders
compared: a re-parameterised copy keeps most of the item's own words, and replaces
a name or value that recurs by the same other one throughout; a chance match of
templates does not.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import written

from ._common import broadcast_if_small

WINDOW = 5
LEAST_COVERED = 0.5
# Items shorter than a window count where all their tokens stand in a row; still shorter ones occur in any text.
SHORTEST = 3
# The share of its different content words and values that a copy keeps in place, and the same for items that
# have fewer than LEAST_WORDS content words, such as rows of numbers.
LEAST_KEPT = 0.5
LEAST_KEPT_VALUES = 0.9
LEAST_WORDS = 3
# Shares of the recurring names and units, and of all recurring values, and of all values, that a re-parameterised copy replaces consistently.
LEAST_SAME_NAMES = 0.75
LEAST_SAME_VALUES = 0.5

# Units that take a placeholder, as whole words in lower case.
UNITS = ("mm", "cm", "km", "kg", "mg", "lb", "oz", "ml", "mph", "kmh", "hz", "khz", "kw", "kwh", "meters", "metres", "meter",
         "metre", "kilometers", "kilometres", "miles", "mile", "feet", "inches", "inch", "yards", "grams", "gram", "kilograms",
         "pounds", "ounces", "tons", "liters", "litres", "liter", "litre", "gallons", "seconds", "minutes", "hours", "hour",
         "days", "weeks", "months", "years", "dollars", "cents", "euros", "percent", "degrees")

# Words that open sentences without being names, and say little about what a text is about.
FUNCTION_WORDS = (
    "a an the this that these those there here it its he she we you they his her our your their my one some all each every both many most no "
    "not and or but so yet if then than when whenever while where who whose whom what which why how is are was were am be do does did has have "
    "had can could will would shall should may might must let in on at by to of for from with without after before during until since because "
    "although though as once now next also however thus hence finally "
    "der die das den dem des ein eine einen einem einer hat haben ist sind war wird wer wie was wo wann warum welche es er sie wir ihr und oder aber wenn dann im in am auf mit nach von zu "
    "le la les un une des il elle ils elles nous vous on qui que quel quelle comment combien quand si et ou mais dans sur avec pour par "
    "el los las una unos unas qué quién cómo cuántos cuántas cuándo cuál y o pero en con por para de").split()

# A capital inside a sentence, where the word before it ends in a letter, digit or comma, makes a name of any word;
# at the start of a text, line or sentence it makes one of all but function words.
_NAME = (r"(?=\p{Lu})(?<=[\p{L}\p{N},;] )(\p{Lu}\p{Ll}+)|(?=\p{Lu}\p{Ll})(?<![\p{L}\p{N}\x01])(?!(?:" + "|".join(dict.fromkeys(word.capitalize() for word in FUNCTION_WORDS))
         + r")(?!\p{L}))(\p{Lu}\p{Ll}+)")
# Letters of scripts written without spaces between words; each is a token.
_UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
# A quick test for texts that may hold some.
_MAYBE_UNSPACED = r"[\x{0E00}-\x{1FFF}\x{3005}-\x{10FFFF}]"
_TOKEN = r"\p{N}+(?:[.,]\p{N}+)*|\x01?\p{L}+"


def tokens(text: Column) -> Column:
    """Numbers and words in order; names carry a leading mark (U+0001)."""
    text = F.coalesce(text, F.lit(""))
    spaced = F.when(text.rlike(_MAYBE_UNSPACED), F.regexp_replace(text, _UNSPACED, "$1 ")).otherwise(text)
    marked = F.regexp_replace(spaced, _NAME, "\x01$1$2")
    return F.regexp_extract_all(marked, F.lit(_TOKEN), F.lit(0))


def template_token(token: Column) -> Column:
    """The placeholder of a number, name or unit; other words in lower case."""
    word = F.lower(token)
    return (F.when(token.startswith("\x01"), "<name>").when(token.rlike(r"^\p{N}"), "<number>")
            .when(word.isin(*UNITS), "<unit>").otherwise(word))


def _plain(token: Column) -> Column:
    """A token in lower case, without the mark of names."""
    return F.lower(F.ltrim(token, F.lit("\x01")))


def window_hashes(text: Column, window: int) -> Column:
    """Hashes of all runs of ``window`` template tokens, in order; shorter texts have none."""
    hashes = F.transform(tokens(text), lambda t: F.xxhash64(template_token(t)))
    # Each hash is kept beside the list it is cut from, so that the text is split only once.
    held = F.transform(F.array(hashes), lambda h: F.when(F.size(h) >= window, F.transform(
        F.sequence(F.lit(1), F.size(h) - window + 1), lambda i: F.xxhash64(F.slice(h, i, window)))))
    return held[0]


def _agreeing(slots: Column, one: str, other: str) -> Column:
    """How many slots carry the value of ``other`` that is the most common one for their value of ``one``."""
    pairs = F.array_distinct(slots)

    def most_common(value: Column) -> Column:
        return F.array_max(F.transform(F.filter(pairs, lambda p: p[one] == value), lambda p: F.size(F.filter(slots, lambda s: s == p))))

    values = F.array_distinct(F.transform(slots, lambda s: s[one]))
    return F.aggregate(F.transform(values, most_common), F.lit(0), lambda total, n: total + n)


def _is_copy(ours: Column, theirs: Column) -> Column:
    """Whether a stretch of a document is a copy of the item that it was lined up with, perhaps with other values.

    Both are token lists.  Only places whose template and that of a neighbour agree count, so that a
    word put in or left out does no harm.  Of the item's different content tokens there, enough must be kept.

    Names and units that recur are replaced one to one.  Small numbers often coincide by chance: equal ones stand
    for the same quantity only if the same word follows, and different ones may become equal.
    """
    def agree(i: Column) -> Column:
        return F.coalesce(template_token(F.get(ours, i)) == template_token(F.get(theirs, i)), F.lit(False))

    def place(i: Column) -> Column:
        value = F.get(ours, i)
        number = value.rlike(r"^\p{N}")
        return F.struct(F.when(number, F.concat_ws(" ", value, F.lower(F.get(ours, i + 1)))).otherwise(value).alias("a"),
                        F.get(theirs, i).alias("b"), number.alias("number"), template_token(value).startswith("<").alias("slot"),
                        _plain(value).alias("ours"), (_plain(value) == _plain(F.get(theirs, i))).alias("kept"))

    # Held in a list of one, so that the places are found only once.
    found = F.array(F.transform(F.filter(F.sequence(F.lit(0), F.size(ours) - 1), lambda i: agree(i) & (agree(i - 1) | agree(i + 1))), place))

    def keeps_enough(places: Column) -> Column:
        content = F.filter(places, lambda p: ~p["ours"].isin(*dict.fromkeys(FUNCTION_WORDS)))
        different = F.array_distinct(F.transform(content, lambda p: p["ours"]))
        kept = F.array_distinct(F.transform(F.filter(content, lambda p: p["kept"]), lambda p: p["ours"]))
        words = F.size(F.filter(different, lambda word: ~word.rlike(r"^\p{N}")))
        return F.size(kept) >= F.size(different) * F.when(words < LEAST_WORDS, LEAST_KEPT_VALUES).otherwise(LEAST_KEPT)

    def recurring(slots: Column, same: Callable[[Column, Column], Column]) -> Column:
        return F.filter(slots, lambda s: F.size(F.filter(slots, lambda o: same(s, o))) > 1)

    def consistent(places: Column) -> Column:
        slots = F.transform(F.filter(places, lambda p: p["slot"]), lambda p: F.struct(p["a"].alias("a"), p["b"].alias("b"), p["number"].alias("number")))
        words = recurring(F.filter(slots, lambda s: ~s["number"]), lambda s, o: (s["a"] == o["a"]) | (s["b"] == o["b"]))
        numbers = recurring(F.filter(slots, lambda s: s["number"]), lambda s, o: s["a"] == o["a"])
        agreeing = F.least(_agreeing(words, "a", "b"), _agreeing(words, "b", "a"))
        return ((agreeing >= LEAST_SAME_NAMES * F.size(words))
                & (agreeing + _agreeing(numbers, "a", "b") >= LEAST_SAME_VALUES * (F.size(words) + F.size(numbers))))

    return F.exists(found, lambda places: keeps_enough(places) & consistent(places))


def _short_leaks(docs: DataFrame, items: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """Items of ``SHORTEST`` to ``window`` - 1 tokens in documents: ``key``, ``item`` and ``covered`` (1)."""
    short = items.where((F.size("ours") >= SHORTEST) & (F.size("ours") < window))
    short = written(short.select("item", F.size("ours").alias("size"), F.xxhash64(F.transform("ours", _plain)).alias("of")))
    # At most window - SHORTEST different lengths.
    lengths = sorted(row["size"] for row in short.select("size").distinct().collect())
    if not lengths:
        return short.select(F.lit(None).cast(docs.schema[key].dataType).alias("key"), "item", F.lit(1.0).alias("covered"))
    words = docs.select(F.col(key).alias("key"), F.transform(tokens(F.col(text)), _plain).alias("words"))

    def runs(n: int) -> Column:
        starts = F.when(F.size("words") >= n, F.sequence(F.lit(1), F.size("words") - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, n)))

    return (words.select("key", F.explode(F.flatten(F.array(*map(runs, lengths)))).alias("hash")).join(broadcast_if_small(short), F.col("hash") == F.col("of"))
            .select("key", "item", F.lit(1.0).alias("covered")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               item_text: str = "text", window: int = WINDOW, least_covered: float = LEAST_COVERED) -> DataFrame:
    """Benchmark items found in documents: ``key``, ``item`` and ``covered``, one row per pair.

    ``covered`` is the share of the item's template windows that the document holds, at least
    ``least_covered``.  Items shorter than a window match where all their tokens stand in a row,
    those of fewer than ``SHORTEST`` tokens match nothing, nor do missing texts.  Rows that share a key
    count as one document.

    An item with placeholders counts if the text is a copy of it along any alignment that
    holds a good part of it, so a changed copy does not hide a true one in the same document.

    The benchmark's windows are broadcast after they were counted; a larger benchmark is
    joined with a shuffle.  Only documents that may hold an item with placeholders are read again.
    """
    items = written(benchmark.select(F.monotonically_increasing_id().alias("row"), F.col(item).alias("item"),
                                     tokens(F.col(item_text)).alias("ours"), window_hashes(F.col(item_text), window).alias("hashes")))
    windows = (items.select("row", F.posexplode("hashes").alias("at", "hash")).groupBy("row", "hash").agg(F.min("at").alias("at")))
    windows = broadcast_if_small(written(windows))
    sizes = items.select("row", "item", F.size(F.array_distinct("hashes")).alias("windows"),
                         F.exists("ours", lambda t: template_token(t).startswith("<")).alias("has_slots"))

    hits = (docs.select(F.col(key).alias("key"), F.explode(window_hashes(F.col(text), window)).alias("hash"))
            .join(windows, "hash").select("key", "row", "at").distinct())
    found = written(hits.groupBy("key", "row").agg(F.count(F.lit(1)).alias("shared"))
                    .join(broadcast_if_small(sizes), "row").withColumn("covered", F.col("shared") / F.col("windows"))
                    .where(F.col("covered") >= least_covered))

    to_compare = found.where("has_slots").select(F.col("key").alias("in_key"), F.col("row").alias("in_row"), "item", "windows", "covered")
    to_compare = broadcast_if_small(to_compare)
    keys = broadcast_if_small(to_compare.select("in_key").distinct())
    # Rows that share a key are lined up one by one.
    texts = written(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
                    .join(keys, F.col("key").eqNullSafe(F.col("in_key")), "left_semi")
                    .select(F.monotonically_increasing_id().alias("text_row"), "key", "text"))
    lined_up = (texts.select("text_row", "key", F.posexplode(window_hashes(F.col("text"), window)).alias("pos", "hash"))
                .join(windows, "hash")
                .groupBy("text_row", "key", "row", (F.col("pos") - F.col("at")).alias("offset")).agg(F.count(F.lit(1)).alias("held"))
                .join(to_compare, F.col("key").eqNullSafe(F.col("in_key")) & (F.col("row") == F.col("in_row"))))
    # Words put in or left out spread a copy over several offsets, so each needs only half of what the document does.
    best = F.max("held").over(Window.partitionBy("text_row", "row"))
    lined_up = (lined_up.withColumn("best", best).where(F.col("held") >= F.least(F.col("best"), F.col("windows") * least_covered / 2))
                .groupBy("text_row", "row").agg(F.collect_set("offset").alias("offsets"), *[F.first(c).alias(c) for c in ("item", "covered")]))

    def passes(theirs: Column, offset: Column) -> Column:
        # A copy whose beginning is missing starts before the text does.
        missing = F.greatest(-offset, F.lit(0))
        size = F.size("ours")
        return _is_copy(F.slice("ours", missing + 1, size), F.slice(theirs, F.greatest(offset, F.lit(0)) + 1, size - missing))

    # The tokens are held in a list of one, so that the text is split only once.
    compared = (texts.join(broadcast_if_small(written(lined_up)), "text_row").join(broadcast_if_small(items.select("row", "ours")), "row")
                .where(F.exists(F.array(tokens(F.col("text"))), lambda theirs: F.exists("offsets", lambda offset: passes(theirs, offset)))))
    columns = ["key", "item", "covered"]
    leaks = found.where(~F.col("has_slots")).select(*columns).unionByName(compared.select(*columns))
    leaks = leaks.unionByName(_short_leaks(docs, items, key, text, window))
    return leaks.groupBy(F.col("key").alias(key), F.col("item").alias(item)).agg(F.max("covered").alias("covered"))
