"""Language identification by compression.

For each language, a Zstandard compressor gets a raw-content dictionary: pieces
of texts known to be in that language.  A text is compressed with every
dictionary, and the one that makes it smallest shares most words and endings
with it.  Only letters count: texts are compared in lower case with everything
else replaced by spaces.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ._common import uniform

# Tasks get these functions with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNDETERMINED = "und"
# Dictionary size of a language: this many pieces of up to this many letters, each from another text.
PIECES, PIECE_LETTERS = 600, 200
# Languages to learn, those with most texts first.  The cost of a text grows with their number.
MAX_LANGUAGES = 200
# Long texts are compressed in blocks, so that they are measured by the dictionary rather than by their own earlier parts.
BLOCK_BYTES = 4000
LEVEL = 6
# Short texts leave little to compare and are searched more thoroughly for matches.
SHORT_BYTES, SHORT_LEVEL = 200, 12
# A language is accepted if the next one needs this much more.
MARGIN = 0.02


def only_letters(text: Column) -> Column:
    """``text`` in lower case with one space for everything between letters; empty if it has none or is missing."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+", " "))


def learn_languages(docs: DataFrame, text: str, language: str) -> dict[str, bytes]:
    """A dictionary of at most ``PIECES`` pieces for each language of ``docs``, the most frequent language first.

    Texts and the places in them are drawn by hash, so the same texts give the same dictionaries.  Repeated pieces count
    once; missing languages and texts without letters teach nothing.
    """
    known = docs.where(F.col(language).isNotNull()).select(F.col(language).alias("language"), F.col(text).alias("text"))
    counts = known.groupBy("language").agg(F.count(F.lit(1)).alias("texts")).orderBy(F.desc("texts"), "language").limit(MAX_LANGUAGES)
    # Three times the pieces wanted are drawn, since some texts are empty or repeated.
    drawn = known.join(F.broadcast(counts), "language").where(uniform(F.col("text")) * F.col("texts") < 3 * PIECES)
    letters = drawn.select("language", "texts", only_letters(F.col("text")).alias("letters"))
    start = F.floor(uniform(F.col("letters"), F.lit("start")) * F.greatest(F.length("letters") - PIECE_LETTERS, F.lit(1)))
    pieces = letters.where("letters <> ''").select(
        "language", "texts", F.substring("letters", start.cast("int") + 1, F.lit(PIECE_LETTERS)).alias("piece")).distinct()
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.xxhash64("piece"), "piece"))
    rows = pieces.withColumn("place", place).where(F.col("place") <= PIECES).orderBy(F.desc("texts"), "language", "place").collect()
    dictionaries = {}
    for row in rows:
        dictionaries.setdefault(row["language"], []).append(row["piece"])
    return {language: " ".join(pieces).encode() for language, pieces in dictionaries.items()}


class _Sizes:
    """Compressed sizes of a text with the dictionary of every language."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.compressors = {level: [self._compressor(data, level) for data in dictionaries.values()]
                            for level in (LEVEL, SHORT_LEVEL)}

    @staticmethod
    def _compressor(data: bytes, level: int) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=level)
        return zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_content_size=False, write_dict_id=False)

    def of(self, text: str) -> list[int]:
        data = text.encode()
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        compressors = self.compressors[SHORT_LEVEL if len(data) < SHORT_BYTES else LEVEL]
        return [sum(len(compressor.compress(block)) for block in blocks) for compressor in compressors]


def identify_language(docs: DataFrame, text: str, dictionaries: dict[str, bytes]) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``.

    ``lang_pred`` is the language whose dictionary compresses the whole text best (of equals, the first in ``dictionaries``),
    or ``und`` with a score of 0 if the text is missing or has no letter, or if no language is known.  ``score`` is near 1 if all
    others need many more bytes and falls to one over the number of equals.  ``accepted`` is false where the margin is narrow.
    """
    names = list(dictionaries)

    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        measure = _Sizes(dictionaries)
        for texts in batches:
            rows = []
            for letters in texts:
                if not letters or not names:
                    rows.append((UNDETERMINED, 0.0, False))
                    continue
                sizes = measure.of(letters)
                least, *others = sorted(sizes)
                score = 1 / sum(2.0 ** max(least - size, -1000) for size in sizes)
                rows.append((names[sizes.index(least)], score, not others or others[0] >= least * (1 + MARGIN)))
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "accepted"])

    judge = F.pandas_udf(classify, "lang_pred string, score double, accepted boolean")
    judged = docs.withColumn("__judged", judge(only_letters(F.col(text))))
    return judged.select(*[docs[c] for c in docs.columns if c not in ("lang_pred", "score", "accepted")], "__judged.*")
