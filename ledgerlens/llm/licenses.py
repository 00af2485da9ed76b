"""License scans by canonical digest.

Texts are brought to one canonical form (case, punctuation, white space,
copyright lines, list markers and equivalent spellings do not count) and their digests are
looked up among those of known licenses.  A text is a whole document, or one
line of it, which finds short license notices inside longer documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .license_texts import LICENSES

# Spellings that license guidelines treat as the same word, applied to lower-case text.
EQUIVALENT = (
    (r"licence", "license"),
    (r"sub-license", "sublicense"),
    (r"non-commercial", "noncommercial"),
    (r"https:", "http:"),
    (r"merchantability", "merchantibility"),
    (r"acknowledgement", "acknowledgment"),
    (r"organisation", "organization"),
    (r"per cent", "percent"),
)

# "(c)" also numbers list items: it opens a copyright line if a year follows, or no more than a name.
_COPYRIGHT_LINE = (r"^[^\p{L}\p{N}(©]*(copyright(\s+(\(c\)|©|\d|[\[{<]).*|\s*$)|\(c\)\s+(.*\b(19|20)\d\d\b.*|\S+(\s+\S+){0,4}\s*$)"
                   r"|©.*|all rights reserved[^\p{L}\p{N}]*$)")
# Numbers and letters of list items; text must follow, so that a version at the end of a notice stays.
_LIST_MARKER = r"(?<!\S)\(?(?:\d{1,3}(?:\.\d{1,3})*|[a-z]|[ivx]{2,4})[.)]+(?=\s+\S)"


def significant_lines(text: Column) -> Column:
    """The lines of a text in lower case and standard spelling; copyright lines become empty."""
    def significant(line: Column) -> Column:
        form = F.regexp_replace(F.lower(line), _COPYRIGHT_LINE, "")
        for spelling, standard in EQUIVALENT:
            form = F.replace(form, F.lit(spelling), F.lit(standard))
        return form
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), significant)


def canonical(text: Column) -> Column:
    """The words of significant text separated by single spaces, without list markers."""
    return F.trim(F.regexp_replace(F.regexp_replace(text, _LIST_MARKER, " "), r"[^\p{L}\p{N}]+", " "))


def text_digest(lines: Column) -> Column:
    """SHA-256 of the text that significant lines make up, wherever they break; NULL if it has no words."""
    return F.sha2(F.nullif(canonical(F.array_join(lines, "\n")), F.lit("")), 256)


def known_digests(spark: SparkSession, licenses: Mapping[str, Sequence[str]] = LICENSES) -> DataFrame:
    """One row per digest of a known text (``known``) with its ``license``."""
    rows = [(name, text) for name, texts in licenses.items() for text in texts]
    texts = spark.createDataFrame(rows, "license string, text string")
    return (texts.groupBy(text_digest(significant_lines(F.col("text"))).alias("known"))
            .agg(F.min("license").alias("license")).where(F.col("known").isNotNull()))


def scan_licenses(docs: DataFrame, key: str, text: str,
                  licenses: Mapping[str, Sequence[str]] = LICENSES) -> DataFrame:
    """One row per document: its digest and the licenses found.

    ``digest`` is that of the whole text (NULL if it is missing or has no words),
    ``license`` the license whose text the document is, and ``notices`` the sorted
    licenses whose text single lines of it hold in full.  Rows with equal keys and
    digests give one row; an empty frame gives none.

    The known texts are a parameter, at most a few hundred, so their digests are
    broadcast; the lines of a document are summed up before anything is shuffled.
    """
    lines = docs.select(F.col(key).alias("key"), significant_lines(F.col(text)).alias("lines"))
    digests = lines.select("key", text_digest(F.col("lines")).alias("digest"),
                           F.transform(F.array_distinct(F.filter(F.transform("lines", canonical), lambda line: line != "")),
                                       lambda line: F.sha2(line, 256)).alias("of_lines"))
    # Position 0 is the whole text, the others are its lines.
    looked_up = (digests.select("key", "digest", F.posexplode(F.concat(F.array("digest"), "of_lines")).alias("at", "known"))
                 .join(F.broadcast(known_digests(docs.sparkSession, licenses)), "known", "left"))
    return (looked_up.groupBy("key", "digest")
            .agg(F.max(F.when(F.col("at") == 0, F.col("license"))).alias("license"),
                 F.sort_array(F.collect_set(F.when(F.col("at") > 0, F.col("license")))).alias("notices"))
            .withColumnRenamed("key", key))
