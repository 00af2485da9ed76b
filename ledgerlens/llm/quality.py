"""Quality classifier with hierarchical empirical Bayes.

A logistic model turns the look of a text into evidence.  How much evidence a
document needs depends on where it comes from: the share of good documents is
estimated for every host and for every section (path) of it, and sites with
few documents are drawn towards the estimate of the level above.  How strongly
they are drawn is itself estimated from how much sites differ.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import written

from ._common import broadcast_if_small

# The model is fitted on about this many labelled documents at most; it has a dozen coefficients.
TRAINING_ROWS = 20_000
LEAST_PROBABILITY = 0.5

_CERTAIN = 1e-4


def text_features(text: Column) -> dict[str, Column]:
    """Shares between 0 and 1 that describe the look of a text; all 0 for missing or empty text."""
    body = F.coalesce(text, F.lit(""))
    length = F.greatest(F.char_length(body), F.lit(1)).cast("double")
    words = F.split(body, r"[\x20\x09-\x0D]+")
    number = F.greatest(F.size(words), F.lit(1)).cast("double")

    def share(pattern: str) -> Column:
        return F.regexp_count(body, F.lit(pattern)) / length

    return {
        "symbols": share(r"[^\p{L}\p{N}\s.,;:'\"-]"),
        "capitals": share(r"\p{Lu}"),
        "digits": share(r"\p{N}"),
        "repeated": F.lit(1.0) - F.size(F.array_distinct(words)) / number,
        "word_length": F.least(length / number / 20, F.lit(1.0)),
        "words": F.least(F.log1p(number) / 10, F.lit(1.0)),
    }


def fit_evidence(labelled: DataFrame, features: list[str], training_rows: int = TRAINING_ROWS) -> LogisticRegressionModel | None:
    """A logistic model of ``label`` (0 or 1), or None if only one of the two occurs.

    Of more than ``training_rows`` labelled rows, about that many are drawn by a hash of ``key``.
    """
    rows = labelled.count()
    if rows > training_rows:
        labelled = labelled.where(F.pmod(F.xxhash64("key"), F.lit(rows)) < training_rows)
    labelled = written(VectorAssembler(inputCols=features, outputCol="features").transform(labelled)
                       .select("features", F.col("label").cast("double").alias("label")).coalesce(8))
    if labelled.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(maxIter=50, regParam=1e-4).fit(labelled)


def _log_odds(share: Column) -> Column:
    share = F.greatest(F.lit(_CERTAIN), F.least(F.lit(1 - _CERTAIN), share))
    return F.log(share / (1 - share))


def _prior_weight(groups: DataFrame, mean: Column) -> float:
    """How many documents the level above counts for, from how much groups differ beyond chance.

    ``groups`` has ``n`` documents with ``good`` good ones; ``mean`` is the share expected above.
    """
    share = F.col("good") / F.col("n")
    row = groups.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"), F.sum(F.col("n") * mean * (1 - mean)).alias("spread"),
                     F.sum(F.col("n") * (share - mean) * (share - mean)).alias("between")).first()
    if not row["n"]:
        return 1.0
    spread = row["spread"] / row["n"]
    beyond_chance = row["between"] / row["n"] - spread * row["groups"] / row["n"]
    return max(1.0, spread / max(beyond_chance, 1e-6) - 1)


def site_rates(documents: DataFrame) -> DataFrame:
    """The share of good documents for every ``host`` and ``path``, as ``rate``.

    ``documents`` has ``host``, ``path`` and ``probability``.  Posterior means of a beta prior:
    sections are drawn to their host, hosts to all documents.
    """
    sections = written(documents.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("probability").alias("good")))
    hosts = sections.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = sections.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = F.lit(float(total if total is not None else 0.5))
    weight = _prior_weight(hosts, overall)
    host_rates = hosts.select(F.col("host").alias("of"), ((F.col("good") + weight * overall) / (F.col("n") + weight)).alias("host_rate"))
    sections = written(sections.join(host_rates, F.col("host").eqNullSafe(F.col("of"))).drop("of"))
    weight = _prior_weight(sections, F.col("host_rate"))
    return sections.select("host", "path", ((F.col("good") + weight * F.col("host_rate")) / (F.col("n") + weight)).alias("rate"))


def judge_quality(docs: DataFrame, labels: DataFrame, *, key: str, text: str, host: str, path: str, label: str,
                  least: float = LEAST_PROBABILITY, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per document: ``key``, ``quality`` (probability of being good) and ``kept``.

    ``labels`` has ``key`` and ``label`` (1 good, 0 bad, NULL ignored) for some documents.  Where it
    shows only one kind, nothing can be learned and every document is kept.  Missing hosts or paths
    are sites of their own; empty texts are judged like others.
    """
    described = text_features(F.col(text))
    documents = written(docs.select(F.col(key).alias("key"), F.col(host).alias("host"), F.col(path).alias("path"),
                                    *[column.alias(name) for name, column in described.items()]))
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).alias("label"))
    training = written(documents.join(known, "key").select("key", "label", *described))
    model = fit_evidence(training, list(described), training_rows)
    if model is None:
        return documents.select(F.col("key").alias(key), F.lit(1.0).alias("quality"), F.lit(True).alias("kept"))
    scored = model.transform(VectorAssembler(inputCols=list(described), outputCol="features").transform(documents))
    scored = written(scored.select("key", "host", "path", vector_to_array("probability")[1].alias("probability")))
    good_in_training = F.lit(float(training.agg(F.avg("label")).first()[0]))

    rates = broadcast_if_small(written(site_rates(scored).toDF("of_host", "of_path", "rate")))
    sited = scored.join(rates, F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path")))
    log_odds = _log_odds(F.col("probability")) - _log_odds(good_in_training) + _log_odds(F.col("rate"))
    return (sited.withColumn("quality", 1 / (1 + F.exp(-log_odds)))
            .select(F.col("key").alias(key), "quality", (F.col("quality") >= least).alias("kept")))
