"""URL filters: explicit rules first, link-graph standing for the rest.

Rules name a host and a path prefix; the longest fitting rule decides.  Pages
without a rule follow their host's standing in the link graph.  Trust starts
at hosts that the rules mostly allow and follows links forward; distrust
starts at hosts that they mostly block and follows links backward, since
linking to a blocked site is what raises suspicion.  Both are personalised
PageRank runs over host-to-host edges, and a host is blocked when distrust
makes up more than a given share of the two.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import written

from ._common import broadcast_if_small

DAMPING = 0.85
TOLERANCE = 0.01

_ABSOLUTE_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?https?://([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """Allow or block the pages of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The text of the longest rule that fits, or NULL.  Each rule of the policy becomes one branch."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        fitting = F.when(fits, F.lit(rule.text)).otherwise(fitting)
    return fitting


def host_edges(pages: DataFrame) -> DataFrame:
    """Pairs of different hosts with the number of ``pages`` of ``src`` that link to ``dst``, from absolute links in ``html``."""
    links = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_ABSOLUTE_LINK), F.lit(1))
    return (pages.select(F.col("host").alias("src"), F.explode(F.array_distinct(F.transform(links, F.lower))).alias("dst"))
            .where((F.col("src") != "") & (F.col("src") != F.col("dst")))
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("pages")))


def propagate(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank: (``host``, ``score``) of every host that the seeds reach.

    ``edges`` has ``src``, ``dst`` and ``pages``; ``seeds`` has ``host`` and ``score``.
    What is still in motion after n steps is at most ``damping ** n`` of the seeds' total,
    so the number of steps follows from ``tolerance``; it ends earlier when nothing moves on.
    """
    weights = edges.groupBy("src").agg(F.sum("pages").alias("all_pages"))
    steps = written(edges.join(weights, "src").select("src", "dst", (F.col("pages") / F.col("all_pages")).alias("share")))
    moving = written(seeds)
    reached = moving
    for _ in range(math.ceil(math.log(tolerance) / math.log(damping))):
        moving = written(moving.join(steps, F.col("host") == F.col("src"))
                         .groupBy(F.col("dst").alias("host")).agg((F.sum(F.col("score") * F.col("share")) * damping).alias("score")))
        if moving.isEmpty():
            break
        reached = written(reached.unionByName(moving).groupBy("host").agg(F.sum("score").alias("score")))
    return reached


def host_standing(pages: DataFrame, block_above: float) -> DataFrame:
    """Hosts to block for their place in the link graph, as ``blocked_host``.

    ``pages`` has ``host``, ``rule``, ``allowed`` (by that rule) and ``html``.
    """
    edges = written(host_edges(pages))
    ruled = pages.groupBy("host").agg(F.avg(F.coalesce(F.col("allowed"), F.lit(False)).cast("int")).alias("allowed"),
                                      F.avg(F.coalesce(~F.col("allowed"), F.lit(False)).cast("int")).alias("blocked"))
    ruled = written(ruled.where(F.col("host") != ""))
    trust = propagate(edges, ruled.where(F.col("allowed") > 0.5).select("host", F.lit(1.0).alias("score")))
    backward = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "pages")
    distrust = propagate(backward, ruled.where(F.col("blocked") > 0.5).select("host", F.lit(1.0).alias("score")))
    scores = distrust.withColumnRenamed("score", "distrust").join(trust.withColumnRenamed("score", "trust"), "host", "left")
    share = F.col("distrust") / (F.col("distrust") + F.coalesce("trust", F.lit(0.0)))
    return scores.where(share > block_above).select(F.col("host").alias("blocked_host"))


def filter_urls(pages: DataFrame, key: str, rules: Sequence[Rule], block_above: float = 0.5) -> DataFrame:
    """One row per page: ``key``, ``host``, ``path``, ``rule`` (NULL if none fits) and ``verdict``.

    Pages without a readable url have an empty host and path and are allowed, as are
    hosts that neither rules nor links say anything about.  Missing html has no links.
    """
    allowed = F.lit(None).cast("boolean")
    for rule in rules:
        allowed = F.when(F.col("rule") == rule.text, F.lit(rule.allow)).otherwise(allowed)
    judged = (pages.select(F.col(key).alias("key"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
              .withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("allowed", allowed))
    blocked = broadcast_if_small(written(host_standing(judged, block_above)))
    verdict = F.when(F.coalesce("allowed", F.col("blocked_host").isNull()), "allow").otherwise("block")
    return (judged.join(blocked, F.col("host") == F.col("blocked_host"), "left")
            .select(F.col("key").alias(key), "host", "path", "rule", verdict.alias("verdict")))
