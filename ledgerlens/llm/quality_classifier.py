"""Document quality from the text and from the site it comes from.

A logistic classifier, fitted on labelled documents, gives each text its own
evidence.  Sites add theirs: the mean quality of a host, and of each path
below it, shrunk toward the level above by empirical Bayes.  A host with few
documents stays near the corpus mean, a path with few near its host; how much
is estimated from how widely sites differ.  Only sums per site are shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .style import COUNTS, style
from ..sources.tables import stored

MOST_LABELS = 20_000  # labelled documents to fit on, taken by a hash of their ids
MOST_BROADCAST_SITES = 100_000
SITE_WEIGHT = 0.5  # of the sites' evidence against the text's, both in log odds
LEAST_QUALITY = 0.5


class TextModel(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the last one is the intercept


def _shares(counts: np.ndarray) -> np.ndarray:
    """Counts (rows of ``COUNTS``) as shares of words, lines and letters."""
    of = dict(zip(COUNTS, counts.astype(float).T))
    n, lines, letters = (np.maximum(x, 1) for x in (of["n_words"], of["n_lines"], of["n_upper"] + of["n_lower"]))
    return np.array([of["n_symbols"] / n, of["n_shouts"] / n, of["n_echoes"] / n, of["n_repeat_words"] / n,
                     of["n_dup_lines"] / lines, of["n_upper"] / letters, of["word_chars"] / n,
                     of["n_distinct"] / n, np.log1p(of["n_words"])]).T.clip(0, 50)


def fit_text_model(counts: np.ndarray, good: np.ndarray, penalty: float = 1.0) -> TextModel:
    """Ridge logistic regression by Newton's method; without labels of both kinds all weights are 0."""
    x = _shares(counts.reshape(-1, len(COUNTS)))
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-6) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    x = np.hstack([(x - mean) / scale, np.ones((len(x), 1))])
    weights = np.zeros(x.shape[1])
    if len(np.unique(good)) == 2:
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (good - p) - penalty * weights
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights)), slope)
            weights += step * min(1, 5 / (np.abs(step).max() + 1e-9))
    return TextModel(mean, scale, weights)


def text_model(docs: DataFrame, labels: DataFrame) -> TextModel:
    """Fit on the labelled documents; of repeated labels of a document any one is taken."""
    sample = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELS)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        style(F.col("text")).alias("s"), "good").select(*(f"s.{c}" for c in COUNTS), "good").toPandas()
    return fit_text_model(rows[COUNTS].to_numpy(), rows["good"].to_numpy(float))


def text_evidence(text: Column, model: TextModel) -> Column:
    """Log odds that a text is good."""
    def scored(counts: pa.Array) -> pa.Array:
        x = (_shares(np.array([counts.field(c).to_numpy() for c in COUNTS]).T) - model.mean) / model.scale
        return pa.array(np.clip(x @ model.weights[:-1] + model.weights[-1], -30, 30))

    return F.arrow_udf(scored, "double")(style(text))


def _shrunk(sites: DataFrame, above: Column) -> Column:
    """The mean of a site pulled toward ``above``, by a weight from the spread between sites.

    Of n documents and k sites: the beta-binomial strength m that explains the
    sites' variance beyond chance (method of moments), between 1 and 1000.
    """
    n, k, chance, spread = sites.agg(
        F.sum("n"), F.count("*"), F.sum(F.col("n") * above * (1 - above)),
        F.sum(F.col("n") * (F.col("total") / F.col("n") - above) ** 2)).first()
    between = max(0.0, ((spread or 0) - (chance or 0) * (k or 1) / max(n or 1, 1)) / max(n or 1, 1))
    within = (chance or 0) / max(n or 1, 1)
    strength = min(1000.0, max(1.0, within / between - 1 if between > 0 else 1000.0))
    return (F.col("total") + strength * above) / (F.col("n") + strength)


def site_quality(evidence: DataFrame) -> tuple[DataFrame, float]:
    """(host, path, site): the shrunken quality of each path, from rows (host, path, evidence); and the corpus mean."""
    good = 1 / (1 + F.exp(-F.col("evidence")))
    paths = stored(evidence.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(good).alias("total")), "paths")
    n, total = paths.agg(F.sum("n"), F.sum("total")).first()
    mean = min(0.999, max(0.001, total / n)) if n else 0.5
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    hosts = stored(hosts.withColumn("above", _shrunk(hosts, F.lit(mean))).select("host", "above"), "hosts")
    placed = paths.join(hosts, "host")
    return stored(placed.withColumn("site", _shrunk(placed, F.col("above"))).select("host", "path", "site"), "sites"), mean


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, source) with ``text_quality``, ``site_quality`` and ``quality``, between 0 and 1.

    ``source`` is a host, or a host and a path after the first slash; NULL is a
    site of its own.  The new columns replace others of these names.  Rows are
    neither lost nor repeated; NULL and empty texts are rated as texts without words.
    """
    model = text_model(docs, labels)
    site = F.split(F.coalesce("source", F.lit("")), "/", 2)
    host, path = site[0].alias("host"), F.coalesce(F.get(site, F.lit(1)), F.lit("")).alias("path")
    sites, mean = site_quality(docs.select(host, path, text_evidence(F.col("text"), model).alias("evidence")))
    few = sites.count() <= MOST_BROADCAST_SITES
    # The row travels as one value, so its columns can have any name.
    rated = docs.select(F.struct(*docs.columns).alias("row"), host, path).join(
        F.broadcast(sites) if few else sites, ["host", "path"]).select(
        "row", "site", text_evidence(F.col("row.text"), model).alias("evidence"))
    odds = F.log(F.col("site") / (1 - F.col("site")))
    combined = F.col("evidence") + SITE_WEIGHT * (odds - float(np.log(mean / (1 - mean))))
    new = {"text_quality": 1 / (1 + F.exp(-F.col("evidence"))), "site_quality": F.col("site"), "quality": 1 / (1 + F.exp(-combined))}
    return rated.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in new], *[q.alias(c) for c, q in new.items()])
