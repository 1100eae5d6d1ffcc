"""Document quality by weak supervision.

Rules vote good or bad on a document, or abstain.  How far each rule can be
trusted is not given: expectation-maximisation estimates it from how the rules
agree over the whole corpus, and each document gets the probability that it is
good.  One doubtful rule therefore does not remove a document, as it would if
all had to pass.

The estimate needs only how often each pattern of votes occurs.  Nine
rules give 3^9 = 19,683 patterns at most, whatever the size of the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .style import COUNTS, style
from ..sources.tables import stored

# name: (votes good if, votes bad if); neither: abstains.  That one flaw is absent says little, so most
# rules can only vote bad.
RULES = {
    "symbols": ("false", "n_symbols > 0.1 * n_words"),
    "marked_words": ("false", "n_marked > 0.2 * n_words"),
    "bare_words": ("false", "n_bare > 0.2 * n_words"),
    "capitals": ("false", "n_upper > 0.5 * (n_upper + n_lower)"),
    "shouting": ("false", "n_shouts > 0.3 * n_words"),
    "repeated_lines": ("false", "n_dup_lines > 0.5 * n_lines"),
    "repeated_passages": ("n_repeat_words <= 0.02 * n_words", "n_repeat_words > 0.3 * n_words"),
    "echoes": ("false", "n_echoes > 0.2 * n_words"),
    "word_length": ("word_chars between 3 * n_words and 12 * n_words",
                    "word_chars not between 2 * n_words and 20 * n_words"),
}
BASE_FAILED = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"
GOOD, BAD, NONE = "+", "-", "0"


def indicators(patterns) -> np.ndarray:
    """Patterns of votes as 0 and 1: [pattern, rule, vote + - or 0]."""
    return np.array([[[v == x for x in (GOOD, BAD, NONE)] for v in p] for p in patterns], float).reshape(
        -1, len(RULES), 3)


def rule_model(patterns: dict[str, int], rounds: int = 200) -> tuple[float, np.ndarray]:
    """The share of good documents, and P(vote | class) as [class good or bad, rule, vote + - or 0].

    It starts from rules that rarely blame a good document and find a quarter of
    the bad ones, with a few imagined documents behind that belief, so that the
    classes cannot swap and a small or empty corpus still gives sensible values.
    """
    votes = indicators(patterns)
    weight = np.array(list(patterns.values()), float)
    belief = np.array([[[0.001, 0.01, 0.989] if praise == "false" else [0.8, 0.01, 0.19],
                        [0.001, 0.25, 0.749] if praise == "false" else [0.6, 0.25, 0.15]]
                       for praise, _ in RULES.values()]).swapaxes(0, 1)
    share, chance = 0.85, belief
    for _ in range(rounds):
        good = posterior(votes, share, chance)
        share = (8.5 + weight @ good) / (10 + weight.sum())
        counts = np.array([np.einsum("p,prv->rv", weight * g, votes) for g in (good, 1 - good)]) + 10 * belief
        chance = counts / counts.sum(axis=2, keepdims=True)
    return share, chance


def posterior(votes: np.ndarray, share: float, chance: np.ndarray) -> np.ndarray:
    """P(good | votes) for vote indicators [pattern, rule, vote]."""
    log = np.einsum("prv,crv->pc", votes, np.log(chance)) + np.log([share, 1 - share])
    return 1 / (1 + np.exp(np.clip(log[:, 1] - log[:, 0], -500, 500)))


def rated(docs: DataFrame) -> DataFrame:
    """(doc_id, the counts of ``style``, votes, base_failed, quality, kept) for every row of ``docs`` (doc_id, text).

    ``votes`` holds + - or 0 for each of ``RULES``; ``quality`` is the
    probability that the document is good.  It is kept at one half or more,
    unless it fails the base rule: under 20 words, or over 30 % repeated
    passages.  NULL and empty texts have no words and fail.
    """
    vote = [F.when(F.expr(f"n_words > 0 and ({good})"), GOOD).when(F.expr(f"n_words > 0 and ({bad})"), BAD).otherwise(NONE)
            for good, bad in RULES.values()]
    counted = docs.select("doc_id", style(F.col("text")).alias("style")).select(
        "doc_id", *(f"style.{c}" for c in COUNTS))
    voted = stored(counted.withColumn("votes", F.concat(*vote)), "votes")
    patterns = {r[0]: r[1] for r in voted.groupBy("votes").count().collect()}
    share, chance = rule_model(patterns)
    quality = posterior(indicators(patterns), share, chance)
    known = docs.sparkSession.createDataFrame(list(zip(patterns, quality.tolist())), "votes string, quality double")
    return voted.join(F.broadcast(known), "votes").withColumn("base_failed", F.expr(BASE_FAILED)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
