"""Quality scores from a sparse ensemble of rules over text statistics.

Shallow boosted trees are grown on a bounded labelled sample. Every path from
a root to a node is a conjunctive rule, for example "few distinct words and
over 100 words". A logistic regression with an L1 penalty keeps the few rules
that matter. The result is compiled into one Spark column expression, so
scoring runs inside generated code without Python.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagepanel.llm.tables import labelled_sample

#: Labelled documents that the rules are learned from, at most.
SAMPLE_ROWS = 12_000

STATISTICS = (
    "chars",
    "words",
    "word_length",
    "distinct_words",
    "repeated_words",
    "distinct_lines",
    "capitals",
    "digits",
    "symbols",
    "sentence_ends",
)


def with_statistics(docs: DataFrame, text: str = "text", into: str = "statistics") -> DataFrame:
    """Add a struct of the :data:`STATISTICS` of every whole text.

    Shares lie between 0 and 1. NULL counts as an empty text, whose
    statistics are all 0.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    parts = docs.withColumn(into, F.struct(whole.alias("t"), F.split(F.trim(whole), r"\s+").alias("w")))
    t, w = F.col(f"{into}.t"), F.col(f"{into}.w")
    n, words = F.greatest(F.char_length(t), F.lit(1)), F.size(w)
    lines = F.split(t, "\n")
    following = F.zip_with(w, F.slice(w, F.lit(2), words), lambda a, b: a.eqNullSafe(b))
    share = lambda pattern: F.regexp_count(t, F.lit(pattern)) / n
    values = {
        "chars": F.char_length(t).cast("double"),
        "words": F.when(F.char_length(t) > 0, words).otherwise(0).cast("double"),
        "word_length": F.char_length(t) / words,
        "distinct_words": F.size(F.array_distinct(w)) / words,
        "repeated_words": F.size(F.array_remove(following, False)) / words,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "capitals": share(r"\p{Lu}"),
        "digits": share("[0-9]"),
        "symbols": share(r"[!#$%&*|=<>{}\[\]\\^~_@+/]"),
        "sentence_ends": share(r"[.!?](?=\s|$)"),
    }
    empty = F.char_length(t) == 0
    return parts.withColumn(
        into, F.struct(*[F.when(empty, 0.0).otherwise(values[s]).cast("double").alias(s) for s in STATISTICS])
    )


@dataclass(frozen=True)
class Rule:
    """A conjunction of ``(statistic, above, cut)``: over the cut, or at most the cut."""

    conditions: tuple[tuple[int, bool, float], ...]

    def holds(self, x: np.ndarray) -> np.ndarray:
        result = np.ones(len(x), dtype=bool)
        for statistic, above, cut in self.conditions:
            result &= (x[:, statistic] > cut) == above
        return result

    def column(self, statistics: str) -> Column:
        result = F.lit(True)
        for statistic, above, cut in self.conditions:
            value = F.col(f"{statistics}.{STATISTICS[statistic]}")
            result = result & ((value > cut) if above else (value <= cut))
        return result


@dataclass(frozen=True)
class RuleEnsemble:
    rules: list[Rule] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.empty(0))
    intercept: float = 0.0

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.intercept)
        for rule, weight in zip(self.rules, self.weights):
            total += weight * rule.holds(x)
        return 1 / (1 + np.exp(-total))

    def column(self, statistics: str = "statistics") -> Column:
        """The score as a Spark expression over a struct of statistics."""
        total = F.lit(float(self.intercept))
        for rule, weight in zip(self.rules, self.weights):
            total = total + F.when(rule.column(statistics), float(weight)).otherwise(0.0)
        return 1.0 / (1.0 + F.exp(-total))


def _grow(x: np.ndarray, cuts: list[np.ndarray], gradient: np.ndarray, hessian: np.ndarray, depth: int):
    """Paths of one regression tree with the step that each leaf takes."""
    rules: list[Rule] = []
    step = np.zeros(len(x))

    def split(rows: np.ndarray, path: tuple, left: int) -> None:
        if path:
            rules.append(Rule(path))
        g, h = gradient[rows], hessian[rows]
        best = (1e-6, None)
        if left and len(rows) >= 20:
            for statistic, edges in enumerate(cuts):
                if not len(edges):
                    continue
                bins = np.searchsorted(edges, x[rows, statistic], side="left")
                gs = np.bincount(bins, g, len(edges) + 1).cumsum()[:-1]
                hs = np.bincount(bins, h, len(edges) + 1).cumsum()[:-1]
                count = np.bincount(bins, minlength=len(edges) + 1).cumsum()[:-1]
                gain = gs**2 / (hs + 1) + (g.sum() - gs) ** 2 / (h.sum() - hs + 1) - g.sum() ** 2 / (h.sum() + 1)
                gain[(count < 8) | (len(rows) - count < 8)] = -1
                k = int(gain.argmax())
                if gain[k] > best[0]:
                    best = (gain[k], (statistic, float(edges[k])))
        if best[1] is None:
            step[rows] = g.sum() / (h.sum() + 1)
            return
        statistic, cut = best[1]
        above = x[rows, statistic] > cut
        split(rows[~above], (*path, (statistic, False, cut)), left - 1)
        split(rows[above], (*path, (statistic, True, cut)), left - 1)

    split(np.arange(len(x)), (), depth)
    return rules, step


def fit_rules(
    x: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3, penalty: float = 0.0008
) -> RuleEnsemble:
    """Grow trees, take their paths as rules and fit sparse logistic weights.

    Without rows, or with one label only, the ensemble has no rules and
    scores the (smoothed) share of label 1.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    intercept = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return RuleEnsemble(intercept=intercept)
    cuts = [np.unique(np.quantile(column, np.linspace(0.01, 0.99, 64), method="lower")) for column in x.T]
    total, found = np.full(len(x), intercept), {}
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        rules, step = _grow(x, cuts, labels - p, p * (1 - p), depth)
        total += rate * np.clip(step, -4, 4)
        for rule in rules:
            found.setdefault(Rule(tuple(sorted(rule.conditions))), None)
    rules = list(found)
    r = np.stack([rule.holds(x) for rule in rules], axis=1).astype(np.float32)
    weights, bias = _lasso_logistic(r, labels.astype(np.float32), penalty, intercept)
    kept = np.flatnonzero(weights)
    return RuleEnsemble([rules[k] for k in kept], weights[kept].astype(float), float(bias))


def _lasso_logistic(r: np.ndarray, y: np.ndarray, penalty: float, bias: float, steps: int = 600):
    """Accelerated proximal gradient for logistic loss with an L1 penalty."""
    scale = 4.0 / (np.linalg.norm(r.astype(float).T @ r / len(r), 2) + 1)
    w = v = np.zeros(r.shape[1], dtype=np.float32)
    b = c = bias
    t = 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(r @ v + c))) - y
        moved = v - scale * (r.T @ error) / len(r)
        w_next = np.sign(moved) * np.maximum(np.abs(moved) - scale * penalty, 0)
        b_next = c - scale * float(error.mean())
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        v, c = w_next + (t - 1) / t_next * (w_next - w), b_next + (t - 1) / t_next * (b_next - b)
        w, b, t = w_next, b_next, t_next
    return w, b


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> RuleEnsemble:
    """Learn from at most ``sample_rows`` labelled documents outside the held-out fold.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``quality``.
    Only the statistics of the sample reach the driver.
    """
    sample = labelled_sample(labels, "quality", sample_rows)
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = with_statistics(chosen).select("doc_id", "label", "statistics.*").toPandas()
    rows = rows.sort_values(["doc_id", *STATISTICS])
    return fit_rules(rows[list(STATISTICS)].to_numpy(float), rows["label"].to_numpy(float))


def score_texts(docs: DataFrame, model: RuleEnsemble, text: str = "text", into: str = "score") -> DataFrame:
    """Add each whole text's quality between 0 and 1 as column ``into``; NULL counts as empty."""
    # The partition's number isn't used. It keeps Spark from moving a filter on the score below
    # the statistics, where each rule would compute its own again from the text.
    fixed = F.struct("__statistics.*", F.spark_partition_id().alias("partition"))
    rows = with_statistics(docs, text, "__statistics").withColumn("__statistics", fixed)
    return rows.withColumn(into, model.column("__statistics")).drop("__statistics")
