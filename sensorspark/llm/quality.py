"""Text quality by a sparse ensemble of rules.

Small decision trees over statistics of a text give rules: the conditions on
the way to each node. A lasso logistic regression keeps the few rules that
matter and weights them. The result is one Spark column expression over the
statistics, which can be read, stored and pushed around like any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.llm.blocks import slices
from sensorspark.llm.labelled import fit_lasso_logistic, held_out, labelled_sample
from sensorspark.llm.text_bytes import Powers, find_words
from sensorspark.sources.sinks import Workspace
from sensorspark.sources.tables import table_path

#: Shares are per byte of the text, or per word where the name says so.
STATISTICS = (
    "n_words", "word_bytes", "longest_word", "upper", "digits", "sentence_marks", "other_marks", "lines", "spaces",
    "distinct_words", "repeated_next_words", "words_with_marks", "words_upper",
)

#: From this score on a document counts as good.
ACCEPT = 0.3

#: A condition: statistic, whether its value is above the bound, and the bound.
Condition = tuple[str, bool, float]


def text_statistics(column: pa.Array, powers: Powers) -> np.ndarray:
    """A row of ``STATISTICS`` per text; all are 0 for an empty one."""
    words = find_words(column, powers)
    data, offsets, first = words.data, words.offsets, words.first
    size, count = np.maximum(1, np.diff(offsets)), np.maximum(1, np.diff(first))
    per_text = lambda hits, cuts: np.diff(np.concatenate([[0], np.cumsum(hits)])[cuts])
    upper, digit = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
    lower, ends = (data >= 97) & (data <= 122), np.isin(data, np.frombuffer(b".,;:?'\"-()", np.uint8))
    marks = (data > 32) & (data < 127) & ~(upper | digit | lower | ends)
    hashes, lengths = words.hashes(), words.ends - words.starts
    text = np.repeat(np.arange(len(column)), np.diff(first))
    order = np.lexsort((hashes, text))
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    within = lambda hits: (lambda s: s[words.ends] - s[words.starts])(np.concatenate([[0], np.cumsum(hits)]))
    longest = np.zeros(len(column))
    np.maximum.at(longest, text, lengths)
    return np.column_stack(
        [
            np.diff(first), per_text(lengths, first) / count, longest,
            *(per_text(hits, offsets) / size for hits in (upper, digit, ends, marks, data == 10, data == 32)),
            per_text(new, first) / count, per_text(again, first) / count,
            per_text(within(marks) > 0, first) / count, per_text(within(upper) * 2 > lengths, first) / count,
        ]
    ).astype(np.float64)


def add_statistics(documents: DataFrame) -> DataFrame:
    """Adds a struct ``statistics`` to ``documents``, which hold a ``text``."""
    documents = documents.drop("statistics")
    names = documents.columns

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for part in slices(batches, "text"):
            values = [pa.array(np.ascontiguousarray(c)) for c in text_statistics(part.column("text"), powers).T]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.StructArray.from_arrays(values, list(STATISTICS))], [*names, "statistics"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields)
    return documents.mapInArrow(measure, f"{schema}, statistics struct<{', '.join(f'{s}: double' for s in STATISTICS)}>")


def _split(x: np.ndarray, y: np.ndarray, columns: np.ndarray) -> tuple[int, float] | None:
    """The column and bound that lower the Gini impurity most."""
    best, found = 1e-9, None
    base = y.mean() * (1 - y.mean()) * len(y)
    for c in columns:
        order = np.argsort(x[:, c], kind="stable")
        value, ones = x[order, c], np.cumsum(y[order])
        at = np.flatnonzero(value[1:] > value[:-1]) + 1
        at = at[(at >= 5) & (at <= len(y) - 5)]
        if len(at):
            left, right = ones[at - 1], ones[-1] - ones[at - 1]
            gain = base - left * (1 - left / at) - right * (1 - right / (len(y) - at))
            if gain.max() > best:
                best, k = gain.max(), at[gain.argmax()]
                found = int(c), float((value[k - 1] + value[k]) / 2)
    return found


def tree_rules(x: np.ndarray, y: np.ndarray, depth: int, rng: np.random.Generator, path: tuple[Condition, ...] = ()) -> Iterator[tuple[Condition, ...]]:
    """The conditions to each node of a decision tree."""
    if path:
        yield path
    if depth and len(y) >= 10 and 0 < y.mean() < 1:
        columns = rng.choice(x.shape[1], -(-x.shape[1] // 2), replace=False)
        if split := _split(x, y, columns):
            c, bound = split
            above = x[:, c] > bound
            for side in (False, True):
                rows = above == side
                yield from tree_rules(x[rows], y[rows], depth - 1, rng, (*path, (STATISTICS[c], side, bound)))


@dataclass
class RuleEnsemble:
    """Weighted conjunctions of conditions and an intercept."""

    rules: list[tuple[tuple[Condition, ...], float]]
    intercept: float

    def score(self, statistics: str = "statistics") -> Column:
        """The probability of good quality as a column expression."""
        holds = lambda s, above, bound: F.col(f"{statistics}.{s}") > bound if above else F.col(f"{statistics}.{s}") <= bound
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total += F.when(reduce(Column.__and__, (holds(*c) for c in rule)), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rows: int = 1500, penalty: float = 0.002) -> RuleEnsemble:
    """Fits the ensemble on statistics ``x`` and labels ``y``. Each tree sees
    ``rows`` rows drawn at random, and half of the columns at each node. Without
    labels of both classes nothing tells bad documents from good ones, and every
    document counts as good."""
    if len(np.unique(y)) < 2:
        return RuleEnsemble([], 4.0)
    rng, rules = np.random.default_rng(2), {}
    for _ in range(trees):
        drawn = rng.choice(len(y), min(rows, len(y)))
        rules.update(dict.fromkeys(tree_rules(x[drawn], y[drawn], depth, rng)))
    value = {s: x[:, i] for i, s in enumerate(STATISTICS)}
    holds = np.column_stack([np.logical_and.reduce([(value[s] > b) == above for s, above, b in rule]) for rule in rules])
    holds, first = np.unique(holds, axis=1, return_index=True)
    weights, intercept = fit_lasso_logistic(holds.astype(np.float64), y, penalty)
    every = list(rules)
    return RuleEnsemble([(every[i], float(w)) for i, w in zip(first, weights) if w], intercept)


def learned_rules(documents: DataFrame, labels: DataFrame, per_class: int = 4000) -> RuleEnsemble:
    """Rules fitted on up to ``per_class`` good and as many bad documents. The
    classes keep the weight they have in the sample."""
    sample = labelled_sample(documents, labels, "quality", per_class)
    rows = add_statistics(sample.select("doc_id", "text", "label")).select("doc_id", "label", "statistics.*").toPandas().sort_values("doc_id")
    return fit_rules(rows[list(STATISTICS)].to_numpy(), rows["label"].to_numpy(float))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every whole text of ``documents``: ``doc_id, held_out, score,
    predicted``. ``predicted`` is 1 from a score of ``ACCEPT`` on."""
    documents, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    rules = learned_rules(documents, labels)
    scored = add_statistics(documents.select("doc_id", "text")).select("doc_id", held_out().alias("held_out"), rules.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
