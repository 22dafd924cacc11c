"""Toxicity by a chain of linear classifiers over words and word beginnings.

Terms are whole words and their first bytes, so inflected forms of a stem
count together. Those that mark toxic documents are chosen by counting
documents of a labelled sample. The chain predicts one category after the
other; each model sees the terms of a document and the probabilities of the
categories before. In training these come from models that have not seen the
document, as they will later.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.llm.blocks import slices
from sensorspark.llm.labelled import FOLDS, fit_logistic, fold_of, held_out, labelled_sample, sigmoid
from sensorspark.llm.text_bytes import Powers, Words, find_words
from sensorspark.sources.sinks import Workspace
from sensorspark.sources.tables import table_path

#: Bytes of a word's beginning that are a term; 0 is the whole word.
BEGINNINGS = (4, 5, 6, 7, 8, 0)
#: The categories in the order of the chain.
CATEGORIES = ("severe", "toxic")
#: From this probability on a document counts as toxic.
REJECT = 0.3


def _terms(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of one size, and the position of their words."""
    long = np.flatnonzero(words.ends - words.starts > size) if size else np.arange(len(words.starts))
    return words.hashes(words.starts[long], words.starts[long] + size if size else words.ends[long]), long


class TermFinder:
    """Finds the documents of a slice that hold given terms."""

    def __init__(self, terms: np.ndarray):
        self.order = np.argsort(terms)
        self.terms = terms[self.order]
        self.may_be = np.zeros(1 << 16, bool)
        self.may_be[terms & np.uint64(0xFFFF)] = True

    def __call__(self, words: Words, texts: int) -> np.ndarray:
        """A row per text, a column per term: 1 where the text has the term."""
        out = np.zeros((texts, len(self.terms)))
        for size in BEGINNINGS if len(self.terms) else ():
            hashes, at = _terms(words, size)
            hit = np.flatnonzero(self.may_be[hashes & np.uint64(0xFFFF)])
            place = np.minimum(np.searchsorted(self.terms, hashes[hit]), len(self.terms) - 1)
            true = self.terms[place] == hashes[hit]
            text = np.searchsorted(words.first, at[hit[true]], side="right") - 1
            out[text, self.order[place[true]]] = 1
        return out


@dataclass
class Chain:
    """Terms, and weights and intercept of each category's model."""

    terms: np.ndarray
    models: list[tuple[np.ndarray, float]]

    def probabilities(self, found: np.ndarray) -> np.ndarray:
        out = np.zeros((len(found), 0))
        for weights, intercept in self.models:
            out = np.column_stack([out, sigmoid(np.column_stack([found, out]) @ weights + intercept)])
        return out


def choose_terms(sample: DataFrame, most: int) -> np.ndarray:
    """The ``most`` terms that tell toxic documents from others best, by the
    likelihood ratio of their document counts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for part in slices(batches, "text"):
            words, label = find_words(part.column("text"), powers), part.column("label").to_numpy()
            found = [_terms(words, size) for size in BEGINNINGS]
            text = np.searchsorted(words.first, np.concatenate([at for _, at in found]), side="right") - 1
            pairs = np.unique(np.rec.fromarrays([np.concatenate([h for h, _ in found]), text], names="term,text"))
            term, at = np.unique(pairs.term, return_inverse=True)
            toxic = np.bincount(at, label[pairs.text], len(term)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(toxic), pa.array(np.bincount(at, minlength=len(term)) - toxic)], ["term", "toxic", "clean"])

    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(totals) < 2:
        return np.zeros(0, np.uint64)
    counts = sample.select("text", "label").mapInArrow(count, "term long, toxic long, clean long")
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).filter("toxic >= 2")
    share = (F.col("toxic") + F.col("clean")) / F.lit(totals[0] + totals[1])
    part = lambda n, of: F.when(n > 0, n * F.log(n / (share * of))).otherwise(0)
    gain = part(F.col("toxic"), totals[1]) + part(F.col("clean"), totals[0])
    marks = counts.filter(F.col("toxic") * totals[0] > F.col("clean") * totals[1])
    best = marks.select("term", gain.alias("gain")).orderBy(F.desc("gain"), "term").limit(most)
    return np.array([r["term"] for r in best.collect()], np.int64).view(np.uint64)


def fit_chain(sample: DataFrame, terms: int = 400) -> Chain:
    """Fits the chain on ``sample(text, label)``, a written table of bounded
    size. ``severe`` documents are toxic ones with more marking terms than the
    median of the toxic ones; they are predicted first, and the model for toxic
    documents uses that. Without labelled documents of both classes nothing
    tells toxic documents from others, and none has a probability above 0."""
    finder = TermFinder(choose_terms(sample, terms))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for part in slices(batches, "text"):
            found = finder(find_words(part.column("text"), powers), part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), pa.array([np.flatnonzero(r) for r in found], pa.list_(pa.int64()))], ["doc_id", "label", "found"])

    rows = sample.select("doc_id", "text", "label").mapInArrow(find, "doc_id long, label int, found array<long>").toPandas().sort_values("doc_id")
    x, y = np.zeros((len(rows), len(finder.terms))), rows["label"].to_numpy(float)
    for i, found in enumerate(rows["found"]):
        x[i, np.asarray(found, int)] = 1
    if len(np.unique(y)) < 2:
        return Chain(np.zeros(0, np.uint64), [(np.zeros(n), -np.inf) for n in range(len(CATEGORIES))])
    amount = x.sum(axis=1)
    severe = (y == 1) & (amount > np.median(amount[y == 1]))
    models, fold = [], fold_of(len(rows))
    for target in (severe.astype(float), y):
        models.append(fit_logistic(x, target))
        unseen = np.zeros(len(rows))
        for k in range(FOLDS):
            weights, intercept = fit_logistic(x[fold != k], target[fold != k])
            unseen[fold == k] = sigmoid(x[fold == k] @ weights + intercept)
        x = np.column_stack([x, unseen])
    terms_in_order = np.empty_like(finder.terms)
    terms_in_order[finder.order] = finder.terms
    return Chain(terms_in_order, models)


def score_toxicity(documents: DataFrame, chain: Chain) -> DataFrame:
    """Adds the probabilities ``toxic`` and ``severe`` to ``documents``; input
    columns of these names are replaced. A null text is an empty one."""
    documents = documents.drop(*CATEGORIES)
    names = documents.columns

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, finder = Powers(), TermFinder(chain.terms)
        for part in slices(batches, "text"):
            found = chain.probabilities(finder(find_words(part.column("text"), powers), part.num_rows))
            yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(np.ascontiguousarray(c)) for c in found.T)], [*names, *CATEGORIES])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields)
    return documents.mapInArrow(score, schema + "".join(f", {c} double" for c in CATEGORIES))


def learned_chain(documents: DataFrame, labels: DataFrame, per_class: int = 3000) -> Chain:
    """A chain fitted on up to ``per_class`` toxic and as many other documents."""
    ws = Workspace(documents.sparkSession)
    return fit_chain(ws.materialize("sample", labelled_sample(documents, labels, "toxic", per_class)))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every whole text of ``documents``: ``doc_id, held_out,
    score, predicted`` and the probability ``severe``. ``predicted`` is 1 from
    a score of ``REJECT`` on."""
    documents, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    scored = score_toxicity(documents.select("doc_id", "text"), learned_chain(documents, labels))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxic").alias("score"), (F.col("toxic") >= REJECT).cast("int").alias("predicted"), "severe")
