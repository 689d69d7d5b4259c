"""Quality scores from gradient-boosted trees over document statistics.

The trees are grown by Spark's histogram-based GBTClassifier on a bounded
sample of labelled documents, then flattened into arrays (feature, threshold,
children, value) that numpy walks for a whole Arrow batch at once.  Scores
depend on the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.batches import by_bytes
from rentlake.llm.statistics import text_statistics
from rentlake.session import scratch_path

FEATURES = (
    "log_words", "word_length", "capitals", "symbols", "pipes", "shouts", "stops", "digits", "accents",
    "words_a_line", "repeated_lines", "repeated_words", "new_words", "twin_words",
)


def document_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; an empty text has zeros."""
    s = text_statistics(texts)
    words, chars, lines = (np.maximum(s[name], 1) for name in ("n_words", "word_chars", "n_lines"))
    plain = s["n_capitals"] + s["n_symbols"] + s["n_shouts"] + s["n_stops"] + s["n_digits"]
    columns = [
        np.log1p(s["n_words"]), s["word_chars"] / words, s["n_capitals"] / chars, s["n_symbols"] / words,
        s["n_pipes"] / words, s["n_shouts"] / words, s["n_stops"] / words, s["n_digits"] / chars, plain / chars,
        np.log1p(s["n_words"] / lines), s["n_dup_lines"] / lines, s["n_repeat_words"] / words,
        s["n_new_words"] / words, s["n_twin_words"] / words,
    ]
    return np.column_stack(columns)


class FlatTrees:
    """All trees as arrays of one shape (tree, node); a leaf is its own child."""

    def __init__(self, trees: list[list[tuple[int, float, int, int, float]]], weights: list[float]):
        width = max(map(len, trees), default=1)
        shape = (len(trees), width)
        self.feature, self.left, self.right = (np.zeros(shape, np.int32) for _ in range(3))
        self.threshold, self.value = np.zeros(shape), np.zeros(shape)
        for t, nodes in enumerate(trees):
            for n, (feature, threshold, left, right, value) in enumerate(nodes):
                self.feature[t, n], self.threshold[t, n], self.value[t, n] = feature, threshold, value * weights[t]
                self.left[t, n], self.right[t, n] = left, right

    @classmethod
    def of(cls, model) -> FlatTrees:
        """Flatten a fitted GBTClassificationModel, nodes in depth-first order."""

        def flat(node, nodes: list) -> int:
            place = len(nodes)
            nodes.append((0, 0.0, place, place, node.prediction()))
            if node.subtreeDepth():
                split = node.split()
                left = flat(node.leftChild(), nodes)
                right = flat(node.rightChild(), nodes)
                nodes[place] = (split.featureIndex(), split.threshold(), left, right, 0.0)
            return place

        trees = []
        for tree in model.trees:
            flat(tree._java_obj.rootNode(), nodes := [])
            trees.append(nodes)
        return cls(trees, list(model.treeWeights))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        every, total = np.arange(len(rows)), np.zeros(len(rows))
        for t in range(len(self.feature)):
            node = np.zeros(len(rows), np.int32)
            while True:
                low = rows[every, self.feature[t, node]] <= self.threshold[t, node]
                step = np.where(low, self.left[t, node], self.right[t, node])
                if (step == node).all():
                    break
                node = step
            total += self.value[t, node]
        return 1 / (1 + np.exp(-2 * total))


def train(examples: DataFrame, max_rows: int = 100_000, trees: int = 20, depth: int = 4) -> FlatTrees:
    """Fit on ``features`` (array) and ``quality`` (0 or 1).

    At most about ``max_rows`` examples are used, drawn by a hash of their
    ``doc_id``, so the fit costs the same on any corpus.  Without examples
    every score is 0.5.
    """
    total = examples.count()
    if not total:
        return FlatTrees([], [])
    if total > max_rows:
        share = int(max_rows / total * 1_000_000)
        examples = examples.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    rows = examples.select(array_to_vector("features").alias("features"), F.col("quality").cast("double").alias("label"))
    booster = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=64, stepSize=0.3, seed=7, minInstancesPerNode=5)
    return FlatTrees.of(booster.fit(rows.coalesce(8)))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text.

    Labels are learned only from documents outside the held-out third
    (crc32 of the id modulo 3 is 1).  ``docs`` needs ``doc_id`` and ``text``;
    other columns are ignored.  NULL and empty texts are scored as texts
    without words; a NULL ``doc_id`` is never learned from.  Repeated
    rows are scored each.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            rows = document_features(batch.column("text"))
            features = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), features], ["doc_id", "features"])

    spark = docs.sparkSession
    path = scratch_path(spark, "features")
    schema = "doc_id long, features array<double>"
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts.mapInArrow(measure, schema).write.parquet(path)
    measured = spark.read.schema(schema).parquet(path)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    model = train(measured.where(~held_out).join(known, "doc_id"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            scores = pa.array(model.scores(rows))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    scored = measured.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with a score of at least 0.5, with their columns.

    Of rows that repeat an id all stay if one is good.
    """
    good = score_quality(docs, labels).where("predicted = 1").select(F.col("doc_id").alias("_good")).distinct()
    return docs.join(good, docs["doc_id"].cast("long").eqNullSafe(F.col("_good")), "left_semi")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
