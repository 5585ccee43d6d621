"""Score texts for toxicity with boosted trees over a few dense features.

The lexicon is learned: for whole words and for their beginnings, labelled texts give
the odds of a toxic label, less two standard errors. Words count by their best such
weight. A labelled text never counts towards the weights of its own words, so the trees
see training texts as they will see new ones. An isotonic regression on texts that
the trees have not seen turns their output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from theftstar.llm.textbytes import LOWER, SpanHasher, scramble, text_runs, word_spans
from theftstar.session import work_folder

#: At most this many labelled texts, chosen by a hash of their id, are learned from.
TRAINING_ROWS = 24_000

#: Term lengths in bytes: beginnings of words, and whole words.
BEGINNINGS = (4, 5, 6, 1 << 30)

#: Features count words whose weight reaches each of these levels.
LEVELS = (1.0, 2.0, 3.0, 4.0)

#: Words for the person spoken to, in English, German, French and Spanish.
SECOND_PERSON = """you your yours yourself u ur du dich dir dein deine deiner ihr euch euer
tu te toi ton ta tes vous votre vos tú ti tuyo usted ustedes vosotros vuestro""".split()

#: Words this close to such a word, before or after, are aimed at a person.
NEAR = 5

IS_WORD = np.zeros(256, bool)
IS_WORD[65:91] = IS_WORD[97:123] = IS_WORD[128:] = True
IS_UPPER = np.zeros(256, bool)
IS_UPPER[65:91] = True
IS_MARK = np.zeros(256, bool)
IS_MARK[33:48] = IS_MARK[58:65] = IS_MARK[91:97] = IS_MARK[123:127] = True
#: Digits and signs that stand in for letters inside a word.
IS_DISGUISE = np.zeros(256, bool)
IS_DISGUISE[list(b"0134579@$*#!|+")] = True

TOXIC, CLEAN, UNKNOWN = 1, 0, -1


def _terms(hasher: SpanHasher, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A row of term hashes for each word; words shorter than a beginning repeat the whole word."""
    cut = [np.minimum(ends, starts + n) for n in BEGINNINGS]
    return np.stack([hasher.spans(starts, end) ^ scramble((end < ends).astype(np.uint64)) for end in cut], axis=1)


_second = b" ".join(w.encode() for w in SECOND_PERSON)
_spans = word_spans(np.frombuffer(_second, np.uint8), np.array([0, len(_second)]), IS_WORD)
_SECOND_HASHES = np.sort(_terms(SpanHasher(np.frombuffer(_second, np.uint8)), *_spans[:2])[:, -1])


class Lexicon:
    """How many toxic and clean labelled texts hold each term that any toxic one holds."""

    def __init__(self, terms: np.ndarray, toxic: np.ndarray, clean: np.ndarray, totals: tuple[int, int]):
        order = np.argsort(terms)
        self.terms, self.toxic, self.clean, self.totals = terms[order], toxic[order], clean[order], totals

    def weights(self, terms: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The best weight of each row of terms; the text's own label is taken out of the counts."""
        if not len(self.terms):
            return np.zeros(len(terms))
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        labels = labels[:, None]
        toxic = np.maximum(self.toxic[at] - (labels == TOXIC), 0)
        clean = np.maximum(self.clean[at] - (labels == CLEAN), 0)
        all_toxic = self.totals[0] - (labels == TOXIC)
        all_clean = self.totals[1] - (labels == CLEAN)
        odds = np.log((toxic + .5) / (all_toxic + 1)) - np.log((clean + .5) / (all_clean + 1))
        sure = odds - 2 * np.sqrt(1 / (toxic + .5) + 1 / (clean + .5))
        return np.where(self.terms[at] == terms, sure, 0).max(axis=1, initial=0)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of each labelled text."""
    for batch in batches:
        labels, base = batch.column(1).to_numpy(), 0
        for data, offsets in text_runs(batch.column(0)):
            data = LOWER[data]
            starts, ends, rows = word_spans(data, offsets, IS_WORD)
            terms = _terms(SpanHasher(data), starts, ends)
            pairs = np.unique(np.stack([np.repeat(rows, terms.shape[1]).astype(np.uint64), terms.ravel()]), axis=1)
            toxic = labels[base + pairs[0].astype(np.int64)]
            terms, places = np.unique(pairs[1], return_inverse=True)
            counts = [np.bincount(places, toxic == kind, minlength=len(terms)).astype(np.int64) for kind in (TOXIC, CLEAN)]
            yield pa.record_batch([pa.array(terms.view(np.int64)), *map(pa.array, counts)], ["term", "toxic", "clean"])
            base += len(offsets) - 1


def learn_lexicon(training: DataFrame) -> Lexicon:
    """Counts over a bounded table of training rows (text, toxic)."""
    counts = training.select("text", "toxic").mapInArrow(_term_counts, "term long, toxic long, clean long")
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    rows = counts.filter("toxic > 1").toArrow()
    totals = training.agg(F.count_if(F.col("toxic") == TOXIC), F.count_if(F.col("toxic") == CLEAN)).first()
    return Lexicon(rows["term"].to_numpy().view(np.uint64), rows["toxic"].to_numpy(), rows["clean"].to_numpy(), tuple(totals))


def text_features(data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    """A row of features for each text of a run; texts without words have zeros."""
    size = len(offsets) - 1
    lower = LOWER[data]
    starts, ends, rows = word_spans(data, offsets, IS_WORD)
    terms = _terms(SpanHasher(lower), starts, ends)
    weights = lexicon.weights(terms, labels[rows])
    n_words = np.bincount(rows, minlength=size)
    n_bytes = np.diff(offsets)
    words, chars = np.maximum(n_words, 1), np.maximum(n_bytes, 1)
    per_row = lambda x: np.bincount(rows, x, minlength=size)
    sums = lambda mask: np.diff(np.r_[0, np.cumsum(mask)][offsets])
    out = [np.log1p(n_words)]
    for level in LEVELS:
        hits = per_row(weights >= level)
        out += [hits, hits / words]
    best = np.zeros(size)
    np.maximum.at(best, rows, weights)
    out += [best, per_row(weights) / words]
    second = np.flatnonzero(np.isin(terms[:, -1], _SECOND_HASHES))
    aimed = np.zeros(len(starts), bool)
    for step in range(-NEAR, NEAR + 1):
        at = second + step
        held = (at >= 0) & (at < len(starts))
        at = at[held]
        aimed[at[rows[at] == rows[second[held]]]] = True
    out += [per_row(aimed & (weights >= LEVELS[1])) / words]
    upper = np.r_[0, np.cumsum(IS_UPPER[data])]
    shouted = (upper[ends] - upper[starts] == ends - starts) & (ends - starts > 1)
    marks = IS_MARK[data]
    inner = np.zeros(len(data), bool)
    letters = IS_WORD[data]
    inner[1:-1] = IS_DISGUISE[data[1:-1]] & letters[:-2] & letters[2:]
    double = np.zeros(len(data), bool)
    double[1:] = marks[1:] & (data[1:] == data[:-1])
    out += [sums(IS_UPPER[data]) / chars, per_row(shouted) / words, sums(marks) / chars, sums(double) / chars,
            sums(inner) / words]
    return np.stack(out, axis=1).astype(np.float64)


def _features(texts: pa.Array, labels: pa.Array, lexicon: Lexicon) -> pa.Array:
    labels, out, base = labels.to_numpy(zero_copy_only=False), [], 0
    for data, offsets in text_runs(texts):
        n = len(offsets) - 1
        out.append(text_features(data, offsets, labels[base:base + n], lexicon))
        base += n
    table = np.concatenate(out) if out else np.zeros((0, 1))
    return pa.ListArray.from_arrays(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1], pa.array(table.ravel()))


def training_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Up to ``rows`` labelled texts with their label, 1 or 0, and the part each serves: 3 in 4 fit the trees."""
    chosen = (labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("text", F.col("toxic").cast("int"), (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) > 0).alias("fits")))


class ToxicityModel:
    """A fitted lexicon, trees and calibration."""

    def __init__(self, spark: SparkSession, lexicon: Lexicon):
        self.lexicon = spark.sparkContext.broadcast(lexicon)
        self.stages: PipelineModel | None = None
        self.share = lexicon.totals[0] / max(sum(lexicon.totals), 1)

    def features(self, text: str, label: Column) -> Column:
        lexicon = self.lexicon
        return F.arrow_udf(lambda t, y: _features(t, y, lexicon.value), "array<double>").asNondeterministic()(text, label)

    def score(self, docs: DataFrame, into: str = "score") -> DataFrame:
        """The rows of docs with their probability of a toxic label; a column of that name is replaced.

        Texts stand in the column ``text``; null and empty ones are scored like a text without words.
        """
        kept = [c for c in docs.columns if c != into]
        if self.stages is None:
            return docs.select(*kept, F.lit(self.share).alias(into))
        rows = docs.select(F.struct(*kept).alias("_row"), array_to_vector(self.features("text", F.lit(UNKNOWN))).alias("_features"))
        return self.stages.transform(rows).select("_row.*", F.least(F.greatest("_calibrated", F.lit(0.0)), F.lit(1.0)).alias(into))


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from documents (doc_id, text) and their labels (doc_id, toxic).

    Labels other than 0 and 1 are ignored; an id with both counts as toxic. If a label is
    missing among the training texts, every text gets the share of toxic ones, or zero.
    """
    path = work_folder(spark, "toxicity")
    training_sample(docs, labels, rows).write.parquet(f"{path}/texts")
    training = spark.read.parquet(f"{path}/texts")
    model = ToxicityModel(spark, learn_lexicon(training))
    if training.select("fits", "toxic").distinct().count() < 4:
        return model
    learned = training.select(model.features("text", F.col("toxic")).alias("_features"), F.col("toxic").cast("double"), "fits")
    learned.write.parquet(f"{path}/features")
    learned = spark.read.parquet(f"{path}/features").withColumn("_features", array_to_vector("_features")).coalesce(4)
    trees = GBTClassifier(featuresCol="_features", labelCol="toxic", predictionCol="_class", maxIter=20, maxDepth=3,
                          stepSize=0.3, seed=7).setRawPredictionCol("_raw").setProbabilityCol("_odds").fit(learned.filter("fits"))
    unseen = trees.transform(learned.filter("not fits"))
    steps = IsotonicRegression(featuresCol="_odds", featureIndex=1, labelCol="toxic", predictionCol="_calibrated").fit(unseen)
    model.stages = PipelineModel([trees, steps])
    return model
