"""Find sampling rates for documents so that domains reach target shares of the tokens.

A document need not belong to one domain. A naive Bayes classifier over word endings and
repeated words, learned from labelled documents, gives each document a posterior over the domains. The
rates r then solve a least-squares problem under r >= 0: the expected tokens of each
domain, sum of r * tokens * posterior, should equal the target. Each step of projected
gradient descent needs only one total per domain from all documents. A document's rate is a
function of its own posterior and the steps taken, so no rates are stored between steps.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from theftstar.session import work_folder

#: At most this many labelled documents, chosen by a hash of their id, teach the classifier.
TRAINING_ROWS = 8000

#: Word endings are told apart by their hashes, as numbers below this.
SLOTS = 4096

#: Words repeat what other words say; a document weighs as much as this many independent ones.
EVIDENCE = 20

STEPS = 60
TOLERANCE = 1e-4


def occurrences(text: Column, part: str) -> Column:
    """How often a short string stands in a text."""
    missing = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(part), F.lit("")))
    return missing / len(part.encode())


def token_count(text: Column) -> Column:
    """Tokens of a text, taken as one more than its spaces and line ends; none if it is empty."""
    return F.when(F.octet_length(text) > 0, occurrences(text, " ") + occurrences(text, "\n") + 1).otherwise(0.0)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " "), "")


def word_slots(words: str) -> Column:
    """The number of each word's ending, its last three characters; SLOTS for a word that repeats the one before.

    ``words`` names a column, so that the words are split only once.
    """
    return F.transform(words, lambda word, i: F.when(word == F.get(F.col(words), i - 1), SLOTS).otherwise(
        F.pmod(F.hash(F.right(word, F.lit(3))), F.lit(SLOTS))))


class DomainClassifier:
    """Log priors of the domains, and log frequencies of all word numbers in each."""

    def __init__(self, domains: list[str], priors: list[float], logs: list[list[float]]):
        self.domains, self.priors, self.logs = domains, priors, logs

    def posteriors(self, slots: Column, tokens: Column) -> list[Column]:
        """The log of each domain's posterior, up to a constant, from an array of word numbers."""
        weight = F.least(F.lit(1.0), EVIDENCE / F.greatest(tokens, F.lit(1.0)))
        odds = []
        for prior, logs in zip(self.priors, self.logs):
            table = F.from_json(F.lit(json.dumps(logs)), "array<double>")
            odds.append(prior + weight * F.aggregate(slots, F.lit(0.0), lambda a, slot: a + F.get(table, slot)))
        return odds


def learn_domains(docs: DataFrame, labelled: DataFrame, rows: int = TRAINING_ROWS) -> DomainClassifier:
    """Learn from documents (doc_id, text) and their domains (doc_id, domain); nulls are ignored."""
    chosen = (labelled.filter("doc_id is not null and domain is not null").groupBy("doc_id").agg(F.min("domain").alias("domain"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    docs_of = {r.domain: r["count"] for r in sample.groupBy("domain").count().collect()}
    counts = sample.select("domain", words_of(F.col("text")).alias("_words")).select(
        "domain", F.explode(word_slots("_words")).alias("slot")).groupBy("domain", "slot").count().collect()
    domains = sorted(docs_of)
    found = {d: [0.5] * (SLOTS + 1) for d in domains}
    for row in counts:
        found[row.domain][row.slot] += row["count"]
    totals = {d: sum(found[d]) for d in domains}
    logs = [[math.log(x / totals[d]) for x in found[d]] for d in domains]
    return DomainClassifier(domains, [math.log(docs_of[d]) for d in domains], logs)


class Mixture:
    """A fitted classifier and the steps that turn a posterior into a rate."""

    def __init__(self, classifier: DomainClassifier):
        self.classifier, self.steps = classifier, []

    def memberships(self, docs: DataFrame, into: str) -> DataFrame:
        """The rows of docs with a struct added: tokens, and p, the posterior in the classifier's order."""
        kept = F.struct(*(c for c in docs.columns if c != into)).alias("_row")
        text = F.coalesce("text", F.lit(""))
        counted = docs.select(kept, token_count(text).alias("_tokens"), words_of(text).alias("_words"))
        counted = counted.select("_row", "_tokens", word_slots("_words").alias("_slots"))
        logs = counted.select("_row", "_tokens", F.array(*self.classifier.posteriors(F.col("_slots"), F.col("_tokens"))).alias("_logs"))
        odds = logs.select("_row", "_tokens", F.transform("_logs", lambda x: F.exp(x - F.array_max("_logs"))).alias("_odds"))
        total = F.aggregate("_odds", F.lit(0.0), lambda a, x: a + x)
        return odds.select("_row.*", F.struct(F.col("_tokens").alias("tokens"), F.transform(
            "_odds", lambda x: x / total).alias("p")).alias(into))

    def rate(self, posterior: Column) -> Column:
        """The rate that the steps so far give to a document."""
        rate = F.lit(1.0)
        for step in self.steps:
            rate = F.greatest(rate - sum((posterior[d] * x for d, x in enumerate(step)), F.lit(0.0)), F.lit(0.0))
        return rate

    def apply(self, docs: DataFrame, into: str = "mixture") -> DataFrame:
        """The rows of docs with a struct added: tokens, p and rate, the expected number of copies to draw."""
        found = self.memberships(docs, into)
        return found.withColumn(into, F.col(into).withField("rate", self.rate(F.col(into)["p"])))


def fit(spark: SparkSession, docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> Mixture:
    """Fit rates to target shares of the corpus's tokens, by domain.

    Shares are scaled to a sum of one over the domains that the labelled documents know; a
    domain without a target gets none. Texts that are null or empty have no tokens; like any
    other document they get the rate of their posterior, which is then the prior. Without
    labelled documents or tokens every rate is one.
    """
    mixture = Mixture(learn_domains(docs, labelled))
    domains = mixture.classifier.domains
    wanted = [targets.get(d, 0.0) for d in domains]
    if not domains or not sum(wanted):
        mixture.classifier = mixture.classifier if domains else DomainClassifier(["all"], [0.0], [[0.0] * (SLOTS + 1)])
        return mixture
    path = work_folder(spark, "mixture")
    mixture.memberships(docs.select("text"), "m").select("m.*").write.parquet(path)
    weights = spark.read.schema("tokens double, p array<double>").parquet(path)
    at_first = None
    for _ in range(STEPS):
        part = F.col("tokens") * mixture.rate(F.col("p"))
        sums = weights.agg(*(F.sum(part * F.col("p")[d]) for d in range(len(domains)))).first()
        now = [x or 0.0 for x in sums]
        at_first = at_first or now
        total = sum(at_first)
        gaps = [x - total * w / sum(wanted) for x, w in zip(now, wanted)]
        if max(map(abs, gaps)) <= TOLERANCE * total:
            break
        mixture.steps.append([gap / max(first, TOLERANCE * total) for gap, first in zip(gaps, at_first)])
    return mixture
