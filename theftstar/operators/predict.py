"""Predicting a report's manufacturer from its title.

The model is learned from accepted reports, whose manufacturer is known: for
every title prefix of whole words (a leading model year dropped,
normalised like catalogue names), the manufacturer most often behind it.
A title is predicted from its longest prefix the model knows; support and
confidence tell weak predictions from strong ones. Learning is a
grouped count, combined inside each task before the shuffle; prediction is
an equi-join on the prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from theftstar.functions.text import normalise_name, title_tokens
from theftstar.operators.joins import lookup_join


def _prefixes(frame: DataFrame) -> DataFrame:
    tokens = title_tokens(F.col("title"))["tokens"]
    prefixes = F.transform(F.sequence(F.lit(1), F.greatest(F.size(tokens), F.lit(1))),
                           lambda n: F.struct(n.alias("n"), normalise_name(
                               F.array_join(F.slice(tokens, 1, n), " ")).alias("prefix")))
    usable = F.filter(prefixes, lambda p: (F.size(tokens) > 0) & (p["prefix"] != ""))
    return frame.select("*", F.explode(usable).alias("_p")).select(
        "*", F.col("_p.n").alias("prefix_tokens"), F.col("_p.prefix").alias("prefix")).drop("_p")


def learn_title_model(reports: DataFrame) -> DataFrame:
    """Per title prefix: the most frequent manufacturer, its support and confidence.

    Each report counts once per distinct prefix text (padding can make two
    word counts give the same text).
    """
    tokens = title_tokens(F.col("title"))["tokens"]
    prefix_texts = F.array_distinct(F.filter(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(tokens), F.lit(1))),
        lambda n: normalise_name(F.array_join(F.slice(tokens, 1, n), " "))),
        lambda p: (F.size(tokens) > 0) & (p != "")))
    counted = (reports.select("manufacturer_name", F.explode(prefix_texts).alias("prefix"))
               .groupBy("prefix", "manufacturer_name")
               .agg(F.count(F.lit(1)).alias("n")))
    best = counted.groupBy("prefix").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), "manufacturer_name")).alias("b"),
        F.sum("n").alias("support"))
    return best.select(
        "prefix", F.col("b.manufacturer_name").alias("predicted_manufacturer"),
        "support", (-F.col("b.neg") / F.col("support")).alias("confidence"))


def predict_manufacturer(rows: DataFrame, model: DataFrame, key: list[str]) -> DataFrame:
    """For each row (by ``key``), the prediction of its longest known title prefix."""
    tried = _prefixes(rows.select(*key, "title"))
    matched = lookup_join(tried, model, "prefix", "inner")
    best = matched.groupBy(*key).agg(F.max(F.struct(
        "prefix_tokens", "predicted_manufacturer", "prefix", "support", "confidence")).alias("b"))
    return rows.select(*key, "title").join(best, key, "left").select(
        *key, "title", F.col("b.predicted_manufacturer").alias("predicted_manufacturer"),
        F.col("b.prefix").alias("prefix"), F.col("b.prefix_tokens").alias("prefix_tokens"),
        F.col("b.support").alias("support"), F.col("b.confidence").alias("confidence"))


def holdout_split(reports: DataFrame, folds: int = 5, seed: int = 7):
    """A repeatable split by a hash of the report key: (training, held out)."""
    fold = F.pmod(F.xxhash64(F.lit(seed), "title", "occurred_at"), F.lit(folds))
    return reports.where(fold != 0), reports.where(fold == 0)


def holdout_accuracy(reports: DataFrame) -> DataFrame:
    """One row: held-out reports, how many got a prediction, and how many were right."""
    train, test = holdout_split(reports)
    predicted = predict_manufacturer(test.select("title", "occurred_at", "manufacturer_name"),
                                     learn_title_model(train), ["title", "occurred_at"])
    scored = predicted.join(test.select("title", "occurred_at", "manufacturer_name"),
                            ["title", "occurred_at"])
    return scored.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.count("predicted_manufacturer").alias("predicted"),
        F.count(F.when(F.col("predicted_manufacturer") == F.col("manufacturer_name"), 1))
        .alias("correct"))
