"""How quality filters interact: what each removes, in every order of applying them.

Documents that fail the same filters behave alike in every order, so only their numbers are kept:
one cell for each combination of failed filters and each part of the corpus. A walk through all
sets of filters in Gray-code order turns one filter on or off at a time. Each cell counts its
active failures, and its documents leave or return when that count leaves or reaches zero. What
a step removes is the difference of the survivors of two sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from theftstar.session import work_folder

#: Numbers kept for each cell: all documents, good ones and toxic ones.
_NUMBERS = ["n", "good", "toxic"]


def text_failures(text: str) -> dict[str, Column]:
    """When a text fails each filter that looks at it alone; words stand between ASCII white space."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_extract_all(whole, F.lit(r"[^\t-\r ]+"), F.lit(0))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(whole, "[^A-Z]+", "")) > 2 * F.length(whole),
        "D": whole.rlike("[#$%&*|]"),
    }


def survivors(cells: np.ndarray, n_filters: int) -> np.ndarray:
    """What each set of filters leaves, for cells[..., failed filters, number], by the sets as bit masks."""
    masks = np.arange(1 << n_filters)
    failures = np.zeros(1 << n_filters, np.int64)
    left = cells.sum(axis=-2)
    found = np.empty_like(cells)
    found[..., 0, :] = left
    active = 0
    for step in range(1, 1 << n_filters):
        bit = step & -step
        active ^= bit
        before = failures == 0
        failures += np.where(masks & bit, 1 if active & bit else -1, 0)
        after = failures == 0
        left = left - cells[..., before & ~after, :].sum(axis=-2) + cells[..., after & ~before, :].sum(axis=-2)
        found[..., active, :] = left
    return found


def audit_orders(cells: np.ndarray, filters: str) -> dict[str, np.ndarray]:
    """Each column of the report for all orders and steps, for cells[part, failed filters, number]."""
    left = survivors(cells, len(filters))
    every = (1 << len(filters)) - 1
    columns = {name: [] for name in ("filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "filter")}
    for order in permutations(range(len(filters))):
        active = 0
        for step, number in enumerate(order, 1):
            bit = 1 << number
            removed = left[:, active] - left[:, active | bit]
            alone = left[:, 0] - left[:, bit]
            unique = left[:, every ^ bit] - left[:, every]
            active |= bit
            for name, values in (("kept", left[:, active, 0]), ("removed", removed[:, 0]), ("redundant", alone[:, 0] - removed[:, 0]),
                                 ("unique_fails", unique[:, 0]), ("good_lost", removed[:, 1]), ("toxic_lost", removed[:, 2])):
                columns[name].append(values)
            columns["filter_order"].append("".join(filters[i] for i in order))
            columns["step"].append(step)
            columns["filter"].append(number)
    by_filter = np.array(columns.pop("filter"))
    report = {name: np.array(columns.pop(name)) for name in ("filter_order", "step")}
    report |= {name: np.array(values).T for name, values in columns.items()}
    report["shapley"] = np.stack([report["removed"][:, by_filter == f].sum(axis=1) for f in range(len(filters))], axis=1)[:, by_filter]
    return report


_REPORT = ["filter_order string", "step int", *(f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))]


def _report(batches: Iterator[pa.RecordBatch], filters: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = np.zeros((len(batch), 1 << len(filters), len(_NUMBERS)), np.int64)
        for row, own in enumerate(batch["cells"].to_pylist()):
            for cell in own:
                cells[row, cell["failed"]] = [cell[name] for name in _NUMBERS]
        for row in range(len(batch)):
            report = audit_orders(cells[row:row + 1], filters)
            size = len(report["step"])
            columns = {name: values if values.ndim == 1 else values[0] for name, values in report.items()}
            yield pa.RecordBatch.from_pydict({"part": pa.repeat(batch["part"][row], size)} | columns
                                             | {"step": columns["step"].astype(np.int32)})


def filter_interactions(spark: SparkSession, docs: DataFrame, labels: DataFrame, failures: dict[str, Column], part: str = "source") -> DataFrame:
    """What each filter removes at each step of every order, for each part of the documents.

    ``failures`` says when a text fails each filter; the filter ``E`` is added, which a text fails if it stands under a
    smaller doc_id. Of equal texts with equal doc_ids one stays, and rows without doc_id come last. Null texts and parts
    count as empty. ``labels`` (doc_id, quality, toxic) covers any of the documents. Other columns are ignored.

    Columns: part, filter_order, step, kept, removed, redundant (failed, but removed earlier), unique_fails (fails no other filter),
    good_lost and toxic_lost (removed, by label), shapley (removed by the step's filter, over all orders).
    """
    filters, path = "".join(failures) + "E", work_folder(spark, "filters")
    repeated = 1 << len(failures)
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())), F.lit(0))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    (docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), failed.alias("failed"),
                 F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
     .join(marks, "doc_id", "left").select("doc_id", "part", "failed", "digest", F.lit(1).cast("long").alias("n"),
                                           *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")))
     .write.parquet(path))
    found = spark.read.parquet(path)

    # Every text counts as repeated; the first of each group of equal ones is then moved to the cell without that failure.
    first = found.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "part", "failed", *_NUMBERS)).alias("first")).select("first.*")
    moved = [found.select("part", (F.col("failed") + repeated).alias("failed"), *_NUMBERS),
             first.select("part", (F.col("failed") + repeated).alias("failed"), *((-F.col(c)).alias(c) for c in _NUMBERS)),
             first.select("part", "failed", *_NUMBERS)]
    cells = moved[0].unionByName(moved[1]).unionByName(moved[2]).groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in _NUMBERS))
    return (cells.groupBy("part").agg(F.collect_list(F.struct("failed", *_NUMBERS)).alias("cells"))
            .mapInArrow(lambda batches: _report(batches, filters), ", ".join(["part string", *_REPORT])))
