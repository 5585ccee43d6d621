"""The manufacturer catalogue and the alias lookup built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from theftstar.functions.text import normalise_name

ENTRY_FIELDS = ["name", "company_url", "frame_maker", "description", "short_name", "slug"]

# Column widths of the manufacturer dimension, in characters.
FIELD_WIDTHS = {"name": 50, "short_name": 50, "slug": 50, "company_url": 255}


def manufacturer_aliases(catalog: DataFrame) -> DataFrame:
    """The lookup from a normalised manufacturer string to one catalogue entry.

    Each entry offers its normalised name (level 1), short name (level 2) and
    slug (level 3). For an alias offered by several entries, the lowest level
    wins, then the lowest ``catalog_id``. The catalogue is small and fixed in
    size, so this is one grouped aggregate over at most three rows per entry.
    """
    m = F.col("manufacturer")
    offers = catalog.select(
        "catalog_id", *[m[f].alias(f) for f in ENTRY_FIELDS],
        F.explode(F.array(*[
            F.struct(F.lit(level).alias("level"), normalise_name(m[field]).alias("alias"))
            for level, field in ((1, "name"), (2, "short_name"), (3, "slug"))
        ])).alias("offer"),
    ).select("offer.alias", "offer.level", "catalog_id", *ENTRY_FIELDS)
    offers = offers.where(F.col("alias").isNotNull() & (F.col("alias") != ""))
    best = offers.groupBy("alias").agg(
        F.min(F.struct("level", "catalog_id", *ENTRY_FIELDS)).alias("e"))
    return best.select("alias", *[F.col("e")[c].alias(c) for c in
                                  ["level", "catalog_id", *ENTRY_FIELDS]])


def catalog_width_check(catalog: DataFrame) -> DataFrame:
    """Catalogue values longer than their dimension column allows.

    One row per entry and field over its width; length counts code points.
    """
    m = F.col("manufacturer")
    checks = F.array(*[
        F.struct(F.lit(field).alias("field_name"), F.length(m[field]).alias("value_length"),
                 F.lit(width).alias("width"))
        for field, width in FIELD_WIDTHS.items()
    ])
    return (catalog.select("catalog_id", F.explode(checks).alias("c"))
            .where(F.col("c.value_length") > F.col("c.width"))
            .select("catalog_id", "c.field_name", F.col("c.value_length").cast("int").alias("value_length")))
