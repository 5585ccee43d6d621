"""The incident feed: landed JSON records parsed into typed report fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from theftstar.schemas import INCIDENT_RECORD, RECORD_KEYS

# Variant types that hold a JSON integer.
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
INTEGER_KEYS = {"id", "occurred_at", "updated_at"}


def variant_type(v) -> Column:
    return F.schema_of_variant(v)


def json_integer(v) -> Column:
    """The value as a bigint when it is a JSON integer, else null."""
    return F.when(variant_type(v).isin(INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))


def json_string(v) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(variant_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def json_object(text, fields: StructType) -> Column:
    """The fields of a text that is one JSON object and nothing else but white space; null for any other text.

    JSON readers stop at the end of the first value. The text is therefore read as the one element of
    an array that is followed by the text's own hash, which is only found if nothing else stands before it.
    """
    text = F.col(text) if isinstance(text, str) else text
    own = F.xxhash64(text)
    framed = F.concat(F.lit('{"value":['), text, F.lit('],"end":'), own.cast("string"), F.lit("}"))
    schema = StructType().add("value", ArrayType(fields)).add("end", LongType())
    read = F.from_json(framed, schema, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # A list of one, so that the text is read once however often the result is used.
    return F.get(F.transform(F.array(read), lambda r: F.when((r["end"] == own) & (F.size(r["value"]) == 1), r["value"][0])), 0)


def parse_incident_feed(feed: DataFrame) -> DataFrame:
    """Parse every landed record into typed fields.

    One row per feed row, keeping ``landed_file`` and ``position``. The record
    is read with a declared schema whose values are variants, so a key that is
    absent gives SQL null while a JSON null gives a variant null; a value of
    the wrong JSON type gives null. ``absent_keys`` lists the missing keys in
    a fixed order; ``source.api_url`` is listed only when ``source`` is an
    object without it. Unparsed records have null fields and no key list.
    """
    step = feed.select("landed_file", "position", json_object("record", INCIDENT_RECORD).alias("j"))
    step = step.withColumn("parsed", F.col("j").isNotNull())
    j = F.col("j")
    source = j["source"]
    source_is_object = F.coalesce(variant_type(source).startswith("OBJECT"), F.lit(False))
    api = F.variant_get(source, "$.api_url", "variant")
    missing = [F.when(j[key].isNull(), F.lit(key)) for key in RECORD_KEYS]
    missing.append(F.when(source_is_object & api.isNull(), F.lit("source.api_url")))
    absent = F.filter(F.array(*missing), lambda k: k.isNotNull())

    fields = []
    for key in RECORD_KEYS[:-1]:
        value = json_integer(j[key]) if key in INTEGER_KEYS else json_string(j[key])
        fields.append(F.when(F.col("parsed"), value).alias(key))
    api_url = F.when(F.col("parsed") & source_is_object, json_string(api))
    return step.select(
        "landed_file", "position", "parsed", *fields,
        api_url.alias("api_url"),
        F.when(F.col("parsed"), absent).alias("absent_keys"),
    )
