"""Raw responses of the incident service, unwrapped into single report records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from theftstar.functions.text import strip_unicode
from theftstar.schemas import RESPONSE_BODY
from theftstar.sources.feed import json_object


def read_responses(responses: DataFrame) -> DataFrame:
    """Each response with its ``incidents``, an array of JSON values, and its ``fault``.

    A response is usable when its whole body is one JSON object whose key
    ``incidents`` holds an array, be it empty; other keys may stand beside it.
    An array with an object that names a key twice does not count as readable.
    """
    body = strip_unicode("body")
    read = responses.select("response_id", "request_url", "fetched_at", (body == "").alias("_empty"),
                            json_object(body, RESPONSE_BODY).alias("_read"))
    fault = (F.when(F.col("_read.incidents").isNotNull(), F.lit(None))
             .when(F.coalesce("_empty", F.lit(True)), "empty")
             .when(F.col("_read").isNull(), "not_an_object").otherwise("no_incidents"))
    return read.select("response_id", "request_url", "fetched_at", F.col("_read.incidents").alias("incidents"), fault.alias("fault"))


def landed_name(response_id) -> Column:
    """The name under which a response's records land; names sort as the ids do, and after those of landed files."""
    return F.format_string("responses/%019d.json", F.col(response_id))


def response_of(landed_file) -> Column:
    """The response id in such a name; null for records that landed as files."""
    return F.regexp_extract(F.col(landed_file), r"\Aresponses/(\d+)\.json\z", 1).try_cast("long")


def unwrap(read: DataFrame) -> DataFrame:
    """The records of usable responses as feed rows: one per array element, in its place, as JSON text.

    A null element keeps its place with a null record.
    """
    rows = read.select("response_id", "fetched_at", F.posexplode("incidents").alias("position", "element"))
    record = F.when(~F.is_variant_null("element"), F.to_json("element"))
    return rows.select(landed_name("response_id").alias("landed_file"), "position", F.col("fetched_at").alias("landed_at"), record.alias("record"))


def requests_to_repeat(read: DataFrame) -> DataFrame:
    """Requests none of whose responses is usable, with the number of attempts and the last of them."""
    return (read.groupBy("request_url")
            .agg(F.count("*").alias("attempts"), F.max("fetched_at").alias("last_fetched_at"), F.count_if(F.col("fault").isNull()).alias("usable"))
            .where("usable = 0").drop("usable"))
