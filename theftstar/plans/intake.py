"""From raw inputs to validated reports: the shared front half of every job.

``Intake`` holds lazy DataFrames; nothing runs until a job or report acts on
them. Jobs cut the lineage (checkpoint or a written table) before using the
classified rows twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from theftstar.operators import validate
from theftstar.sources.catalog import manufacturer_aliases
from theftstar.sources.details import resolve_bike_details
from theftstar.sources.feed import parse_incident_feed
from theftstar.sources.inputs import Inputs


@dataclass
class Intake:
    """Parsed feed, resolved details and catalogue lookup, and what follows."""

    inputs: Inputs
    kind: str = "theft"
    row_filter: Column | None = None
    stored_keys: DataFrame | None = None

    @cached_property
    def parsed(self) -> DataFrame:
        return parse_incident_feed(self.inputs.incident_feed)

    @cached_property
    def details(self) -> DataFrame:
        return resolve_bike_details(self.inputs.bike_details)

    @cached_property
    def aliases(self) -> DataFrame:
        return manufacturer_aliases(self.inputs.manufacturer_catalog)

    @cached_property
    def candidates(self) -> DataFrame:
        rows = self.parsed.where(validate.is_candidate(self.kind))
        return rows if self.row_filter is None else rows.where(self.row_filter)

    @cached_property
    def classified(self) -> DataFrame:
        return validate.classify(self.candidates, self.details, self.aliases)

    @cached_property
    def settled(self) -> DataFrame:
        return validate.settle_duplicates(self.classified, self.stored_keys)

    @cached_property
    def accepted(self) -> DataFrame:
        return validate.with_lookups(validate.accepted_rows(self.settled), self.inputs.postal_codes, self.aliases)

    @cached_property
    def rejected(self) -> DataFrame:
        return validate.rejected_rows(self.settled)


def accepted_report_columns(accepted: DataFrame) -> DataFrame:
    """The report columns the source layer stores, in their order."""
    from theftstar.schemas import REPORT_COLUMNS
    return accepted.select(*REPORT_COLUMNS)


def window_filter(window_from: int, window_until: int) -> Column:
    """Rows in [from, until), plus rows with no event time so they get rejected."""
    t = F.col("occurred_at")
    return t.isNull() | ((t >= F.lit(window_from)) & (t < F.lit(window_until)))
