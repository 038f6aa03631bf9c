"""Lazy composition of every table of the credit mart from the raw extracts.

A :class:`Mart` wires the operators together in memory: nothing is read or
computed until an action runs, and Catalyst sees one plan from the raw scan
to the requested table, so it can prune columns and push filters all the way
down. The same operators also run layer by layer over written files
(:mod:`creditmart.plans.layers`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from creditmart.operators import cleaning, features, landing, loans, temporal
from creditmart.schemas import (
    APPLICATIONS,
    ATTRIBUTES,
    CLICKSTREAM,
    DEFAULT_DPD,
    DEFAULT_MOB,
    FEATURE_FIRST_MONTH,
    FEATURE_LAST_MONTH,
    FINANCIALS,
    LEDGER,
    SOURCES,
)
from creditmart.sources.raw import read_raw


class Mart:
    """All tables derived from one folder of raw extracts.

    ``last_months`` sets the last month of a source, by its name, or of
    ``applications``, where it is not the usual one.
    """

    def __init__(self, spark: SparkSession, source_dir: str,
                 last_months: Mapping[str, str] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        last = last_months or {}
        self.sources = {name: replace(source, last_month=last.get(name, source.last_month))
                        for name, source in SOURCES.items()}
        self.last_application = last.get(APPLICATIONS, FEATURE_LAST_MONTH)

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    def landed(self, name: str, first: str | dt.date | None = None,
               last: str | dt.date | None = None) -> DataFrame:
        return landing.land(self.raw(name), self.sources[name], first, last)

    def rejected(self, name: str) -> DataFrame:
        return landing.rejected_rows(self.raw(name), self.sources[name])

    @cached_property
    def silver_loans(self) -> DataFrame:
        return cleaning.type_loans(self.landed(LEDGER.name))

    @cached_property
    def silver_attributes(self) -> DataFrame:
        return cleaning.type_attributes(self.landed(ATTRIBUTES.name))

    @cached_property
    def silver_financials(self) -> DataFrame:
        return cleaning.type_financials(self.landed(FINANCIALS.name))

    @cached_property
    def silver_clickstream(self) -> DataFrame:
        return cleaning.type_clickstream(self.landed(CLICKSTREAM.name))

    @cached_property
    def applications(self) -> DataFrame:
        return temporal.applications(self.silver_loans, FEATURE_FIRST_MONTH,
                                     self.last_application)

    @cached_property
    def application_clickstream(self) -> DataFrame:
        return temporal.application_clickstream(self.applications, self.silver_clickstream)

    def label_store(self, dpd: int = DEFAULT_DPD, mob: int = DEFAULT_MOB) -> DataFrame:
        return loans.label_loans(self.silver_loans, dpd, mob)

    @cached_property
    def feature_store(self) -> DataFrame:
        return features.application_features(self.applications, self.silver_clickstream,
                                             self.silver_attributes, self.silver_financials)

    @cached_property
    def model_dataset(self) -> DataFrame:
        return features.join_labels(self.feature_store, self.label_store())

    @cached_property
    def loan_months(self) -> DataFrame:
        # Winning rows are found by sorting. Rows are dealt out by loan first, or each task
        # would sort all that it reads, which in a well compressed extract are very many.
        return loans.resolve_loan_months(self.silver_loans.repartition("loan_id"))

    @cached_property
    def loan_applications(self) -> DataFrame:
        return loans.loan_applications(self.silver_loans)
