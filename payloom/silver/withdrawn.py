"""Withdrawn loads, which remain in Bronze but must be excluded from Silver."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.erp import Erp, get_erps_by_name
from payloom.functions.dates import to_naive_utc, timestamp
from payloom.storage.table import Warehouse

WITHDRAWAL_LOG = "withdrawal_log"
# Table of rows affected by the latest withdrawal. Its progress metadata lists all loads withdrawn so far.
LAST_WITHDRAWAL = "last_withdrawal"


@dataclass(frozen=True)
class WithdrawnLoads:
    """A source system's loads in the interval ``[loaded_from, loaded_before)``. Both bounds are optional."""

    source: str
    loaded_from: datetime | None = None
    loaded_before: datetime | None = None

    def __post_init__(self) -> None:
        get_erps_by_name([self.source])
        if (
            self.loaded_from
            and self.loaded_before
            and to_naive_utc(self.loaded_from) >= to_naive_utc(self.loaded_before)
        ):
            raise ValueError(f"the period of {self} is empty")

    def __str__(self) -> str:
        bounds = (
            to_naive_utc(bound).isoformat() if bound else ""
            for bound in (self.loaded_from, self.loaded_before)
        )
        return ",".join([self.source, *bounds])

    @classmethod
    def parse(cls, text: str) -> "WithdrawnLoads":
        """From ``SOURCE`` or ``SOURCE,FROM,BEFORE``, as in ``BAAN,2025-01-01,2025-02-01``."""
        source, *bounds = text.split(",", maxsplit=2)
        return cls(
            source,
            *(datetime.fromisoformat(bound) if bound else None for bound in bounds),
        )

    def in_period(self) -> Column:
        """Return a predicate matching rows loaded in this interval, regardless of source system."""
        meets_lower_bound = (
            F.col("loaded_at") >= timestamp(self.loaded_from)
            if self.loaded_from
            else F.lit(True)
        )
        return (
            meets_lower_bound & (F.col("loaded_at") < timestamp(self.loaded_before))
            if self.loaded_before
            else meets_lower_bound
        )


def read_withdrawals(warehouse: Warehouse) -> list[WithdrawnLoads]:
    """Return all withdrawals recorded in the warehouse."""
    return [
        WithdrawnLoads.parse(text)
        for text in warehouse.table(LAST_WITHDRAWAL).progress().get("withdrawn", [])
    ]


def is_withdrawn(withdrawals: Iterable[WithdrawnLoads]) -> Column:
    """Return a predicate matching rows in any of ``withdrawals``. Requires a ``source_system`` column."""
    predicates = (
        (F.col("source_system") == withdrawal.source) & withdrawal.in_period()
        for withdrawal in withdrawals
    )
    return reduce(or_, predicates, F.lit(False))


def exclude_withdrawn(
    bronze: DataFrame, erp: Erp, withdrawals: Sequence[WithdrawnLoads]
) -> DataFrame:
    """Filter withdrawn loads out of one source system's Bronze table."""
    for withdrawal in withdrawals:
        if withdrawal.source == erp.name:
            bronze = bronze.filter(~withdrawal.in_period())
    return bronze
