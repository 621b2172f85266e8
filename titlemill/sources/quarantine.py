"""Write rows to either an accepted or a quarantined partition.

Both partitions are written in a single pass, so every row lands in exactly one of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from titlemill.sources.datasets import write_partitioned

OUTCOME = "outcome"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"


@dataclass(frozen=True)
class QuarantineResult:
    """Stored rows partitioned by ``outcome``. Reading one outcome scans only that partition."""

    stored: DataFrame

    @property
    def all_rows(self) -> DataFrame:
        return self.stored.drop(OUTCOME)

    @property
    def accepted(self) -> DataFrame:
        return self.stored.filter(col(OUTCOME) == ACCEPTED).drop(OUTCOME)

    @property
    def quarantined(self) -> DataFrame:
        return self.stored.filter(col(OUTCOME) == QUARANTINED).drop(OUTCOME)


def with_outcome(df: DataFrame, is_valid: Column) -> DataFrame:
    """Add the ``outcome`` partition column: accepted where ``is_valid`` is true, otherwise quarantined."""
    return df.withColumn(OUTCOME, when(is_valid, ACCEPTED).otherwise(QUARANTINED))


def write_with_quarantine(
    df: DataFrame, is_valid: Column, folder: str, name: str
) -> QuarantineResult:
    """Overwrite the dataset ``name`` with ``df``, quarantining rows that do not satisfy ``is_valid``."""
    return QuarantineResult(
        write_partitioned(with_outcome(df, is_valid), folder, name, OUTCOME)
    )
