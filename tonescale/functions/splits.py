"""Deterministic assignment of rows to the train, validation and test splits."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    md5,
    pmod,
    substring,
    when,
    xxhash64,
)

SPLITS = ("train", "valid", "test")
SEED = 42


@dataclass(frozen=True)
class SplitConfig:
    """Train, validation and test percentages, and the hash seed used to assign rows."""

    train: int = 60
    valid: int = 20
    test: int = 20
    seed: int = SEED

    def __post_init__(self) -> None:
        if (
            min(self.train, self.valid, self.test) < 0
            or self.train + self.valid + self.test != 100
        ):
            raise ValueError(
                "The splits' percentages must not be negative and must add up to 100."
            )

    def split_of(self, percentile: Column) -> Column:
        """Map a number from 0 to 99 to a split name."""
        return (
            when(percentile < self.train, "train")
            .when(percentile < self.train + self.valid, "valid")
            .otherwise("test")
        )


def split_by_key(key: Column, rule: SplitConfig = SplitConfig()) -> Column:
    """Assign a split by hashing `key`. Uses MD5 so that other systems can reproduce the assignment."""
    digest = md5(concat(lit(f"{rule.seed}:"), key.cast("string")))
    return rule.split_of(conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 100)


def split_by_content(
    *columns: Column | str, rule: SplitConfig = SplitConfig()
) -> Column:
    """Assign a split from a seeded hash of `columns`, for rows that have no key."""
    return rule.split_of(pmod(xxhash64(lit(rule.seed), *columns), lit(100)))


def in_split(*names: str) -> Column:
    """Check whether a row's `split` is one of `names`."""
    return col("split").isin(*names)
