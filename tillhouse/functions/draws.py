"""Deterministic random values derived from a seed, a row id and a salt.

`rand()` and `uuid()` depend on partitioning. These expressions use hashing instead, so results are
reproducible across task retries, cluster sizes and batch or streaming execution.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    elt,
    floor,
    lit,
    log1p,
    lpad,
    shiftrightunsigned,
    split,
    sqrt,
    timestamp_seconds,
    xxhash64,
)

from tillhouse.functions.text import first_match, deterministic_uuid
from tillhouse.functions.times import to_utc


@dataclass(frozen=True)
class RandomDraws:
    """Per-row random value generator. Draws with different salts are independent."""

    seed: int
    row_id: Column

    def uniform(self, salt: str) -> Column:
        """Sample uniformly from [0, 1)."""
        hash_value = xxhash64(lit(f"{self.seed}:{salt}"), self.row_id)
        return shiftrightunsigned(hash_value, 11) * 2.0**-53

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Sample an integer between `low` and `high`, inclusive."""
        return low + floor(self.uniform(salt) * (high - low + 1))

    def digits(self, salt: str, length: int) -> Column:
        """Generate a string of exactly `length` decimal digits."""
        return lpad(self.integer(salt, 0, 10**length - 1).cast("string"), length, "0")

    def normal(self, salt: str) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        radius = sqrt(2 * self.exponential(f"{salt} radius"))
        return radius * cos(2 * math.pi * self.uniform(f"{salt} angle"))

    def exponential(self, salt: str) -> Column:
        """Sample from the exponential distribution with mean 1."""
        return -log1p(-self.uniform(salt))

    def word(self, salt: str, words: Sequence[str]) -> Column:
        """Choose one of `words` uniformly at random."""
        return split(lit("\n".join(words)), "\n")[self._index(salt, len(words))]

    def one_of(self, salt: str, choices: Sequence[Column]) -> Column:
        """Choose one of `choices` uniformly at random."""
        return elt(self._index(salt, len(choices)) + 1, *choices)

    def weighted(self, salt: str, weights: Mapping[str, float]) -> Column:
        """Choose a key of `weights` with probability proportional to its weight."""
        sample = self.uniform(salt) * sum(weights.values())
        *bounds, (last_label, _) = zip(weights, accumulate(weights.values()))
        return first_match(
            {label: sample < bound for label, bound in bounds}, otherwise=last_label
        )

    def time_between(self, salt: str, start: datetime, end: datetime) -> Column:
        """Sample a timestamp in [`start`, `end`) with second precision."""
        start_seconds, end_seconds = (
            int(to_utc(dt).timestamp()) for dt in (start, end)
        )
        return timestamp_seconds(self.integer(salt, start_seconds, end_seconds - 1))

    def uuid(self, salt: str) -> Column:
        """Generate a version-4 UUID."""
        return deterministic_uuid(lit(f"{self.seed}:{salt}"), self.row_id)

    def _index(self, salt: str, size: int) -> Column:
        return self.integer(salt, 0, size - 1).cast("int")
