"""A compact noise distribution for negative sampling that fits in task memory for any vocabulary size."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.corpus.sampling import NOISE_POWER

# Word counts are bucketed on a log scale with this base, so 64-bit counts produce at most 4,400 bands.
BAND_RATIO = 1.01


class NoiseBands(NamedTuple):
    """Index ranges of words with similar frequency, each with its ``first`` index, ``size`` and total ``weight``."""

    first: np.ndarray
    size: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, vocab: DataFrame) -> "NoiseBands":
        """Build the bands from a vocabulary whose ``word_index`` is ordered by ``occurrences``."""
        bands = vocab.groupBy(F.floor(F.log(BAND_RATIO, "occurrences"))).agg(
            F.min("word_index").alias("first"),
            F.count("*").alias("size"),
            F.sum(F.pow("occurrences", NOISE_POWER)).alias("weight"),
        )
        table = bands.toArrow().sort_by("first")
        return cls(*(table[name].to_numpy() for name in cls._fields))

    def draw(self, num_samples: int, rng: np.random.Generator) -> np.ndarray:
        bands = rng.choice(
            len(self.weight), num_samples, p=self.weight / self.weight.sum()
        )
        return self.first[bands] + rng.integers(self.size[bands])
