"""How far sums over a sample could be chance: Poisson resampling in one pass.

In a resample, each row counts as often as a Poisson variable with mean 1 says, which
comes from the row's own hash. So rows needn't meet, tasks add up their resamples by
themselves, and a rerun draws the same ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESAMPLES = 2000
_ROWS = 2048
_STEPS = 1 << 16


def _resampler(names: list[str], resamples: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    below = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(9)])
    times = np.searchsorted(below, (np.arange(_STEPS) + 0.5) / _STEPS).astype(np.float32)

    def mixed(x: np.ndarray) -> np.ndarray:
        for _ in range(2):
            x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((resamples, len(names)))
        draws = mixed(np.arange(1, resamples + 1, dtype=np.uint64))
        for batch in batches:
            seeds = batch["seed"].to_numpy().view(np.uint64)
            values = np.stack([batch[name].to_numpy(zero_copy_only=False) for name in names], 1)
            for at in range(0, len(seeds), _ROWS):
                drawn = mixed(draws[:, None] ^ seeds[at : at + _ROWS]) >> np.uint64(48)
                sums += times[drawn] @ values[at : at + _ROWS]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(resamples)), *(pa.array(column) for column in sums.T)], ["resample", *names])

    return add_up


def resampled_sums(rows: DataFrame, terms: dict[str, Column], seed: Column, resamples: int = RESAMPLES) -> DataFrame:
    """The sums of ``terms`` over each of ``resamples`` resamples of ``rows``, with
    ``resample`` as their number. ``seed`` is a hash that tells rows apart; nulls count
    as 0. Each task returns one row per resample."""
    filled = rows.select(seed.alias("seed"), *(F.coalesce(term.cast("double"), F.lit(0.0)).alias(name) for name, term in terms.items()))
    columns = ", ".join(f"{name} double" for name in terms)
    parts = filled.mapInArrow(_resampler(list(terms), resamples), f"resample long, {columns}")
    return parts.groupBy("resample").agg(*(F.sum(name).alias(name) for name in terms))
