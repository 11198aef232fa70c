"""When n-grams come into use, spread or fall out of use.

The years are cut into periods in which an n-gram has one share of all text each. A
period costs ``-X ln(X / E)``, X and E being its occurrences of the n-gram and of all
n-grams, and a cut a fixed price, so that only lasting changes pay. The cheapest cuts
are found exactly: between two years that hold the n-gram the cost is concave, so a
cut stands next to a year that does. All n-grams of a batch with equally many such
places are solved together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUT_PRICE = 10.0
CUT_PRICE_PER_OCCURRENCE = 0.1
# Costs closer than this for each occurrence are equal but for rounding.
ROUNDING = 1e-11


def cheapest_periods(used: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Where the period that starts at each place ends, one row for each n-gram.

    ``used`` and ``text`` hold what lies before each place, of the n-gram and of all
    text; the last place is the end. Of equal costs, fewer cuts win, then earlier ones.
    """
    n, places = used.shape
    rows = np.arange(n)
    price = CUT_PRICE + CUT_PRICE_PER_OCCURRENCE * used[:, -1]
    slack = ROUNDING * (1 + used[:, -1:])
    cost, cuts, ends = np.zeros((n, places)), np.zeros((n, places), int), np.zeros((n, places), int)
    for start in range(places - 2, -1, -1):
        x, e = (a[:, start + 1 :] - a[:, start, None] for a in (used, text))
        total = x * np.log(e / np.maximum(x, 1)) + cost[:, start + 1 :]
        cheap = total <= total.min(axis=1, keepdims=True) + slack
        best = np.where(cheap, cuts[:, start + 1 :], places).argmin(axis=1)
        ends[:, start] = start + 1 + best
        # What follows pays for the cut that separates it from the period before.
        cost[:, start] = total[rows, best] + price
        cuts[:, start] = cuts[rows, start + 1 + best] + 1
    return ends


def _finder(years: np.ndarray, totals: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    text_before = np.concatenate([[0.0], np.cumsum(totals, dtype=float)])
    width = len(years) + 1

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["counts"].value_lengths().to_numpy()
            counts = batch["counts"].flatten()
            row = np.repeat(np.arange(len(lengths)), lengths)
            year = row * width + np.searchsorted(years, counts.field("year").to_numpy())
            sums = np.concatenate([[0.0], np.cumsum(counts.field("occurrences").to_numpy(), dtype=float)])
            ends = np.arange(len(lengths)) * width
            places = np.unique(np.concatenate([year, year + 1, ends, ends + width - 1]))
            used = sums[np.searchsorted(year, places)]
            first = np.searchsorted(places, ends)
            sizes = np.diff(np.append(first, len(places)))
            for size in np.unique(sizes):
                same = np.flatnonzero(sizes == size)
                at = first[same, None] + np.arange(size)
                yield from _cuts(batch["ngram"], same, years, places[at] % width, used[at] - used[at[:, :1]], text_before)

    return find


def _cuts(
    ngrams: pa.Array, rows: np.ndarray, years: np.ndarray, places: np.ndarray, used: np.ndarray, text_before: np.ndarray
) -> Iterator[pa.RecordBatch]:
    text = text_before[places]
    ends = cheapest_periods(used, text)
    share = lambda i, a, b: (used[i, b] - used[i, a]) / (text[i, b] - text[i, a])
    i, start = np.arange(len(rows)), np.zeros(len(rows), int)
    while True:
        cut = ends[i, start]
        more = cut < places.shape[1] - 1
        i, start, cut = i[more], start[more], cut[more]
        if not len(i):
            return
        yield pa.RecordBatch.from_arrays(
            [ngrams.take(pa.array(rows[i])), pa.array(years[places[i, cut]], pa.int32()), share(i, start, cut), share(i, cut, ends[i, cut])],
            names=["ngram", "year", "share_before", "share_after"],
        )
        start = cut


def change_points(yearly: DataFrame) -> DataFrame:
    """ngram, year, share_before, share_after for every change of an n-gram's share.

    ``yearly`` holds ngram, year and occurrences (positive), one row for each n-gram and
    year. Years without any text don't exist. Only the totals of years, at most ten
    thousand, reach the driver.
    """
    totals = sorted(yearly.groupBy("year").agg(F.sum("occurrences")).collect())
    years, occurrences = (np.array([t[i] for t in totals], np.int64) for i in (0, 1))
    series = yearly.groupBy("ngram").agg(F.sort_array(F.collect_list(F.struct("year", "occurrences"))).alias("counts"))
    return series.mapInArrow(_finder(years, occurrences), "ngram string, year int, share_before double, share_after double")
