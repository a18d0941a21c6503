"""Document fingerprints by consistent weighted sampling.

A text is a weighted set: its five-word shingles with their numbers of
occurrences.  For every weighted term and every sample, gamma-distributed draws
that depend only on the term and the sample give a quantised weight and a rank;
the term of lowest rank, with its quantised weight, is the sample.  Two texts
agree in a sample with a probability equal to their generalised Jaccard
similarity, the sum of the lower weights over the sum of the higher ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.tasks import map_batches
from quire.llm.words import mix, shingles_of

SAMPLES = 64
HEX_DIGITS = 4


def _factors(samples: int) -> tuple[np.ndarray, np.ndarray]:
    """An odd number for each sample, and its inverse modulo 2**64."""
    odd = np.random.default_rng(1_000_003).integers(0, 2**63, samples, np.uint64) * np.uint64(2) + np.uint64(1)
    return odd, np.array([pow(int(x), -1, 2**64) for x in odd], np.uint64)


def _exponential(draw: np.ndarray) -> np.ndarray:
    """Exponential draws that grow with uniform 64-bit numbers."""
    return -np.log1p(-((draw >> np.uint64(12)) + 0.5) * 2.0**-52)


def _ranks(draw: np.ndarray, log_weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithm of the sampling value (lowest wins) and quantised weight.

    Three exponential draws a, b and d make the gamma draws c = a + b and
    r = ln(c / a) + d and the uniform draw beta = 1 - ln(c / a) / r, which are
    independent.  The sampling value at weight 1 is then a itself.
    """
    a = _exponential(draw)
    gap = np.log1p(_exponential(mix(draw + np.uint64(1))) / a)
    r = gap + _exponential(mix(~draw))
    level = np.maximum(np.floor((log_weight - gap) / r) + 1, 0)
    return np.log(a) - r * level, level


def _weighted_terms(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and number of occurrences of every distinct term of every row, by row."""
    hashes = hashes.copy()
    for first, last in zip(bounds[:-1], bounds[1:]):
        hashes[first:last].sort()
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    begins = np.ones(len(hashes), bool)
    begins[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    begin = np.flatnonzero(begins)
    return rows[begin], hashes[begin], np.diff(np.append(begin, len(hashes)))


def signatures(column: pa.Array, samples: int = SAMPLES) -> np.ndarray:
    """One row of 64-bit samples for each text; a text without words has zeros."""
    out = np.zeros((len(column), samples), np.uint64)
    factors, inverses = _factors(samples)
    for part in shingles_of(column):
        rows, terms, weights = _weighted_terms(part.hashes, part.bounds)
        if not len(terms):
            continue
        with_terms, starts = np.unique(rows, return_index=True)
        heavy = np.flatnonzero(weights > 1)
        heavy_terms, log_weights = terms[heavy], np.log(weights[heavy])
        heavy_rows, heavy_starts, heavy_sizes = np.unique(np.searchsorted(with_terms, rows[heavy]), return_index=True, return_counts=True)
        for k in range(samples):
            # At weight 1 the lowest draw has the lowest rank, and the inverse factor gives its term back.
            lowest = np.minimum.reduceat(terms * factors[k], starts)
            chosen = mix(lowest * inverses[k])
            if len(heavy):
                ranks, levels = _ranks(heavy_terms * factors[k], log_weights)
                least = np.minimum.reduceat(ranks, heavy_starts)
                best = np.flatnonzero(ranks == np.repeat(least, heavy_sizes))
                best = best[np.searchsorted(best, heavy_starts)]
                wins = least < np.log(_exponential(lowest[heavy_rows]))
                best = best[wins]
                chosen[heavy_rows[wins]] = mix(heavy_terms[best] + mix(levels[best].astype(np.uint64)))
            out[part.first + with_terms, k] = chosen
    return out


def _as_text(signature: np.ndarray) -> pa.Array:
    """Fixed-width hexadecimal digits of every sample, joined."""
    short = (signature & np.uint64((1 << 4 * HEX_DIGITS) - 1)).astype(">u2")
    return pa.array([row.tobytes().hex() for row in short], pa.string())


def with_fingerprints(df: DataFrame, columns: dict[str, str], samples: int = SAMPLES) -> DataFrame:
    """``df`` with a fingerprint for every text column: ``columns`` maps text columns to new columns.

    Null and empty texts, and texts without a word, share one fingerprint.
    Equal texts have equal fingerprints.  A new column replaces one of its name.
    Text columns leave the result, which keeps large texts out of later shuffles.
    """
    keep = [f for f in df.schema.fields if f.name not in columns and f.name not in columns.values()]
    schema = T.StructType(keep + [T.StructField(name, T.StringType()) for name in columns.values()])
    texts = list(columns)
    kept = [f.name for f in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [_as_text(signatures(batch.column(c), samples)) for c in texts]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + made, names=schema.names)

    selected = df.select(*[F.col(f"`{c}`") for c in kept], *[F.col(f"`{c}`").cast("string") for c in texts])
    return map_batches(selected, run, schema)


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of equal samples of two fingerprints, from 0 to 1: the estimated similarity of their texts."""
    return sum((F.substring(a, 1 + HEX_DIGITS * k, HEX_DIGITS) == F.substring(b, 1 + HEX_DIGITS * k, HEX_DIGITS))
               .cast("int") for k in range(samples)) / F.lit(float(samples))
