"""Text normalization and MinHash helpers for fuzzy name matching."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from markbook.schema import BIGINT, TEXT


@F.arrow_udf(TEXT)
def _normalize_nfd(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, form="NFD")


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase the text and remove combining marks."""
    return F.regexp_replace(_normalize_nfd(F.lower(text)), r"\p{M}+", "")


def strip_non_letters(text: Column) -> Column:
    """Remove all characters except Unicode letters."""
    return F.regexp_replace(text, r"\P{L}+", "")


def trigrams(letters: Column) -> Column:
    """Return the distinct letter trigrams."""
    return F.array_distinct(F.regexp_extract_all(letters, F.lit(r"(?=(\p{L}{3}))"), 1))


def compute_minhash_bands(tokens: Column, num_bands: int, rows_per_band: int) -> Column:
    """Hash a non-empty set of tokens into one LSH bucket per band.

    Two sets with Jaccard similarity ``s`` share a given band's bucket with probability
    ``s ** rows_per_band``.
    """
    rng = np.random.default_rng(0)
    multipliers = (
        rng.integers(1 << 63, size=(num_bands, rows_per_band), dtype=np.uint64) * 2 + 1
    )

    @F.arrow_udf(ArrayType(BIGINT))
    def compute_buckets(hashes: pa.Array) -> pa.Array:
        values = hashes.flatten().to_numpy().view(np.uint64)
        sizes = hashes.value_lengths().to_numpy()
        starts = sizes.cumsum() - sizes
        bucket_keys = np.zeros((len(hashes), num_bands), np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            bucket_keys[:, band] += np.minimum.reduceat(values * multiplier, starts)
        offsets = np.arange(0, bucket_keys.size + 1, num_bands, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, bucket_keys.view(np.int64).ravel())

    return compute_buckets(F.transform(tokens, lambda token: F.xxhash64(token)))
