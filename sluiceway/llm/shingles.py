"""Word shingle sets and counts of private shingles, which occur in only one text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from sluiceway.llm.batches import elements, iter_row_chunks, run_start_mask
from sluiceway.llm.columns import null_to_empty

SHINGLE_WORDS = 5

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BUCKET = 4_000_000
_MIN_BUCKETS = 32
# Sentinel owner for a shingle that is known to occur in multiple texts.
_MULTIPLE_OWNERS = 0


def to_utf8(text: Column | str) -> Column:
    """Convert a text column to UTF-8 bytes for :func:`shingle_set`, treating null as empty."""
    return null_to_empty(text).cast("binary")


def mix_hash_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit values."""
    product = values * _HASH_MULTIPLIER
    return product ^ (product >> 32)


def shingle_set(text: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Return sorted, distinct 64-bit hashes of the ``width``-word shingles, ignoring ASCII case.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    tokens = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens)
    )
    n_shingles = max(len(tokens) - width + 1, 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(tokens))):
        shingles = mix_hash_bits(shingles) + word_hashes[offset : offset + n_shingles]
    shingles.sort()
    return shingles[run_start_mask(shingles)]


def shingle_count(text: Column | str, width: int = SHINGLE_WORDS) -> Column:
    """Return the size of a text's :func:`shingle_set`."""

    @arrow_udf("long")
    def set_size(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(shingle_set(value.as_py(), width)) for value in texts], pa.int64()
        )

    return set_size(to_utf8(text))


def count_private_shingles(
    docs: DataFrame, owner: Column, total_shingles: int, width: int
) -> DataFrame:
    """Count the shingles unique to each ``owner`` (a text hash) as ``n_private``.

    Owners with no private shingles are omitted. ``total_shingles`` is an estimate used to choose
    the number of buckets. Each bucket's shingles are shuffled as arrays of 32-bit fingerprints,
    since one row per shingle would be several times the size of the corpus. Shingles whose
    fingerprints collide are treated as shared, so counts are lower bounds.
    """
    n_buckets = max(total_shingles // _SHINGLES_PER_BUCKET, _MIN_BUCKETS)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches):
            yield _group_by_shingle_bucket(dict(chunk), n_buckets, width)

    def count_in_bucket(bucket: pa.Table) -> pa.Table:
        return _group_by_owner_bucket(*_count_private_in_bucket(bucket), n_buckets)

    return (
        docs.select(owner.alias("owner"), to_utf8("text").alias("text"))
        .mapInArrow(
            partition_shingles,
            "bucket long, owners array<long>, runs array<int>, bits array<int>",
        )
        .groupBy("bucket")
        .applyInArrow(
            count_in_bucket, "bucket long, owners array<long>, counts array<int>"
        )
        .groupBy("bucket")
        .applyInArrow(_sum_counts_by_owner, "owner long, n_private long")
    )


def _group_by_shingle_bucket(
    texts: dict[int, bytes], n_buckets: int, width: int
) -> pa.RecordBatch:
    """Return one row per bucket, deduplicating shingles across these texts before the shuffle."""
    shingle_sets = [shingle_set(text, width) for text in texts.values()]
    shingles = np.concatenate(shingle_sets)
    owners = np.repeat(
        np.fromiter(texts, np.int64), [len(hashes) for hashes in shingle_sets]
    )

    hash_order = np.argsort(shingles)
    duplicates = np.flatnonzero(~run_start_mask(shingles[hash_order]))
    owners[hash_order[duplicates - 1]] = _MULTIPLE_OWNERS
    shingles = np.delete(shingles, hash_order[duplicates])
    owners = np.delete(owners, hash_order[duplicates])

    bucket = ((shingles >> 32) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.lexsort((owners == _MULTIPLE_OWNERS, bucket))
    bucket = bucket[order]
    owners = owners[order]
    fingerprints = shingles[order].astype(np.int32)
    run_starts = np.flatnonzero(run_start_mask(bucket) | run_start_mask(owners))
    run_lengths = np.diff(run_starts, append=len(fingerprints)).astype(np.int32)
    run_columns = _to_bucket_lists(
        bucket[run_starts], owners=owners[run_starts], runs=run_lengths
    )
    return pa.record_batch(run_columns | _to_bucket_lists(bucket, bits=fingerprints))


def _count_private_in_bucket(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    encoded_owners = pc.dictionary_encode(elements(bucket["owners"]))
    owners = encoded_owners.dictionary.to_numpy()
    pairs = elements(bucket["bits"]).astype(np.int64)
    pairs <<= 32
    pairs |= np.repeat(encoded_owners.indices.to_numpy(), elements(bucket["runs"]))
    pairs.sort()
    pairs = pairs[run_start_mask(pairs)]

    is_run_start = run_start_mask(pairs >> 32)
    is_singleton = is_run_start & np.roll(is_run_start, -1)
    counts = np.bincount(pairs.astype(np.int32)[is_singleton], minlength=len(owners))
    has_private = (counts > 0) & (owners != _MULTIPLE_OWNERS)
    return owners[has_private], counts[has_private].astype(np.int32)


def _group_by_owner_bucket(
    owners: np.ndarray, counts: np.ndarray, n_buckets: int
) -> pa.Table:
    order = np.argsort(owners % n_buckets)
    return pa.table(
        _to_bucket_lists(
            owners[order] % n_buckets, owners=owners[order], counts=counts[order]
        )
    )


def _sum_counts_by_owner(bucket: pa.Table) -> pa.Table:
    counts = pa.table(
        {"owner": elements(bucket["owners"]), "count": elements(bucket["counts"])}
    )
    sums = counts.group_by("owner", use_threads=False).aggregate([("count", "sum")])
    return sums.rename_columns({"count_sum": "n_private"})


def _to_bucket_lists(bucket: np.ndarray, **values: np.ndarray) -> dict[str, pa.Array]:
    """Group values into list columns with one row per bucket. Inputs must be sorted by bucket."""
    starts = np.flatnonzero(run_start_mask(bucket))
    offsets = np.append(starts, len(bucket)).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, flat) for name, flat in values.items()
    }
    return {"bucket": pa.array(bucket[starts], pa.int64())} | list_columns
