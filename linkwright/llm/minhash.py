"""Text shingling and circulant MinHash signatures with LSH banding.

See Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022). An initial permutation
randomizes the shingles. A second, circularly shifted by one position per coordinate, generates the whole
signature, so a shingle's values for all coordinates form one contiguous slice of a lookup table.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from linkwright.llm.ragged import Ragged
from linkwright.llm.tasks import apply_text_udf, cache_per_worker
from linkwright.llm.words import lower_ascii, shingle_hashes, word_hashes
from linkwright.operators.frames import aggregate

_UNIVERSE_SIZE = 1 << 20
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilaritySettings:
    """MinHash LSH settings. Texts match if the Jaccard similarity of their shingle sets is at least `percent`.

    Each shingle has `shingle_words` words. Two texts are a candidate pair if all `rows` coordinates agree in
    any of the `bands`. `rows` is the largest value up to `max_rows` for which a pair exactly at the threshold
    has a false negative rate of at most `max_miss`. With the defaults, that rate is 1 in four million at 85%
    similarity and 1 in 17,000 at 80%.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    max_rows: int = 6
    max_miss: float = 1e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must lie between 1 and 100")
        if not self.rows:
            raise ValueError(
                f"{self.bands} bands would overlook too many pairs at {self.percent}%; use more"
            )

    @property
    def rows(self) -> int:
        miss_rates = {
            rows: (1 - (self.percent / 100) ** rows) ** self.bands
            for rows in range(self.max_rows + 1)
        }
        return max(
            rows for rows, miss_rate in miss_rates.items() if miss_rate <= self.max_miss
        )


class CirculantMinHash:
    def __init__(self, bands: int, rows: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self._scatter, circulant = (
            rng.permutation(_UNIVERSE_SIZE).astype(np.uint32) for _ in range(2)
        )
        self._shifted = sliding_window_view(
            np.concatenate([circulant, circulant[: bands * rows - 1]]), bands * rows
        )
        self._band_weights = rng.integers(1 << 64, size=(bands, rows), dtype=np.uint64)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        indices = self._scatter[shingles & (_UNIVERSE_SIZE - 1)]
        min_hashes = np.full(self._shifted.shape[1], _UNIVERSE_SIZE, np.uint32)
        for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                self._shifted[indices[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def buckets(self, sets: list[np.ndarray]) -> Ragged:
        """Return the LSH buckets of each shingle set, one hash per signature band."""
        bands = np.reshape(
            [self.signature(shingles) for shingles in sets],
            (-1, *self._band_weights.shape),
        )
        hashes = ((bands + 1) * self._band_weights).sum(axis=2).view(np.int64)
        return Ragged.of_lengths(hashes.ravel(), np.full(*hashes.shape))


def compute_sketches(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return the `digest`, `size` and LSH `buckets` of the shingle set for each `doc_id`."""
    hasher_factory = partial(CirculantMinHash, similarity.bands, similarity.rows)
    get_hasher = cache_per_worker(docs.sparkSession, similarity.seed, hasher_factory)

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = _build_shingle_sets(texts, similarity)
        columns = [
            _hash_shingle_sets(sets),
            pa.array(map(len, sets), pa.int64()),
            get_hasher().buckets(sets).as_lists(),
        ]
        return pa.StructArray.from_arrays(columns, ["digest", "size", "buckets"])

    return _compute_per_doc_id(
        docs,
        apply_text_udf(
            sketch_batch, "digest binary, size bigint, buckets array<bigint>"
        ),
    )


def compute_shingle_sets(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return the distinct `shingles` for each `doc_id`, as 64-bit hashes."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        sets = _build_shingle_sets(texts, similarity)
        shingle_lists = Ragged.of_lengths(
            np.concatenate(sets), list(map(len, sets))
        ).as_lists()
        return pa.StructArray.from_arrays(
            [_hash_shingle_sets(sets), shingle_lists], ["digest", "shingles"]
        )

    return _compute_per_doc_id(
        docs, apply_text_udf(shingle_batch, "digest binary, shingles array<bigint>")
    ).drop("digest")


def _compute_per_doc_id(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate and flatten `struct_col`, deduplicating on `doc_id` by keeping the smallest digest."""
    rows = docs.select("doc_id", struct_col.alias("made"))
    return aggregate(rows, ["doc_id"], made="min_by(made, made.digest)").select(
        "doc_id", "made.*"
    )


def _build_shingle_sets(
    texts: pa.Array, similarity: SimilaritySettings
) -> list[np.ndarray]:
    shingles = shingle_hashes(
        word_hashes(lower_ascii(Ragged.of_texts(texts))), similarity.shingle_words
    )
    for row in shingles.rows():
        row.sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    return Ragged.of_lengths(
        shingles.values[is_first[:-1]].view(np.int64), shingles.count(is_first[:-1])
    ).rows()


def _hash_shingle_sets(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
