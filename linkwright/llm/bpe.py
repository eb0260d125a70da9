"""Byte-pair encoding and decoding with a compiled lexicon.

Spark computes word frequencies over the corpus. Frequent words are encoded once and compiled into a transducer,
which executors memory-map. Other words fall back to pairwise merging, so the lexicon affects speed but never
the token ids.
"""

import json
from array import array
from collections.abc import Iterator
from functools import cached_property, partial
from heapq import heappop, heappush
from itertools import accumulate
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.llm.pieces import (
    CHUNK_BYTES,
    CachedPieceEncoder,
    PreTokenizer,
    supports_splitting,
    split_into_pieces,
    to_byte_level_text,
    to_string_list,
)
from linkwright.llm.ragged import Ragged
from linkwright.llm.tasks import (
    TEXT_EXPR,
    apply_text_udf,
    cache_per_worker,
    iter_text_chunks,
    expand_struct,
)
from linkwright.llm.transducer import Lexicon, compile_lexicon
from linkwright.operators.frames import aggregate
from linkwright.storage.location import Location
from linkwright.storage.staging import Staging, new_staging_path

# Limits the data collected to the driver. Longer words are merged like any other word missing from the lexicon.
MAX_LEXICON_WORD_BYTES = 64

_COUNT_BUFFER_BYTES = 16 << 20
_CACHE_BYTES = 6 << 20
_NO_MERGE = np.iinfo(np.int32).max
_NO_SYMBOL = -1
# Merging in passes is quadratic in word length, so longer words use the heap-based merge.
_SHORT_WORD_BYTES = 256


def build_lexicon(
    docs: DataFrame,
    tokenizer_file: str | Path,
    max_pieces: int = 30_000,
    output_dir: str | None = None,
) -> str:
    """Compile a lexicon from the words of the `max_pieces` most frequent pieces and return its file path.

    The file is written to `output_dir`, by default under `spark.checkpoint.dir`, and must exist for the rest of
    the session. It can be reused for any corpus with the same tokenizer. Ties are broken by piece sort order,
    and a corpus without text gives an empty lexicon.
    """
    vocabulary = Vocabulary(Path(tokenizer_file).read_text(encoding="utf-8"))
    word_strings = {
        word
        for piece in _get_most_frequent_pieces(docs, max_pieces)
        for word in vocabulary.splitter.words(piece)
    }
    words = vocabulary.bytes_of(sorted(word_strings - set(vocabulary.special)))
    entries = zip(
        (word.tobytes() for word in words.rows()),
        map(tuple, vocabulary.merge(words).as_lists().to_pylist()),
    )
    directory = Location(
        docs.sparkSession, output_dir or new_staging_path(docs.sparkSession, "lexicon")
    )
    file_name = f"{uuid4().hex}.fst"
    directory.write_bytes(file_name, compile_lexicon(entries).tobytes())
    return f"{directory.uri}/{file_name}"


class BpeTokenizer:
    """BPE tokenizer matching the ids and decoded text of the `tokenizers` library, with no ids added or skipped.

    Null text is treated as empty, and null ids are ignored. Special tokens in the text keep their own ids, and
    out-of-vocabulary ids are dropped when decoding. Text is never truncated. Rows are processed independently,
    without a shuffle, so duplicates are preserved and empty input gives empty output. Other columns, null or
    not, pass through unless an output column has the same name.
    """

    def __init__(
        self, spark: SparkSession, tokenizer_file: str | Path, lexicon_file: str
    ) -> None:
        spark.sparkContext.addFile(
            Location(spark, lexicon_file).path().toUri().toString()
        )
        source = Path(tokenizer_file).read_text(encoding="utf-8")
        self._codec = cache_per_worker(
            spark, source, partial(_Codec, lexicon_name=Path(lexicon_file).name)
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode `text` into an `ids` column."""
        get_codec = self._codec
        ids = apply_text_udf(
            lambda texts: get_codec().encode(texts).as_lists(),
            "array<int>",
            CHUNK_BYTES,
        )
        return docs.withColumn("ids", ids)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode `ids` into a `decoded` text column."""
        get_codec = self._codec

        def decode_batch(ids: pa.Array) -> pa.Array:
            return get_codec().vocabulary.decode(Ragged.of_arrow(ids))

        return encoded_df.withColumn(
            "decoded", F.arrow_udf(decode_batch, "string")(F.array_compact("ids"))
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and then decode, with one exchange between the JVM and Python instead of two."""
        get_codec = self._codec

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = get_codec().encode(texts)
            return pa.StructArray.from_arrays(
                [ids.as_lists(), get_codec().vocabulary.decode(ids)], ["ids", "decoded"]
            )

        return expand_struct(
            docs,
            apply_text_udf(
                round_trip_batch,
                "struct<ids: array<int>, decoded: string>",
                CHUNK_BYTES,
            ),
        )


class Vocabulary:
    """Tokens and ranked merges parsed from the JSON of a byte-level BPE tokenizer file."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        model = spec["model"]
        decoder = (spec["decoder"] or {}).get("type")
        has_unsupported_options = any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        if (
            not supports_splitting(spec)
            or model["type"] != "BPE"
            or has_unsupported_options
            or decoder not in (None, "ByteLevel")
        ):
            raise ValueError(
                "only plain byte-level BPE, as it is or on lower-cased words, can be compiled"
            )
        self.splitter = PreTokenizer(spec)
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        token_to_id = model["vocab"] | self.special
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )
        self._decodes_bytes = decoder is not None

        alphabet = to_byte_level_text(bytes(range(256)))
        self._byte_of = np.zeros(ord(max(alphabet)) + 1, np.uint8)
        self._byte_of[list(map(ord, alphabet))] = range(256)
        self._inner = np.array([token_to_id[char] for char in alphabet])
        self._last = np.array(
            [
                token_to_id[char + (model["end_of_word_suffix"] or "")]
                for char in alphabet
            ]
        )

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merged = np.array([token_to_id[left + right] for left, right in merges])
        pairs = np.array(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges]
        )
        self._ranks = np.argsort(pairs).astype(np.int32)
        self._pairs = pairs[self._ranks]

    def bytes_of(self, strings: list[str]) -> Ragged:
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        return Ragged.of_lengths(self._byte_of[code_points], list(map(len, strings)))

    def merge(self, words: Ragged) -> Ragged:
        """Apply BPE merges and return each word's token ids. Words must be non-empty."""
        symbols = Ragged(self._inner[words.values], words.offsets)
        last_positions = words.offsets[1:] - 1
        symbols.values[last_positions] = self._last[words.values[last_positions]]
        is_short = words.lengths <= _SHORT_WORD_BYTES
        short_indices = np.flatnonzero(is_short)
        long_indices = np.flatnonzero(~is_short)
        long_word_ids = Ragged.of_lists(
            [self._merge_by_heap(word) for word in symbols.take(long_indices).rows()]
        )
        ids = Ragged.stack(
            [self._merge_in_passes(symbols.take(short_indices)), long_word_ids]
        )
        return ids.take(np.argsort(np.concatenate([short_indices, long_indices])))

    def decode(self, ids: Ragged) -> pa.Array:
        is_valid = (ids.values >= 0) & (ids.values < len(self._tokens))
        if not is_valid.all():
            ids = Ragged.of_lengths(ids.values[is_valid], ids.count(is_valid))
        tokens = pa.LargeListArray.from_arrays(
            ids.offsets, self._tokens.take(ids.values)
        )
        if not self._decodes_bytes:
            return pc.binary_join(tokens, " ")
        texts = self.bytes_of(to_string_list(pc.binary_join(tokens, "")))
        return pa.array(
            (text.tobytes().decode(errors="replace") for text in texts.rows()),
            pa.string(),
        )

    def _merge_in_passes(self, words: Ragged) -> Ragged:
        """Merge each word's best-ranked symbol pair in vectorised passes until no merges remain."""
        if not len(words):
            return Ragged.of_lists([])
        symbols = words.values
        lengths = words.lengths
        word_indices = np.arange(len(words))
        ranks = self._rank_at(symbols, np.arange(len(symbols)))
        finished = []
        order = []
        while len(word_indices):
            ends = np.cumsum(lengths)
            ranks[ends - 1] = _NO_MERGE
            best_ranks = np.minimum.reduceat(ranks, ends - lengths)
            is_done = best_ranks == _NO_MERGE
            keep_mask = np.repeat(~is_done, lengths)
            finished.append(
                Ragged.of_lengths(
                    symbols[~keep_mask].astype(np.int32), lengths[is_done]
                )
            )
            order.append(word_indices[is_done])

            merge_positions = _drop_overlapping_merges(
                np.flatnonzero(keep_mask & (ranks == np.repeat(best_ranks, lengths)))
            )
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_positions] = is_stale[merge_positions - 1] = True
            keep_mask[merge_positions + 1] = False
            lengths = lengths - np.diff(
                np.searchsorted(merge_positions, ends), prepend=0
            )
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            lengths = lengths[~is_done]
            word_indices = word_indices[~is_done]
            stale_positions = np.flatnonzero(is_stale[keep_mask])
            ranks[stale_positions] = self._rank_at(symbols, stale_positions)
        return Ragged.stack(finished).take(np.argsort(np.concatenate(order)))

    def _merge_by_heap(self, word: np.ndarray) -> list[int]:
        """Merge symbol pairs by rank, then left to right, in O(n log n) time using a heap and a linked list."""
        symbols = array("i", [_NO_SYMBOL, *word.tolist(), _NO_SYMBOL])
        heap = []
        prev_pos, next_pos = (
            array("i", range(offset, len(symbols) + offset)) for offset in (-1, 1)
        )

        def get_rank(pos: int) -> int | None:
            return self._rank_of_pair.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        def push_candidate(pos: int) -> None:
            if (rank := get_rank(pos)) is not None:
                heappush(heap, rank << 32 | pos)

        for pos in range(1, len(word)):
            push_candidate(pos)
        while heap:
            rank, pos = divmod(heappop(heap), 1 << 32)
            if rank == get_rank(pos):
                right_pos = next_pos[pos]
                symbols[pos], symbols[right_pos] = self._merged[rank], _NO_SYMBOL
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))

    def _rank_at(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        pairs = symbols[positions] << 32 | symbols.take(positions + 1, mode="clip")
        pair_indices = np.minimum(
            np.searchsorted(self._pairs, pairs), len(self._pairs) - 1
        )
        return np.where(
            self._pairs[pair_indices] == pairs, self._ranks[pair_indices], _NO_MERGE
        )


class _Codec:
    """Per-worker state: the vocabulary, the memory-mapped lexicon and a cache of encoded pieces."""

    def __init__(self, source: str, lexicon_name: str) -> None:
        self.vocabulary = Vocabulary(source)
        self._lexicon = Lexicon.mapped(SparkFiles.get(lexicon_name))
        self._memo = CachedPieceEncoder(_CACHE_BYTES)

    def encode(self, texts: pa.Array) -> Ragged:
        return self._memo.encode(texts, self._encode_pieces)

    def _encode_pieces(self, pieces: list[str]) -> Ragged:
        words_per_piece = list(map(self.vocabulary.splitter.words, pieces))
        word_strings = np.array(
            [word for words in words_per_piece for word in words], object
        )
        special_ids = np.array(
            [self.vocabulary.special.get(word, -1) for word in word_strings], np.int32
        )
        special_indices = np.flatnonzero(special_ids >= 0)
        regular_indices = np.flatnonzero(special_ids < 0)

        words = self.vocabulary.bytes_of(word_strings[regular_indices].tolist())
        in_lexicon, lexicon_ids = self._lexicon.look_up(words)
        merged_ids = self.vocabulary.merge(words.take(np.flatnonzero(~in_lexicon)))
        ids = Ragged.stack(
            [
                Ragged(
                    special_ids[special_indices], np.arange(len(special_indices) + 1)
                ),
                lexicon_ids,
                merged_ids,
            ]
        )
        ordered_ids = ids.take(
            np.argsort(
                np.concatenate(
                    [
                        special_indices,
                        regular_indices[in_lexicon],
                        regular_indices[~in_lexicon],
                    ]
                )
            )
        )
        return ordered_ids.joined(np.cumsum([0, *map(len, words_per_piece)]))


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so `aaaa` merges its first and third pairs."""
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, indices, 0)
    )
    return positions[(indices - run_starts) % 2 == 0]


def _get_most_frequent_pieces(docs: DataFrame, max_pieces: int) -> list[str]:
    """Return up to `max_pieces` of the most frequent pieces that occur more than once.

    A histogram of the counts gives a cutoff to filter on first. Otherwise a single task would receive the top
    `max_pieces` rows of every partition.
    """
    partial_counts_df = docs.selectExpr(TEXT_EXPR).mapInArrow(
        _count_pieces, "piece binary, n bigint"
    )
    counts_df = aggregate(
        partial_counts_df.filter(f"length(piece) <= {MAX_LEXICON_WORD_BYTES}"),
        ["piece"],
        n="sum(n)",
    )
    with Staging(docs.sparkSession) as staging:
        binned_df = staging.keep(
            counts_df.filter("n > 1").selectExpr("*", "int(16 * log2(n)) AS grade")
        )
        histogram = sorted(binned_df.groupBy("grade").count().collect(), reverse=True)
        cumulative_counts = accumulate(count for _, count in histogram)
        min_bin = next(
            (
                row.grade
                for row, total in zip(histogram, cumulative_counts)
                if total >= max_pieces
            ),
            0,
        )
        top_df = (
            binned_df.filter(f"grade >= {min_bin}")
            .orderBy(F.desc("n"), "piece")
            .limit(max_pieces)
        )
        return to_string_list(top_df.toArrow()["piece"].combine_chunks())


def _count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate piece counts within a task, so that a frequent piece is shuffled as one row."""

    def sum_counts(partial_counts: list[pa.StructArray]) -> list[pa.RecordBatch]:
        table = pa.Table.from_struct_array(pa.chunked_array(partial_counts))
        sums = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return pa.table(
            {"piece": sums["values"].cast(pa.binary()), "n": sums["counts_sum"]}
        ).to_batches()

    partial_counts = []
    for texts in (
        texts for batch in batches for texts in iter_text_chunks(batch[0], CHUNK_BYTES)
    ):
        partial_counts.append(
            split_into_pieces(Ragged.of_texts(texts))[0].value_counts()
        )
        if sum(counts.nbytes for counts in partial_counts) > _COUNT_BUFFER_BYTES:
            yield from sum_counts(partial_counts)
            partial_counts = []
    if partial_counts:
        yield from sum_counts(partial_counts)
