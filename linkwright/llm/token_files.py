"""Read and write a tokenized corpus as binary shards, sorted by ascending `doc_id`.

A directory contains one shard per range of documents and a Parquet `manifest`, written last, that lists them. A
shard is a sequence of frames, each containing whole documents. All numbers are little-endian. Frame layout:

    header           "S8B1"; documents, tokens, words, escapes, bytes per escape, CRC-32 of the body: 6 x uint32
    words            uint64 each, see `simple8b`
    doc_ids          int64 each; the minimum int64 is the null sentinel
    lengths          uint32 per document
    word offsets     uint32 per block, plus an end offset
    escape offsets   uint32 per block, plus an end offset
    escapes          uint16 each, or uint32 if any value overflows uint16
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain
from pathlib import Path
from typing import BinaryIO
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from linkwright.llm.pieces import CHUNK_BYTES, LibraryTokenizer
from linkwright.llm.ragged import Ragged
from linkwright.llm.simple8b import BLOCK_SIZE, PackedIds, pack
from linkwright.llm.tasks import TEXT_EXPR, cache_per_worker, iter_text_chunks
from linkwright.operators.frames import create_literal_df
from linkwright.storage.location import Location
from linkwright.storage.named_files import Folder

_MANIFEST_SCHEMA = "file_name string, documents bigint, tokens bigint, start bigint"
_HEADER_FORMAT = "<4s6I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAGIC = b"S8B1"
_NULL_ID = np.iinfo(np.int64).min


def write_tokens(
    docs_df: DataFrame, tokenizer_file: str | Path, output_dir: str, end_id: int
) -> DataFrame:
    """Encode each text with the `tokenizers` library, append `end_id`, write the shards and return the manifest.

    Each task streams one `doc_id` range into one shard, so `spark.sql.shuffle.partitions` sets the shard count.
    Every task attempt uses a unique file name and only successful attempts are listed in the manifest, so the
    write tolerates executor loss. Raises `FileExistsError` if `output_dir` already has a manifest.

    A null or empty text encodes to just `end_id`, and long texts are not truncated. A null `doc_id` sorts first.
    Rows with a duplicate `doc_id` are all written, ordered by text. Empty input produces an empty manifest.
    Columns other than `doc_id` and `text` are ignored.
    """
    spark = docs_df.sparkSession
    output_path = Location(spark, output_dir)
    if output_path.exists("manifest"):
        raise FileExistsError(f"{output_path.uri} already holds token files")
    uri = output_path.uri
    get_tokenizer = cache_per_worker(
        spark, Path(tokenizer_file).read_text(encoding="utf-8"), LibraryTokenizer
    )

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, Ragged]]:
        for batch in batches:
            doc_ids = batch["doc_id"].fill_null(_NULL_ID).to_numpy()
            for texts in iter_text_chunks(batch["text"], CHUNK_BYTES):
                ids = get_tokenizer().encode(texts)
                terminated_ids = Ragged.of_lengths(
                    np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
                )
                yield doc_ids[: len(texts)], terminated_ids
                doc_ids = doc_ids[len(texts) :]

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encode_batches(batches)
        if (first_chunk := next(encoded, None)) is None:
            return
        entry = {
            "file_name": f"{TaskContext.get().partitionId():08}-{uuid4().hex}.s8b",
            "documents": 0,
            "tokens": 0,
        }
        with Folder(uri).writing(entry["file_name"]) as file:
            for doc_ids, ids in chain([first_chunk], encoded):
                file.write(serialise_frame(doc_ids, ids))
                entry["documents"] += len(ids)
                entry["tokens"] += len(ids.values)
        yield pa.RecordBatch.from_pylist([entry])

    texts_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    ).repartitionByRange("doc_id")
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text").selectExpr(
        "doc_id", f"{TEXT_EXPR} AS text"
    )
    files = sorted(
        sorted_df.mapInArrow(
            write_shard, "file_name string, documents bigint, tokens bigint"
        ).collect()
    )
    offsets = accumulate((file.tokens for file in files), initial=0)
    manifest_df = create_literal_df(
        spark,
        [(*file, offset) for file, offset in zip(files, offsets)],
        _MANIFEST_SCHEMA,
    )
    manifest_df.write.parquet(f"{uri}/manifest")
    return manifest_df


def read_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's `doc_id`, global token offset `start`, token `ids` and checksum `ids_crc32`.

    The checksum is computed over the ids as uint32 values. A truncated or corrupt shard fails the job.
    """
    uri = Location(spark, input_dir).uri

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            offset = entry["start"]
            with Folder(uri).reading(entry["file_name"]) as file:
                for doc_ids, ids in read_frames(file):
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(doc_ids, mask=doc_ids == _NULL_ID),
                            "start": offset + ids.offsets[:-1],
                            "ids": ids.as_lists(),
                            "ids_crc32": pa.array(
                                map(zlib.crc32, ids.rows()), pa.int64()
                            ),
                        }
                    )
                    offset += len(ids.values)
            if offset != entry["start"] + entry["tokens"]:
                raise OSError(
                    f"{entry['file_name']} is damaged: it does not hold the ids that the manifest lists"
                )

    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{uri}/manifest")
    files_df = manifest_df.repartitionByRange(max(1, manifest_df.count()), "file_name")
    return files_df.mapInArrow(
        read_shards, "doc_id bigint, start bigint, ids array<int>, ids_crc32 bigint"
    )


def serialise_frame(doc_ids: np.ndarray, ids: Ragged) -> bytes:
    packed = pack(ids.values)
    escape_bytes = 2 if packed.escapes.max(initial=0) < 1 << 16 else 4
    sizes = (
        len(ids),
        packed.count,
        len(packed.words),
        len(packed.escapes),
        escape_bytes,
    )
    arrays = (
        packed.words,
        doc_ids,
        ids.lengths,
        packed.word_offsets,
        packed.escape_offsets,
        packed.escapes,
    )
    body = b"".join(
        array.astype(dtype).tobytes()
        for array, (dtype, _) in zip(arrays, _get_section_layout(*sizes))
    )
    return struct.pack(_HEADER_FORMAT, _MAGIC, *sizes, zlib.crc32(body)) + body


def read_frames(file: BinaryIO) -> Iterator[tuple[np.ndarray, Ragged]]:
    """Yield each frame's document ids and token ids. Does not require Spark, so training loops can call it too."""
    while header := file.read(_HEADER_BYTES):
        if len(header) < _HEADER_BYTES or not header.startswith(_MAGIC):
            raise OSError("a token file is damaged: a frame has no header")
        _, *sizes, checksum = struct.unpack(_HEADER_FORMAT, header)
        sections = [
            (dtype, file.read(np.dtype(dtype).itemsize * count))
            for dtype, count in _get_section_layout(*sizes)
        ]
        if zlib.crc32(b"".join(data for _, data in sections)) != checksum:
            raise OSError("a token file is damaged: a frame fails its checksum")
        words, doc_ids, lengths, *offsets, escapes = (
            np.frombuffer(data, dtype) for dtype, data in sections
        )
        yield doc_ids, Ragged.of_lengths(
            PackedIds(sizes[1], *offsets, words, escapes).unpack().astype("<i4"),
            lengths,
        )


def _get_section_layout(
    n_docs: int, n_ids: int, n_words: int, n_escapes: int, escape_bytes: int
) -> list[tuple[str, int]]:
    offsets = ("<u4", -(-n_ids // BLOCK_SIZE) + 1)
    return [
        ("<u8", n_words),
        ("<i8", n_docs),
        ("<u4", n_docs),
        offsets,
        offsets,
        (f"<u{escape_bytes}", n_escapes),
    ]
