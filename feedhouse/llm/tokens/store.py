"""Compressed binary storage for token ids, with random access to individual documents.

A store is a folder containing:

- `dictionary.zstd`: a zstandard dictionary trained on serialised id arrays, which lets short
  documents compress well individually;
- `frames/*.bin`: the dictionary's SHA-256, then one zstandard frame per document, in id order;
- `index/`: Parquet with each document's id, file, byte range and token count, sorted by id;
- `manifest.json`: the id type, the dictionary's hash, and the files in order with their token counts.

Each task attempt writes uniquely named files, which are referenced only through the index that Spark
commits. The manifest is written last, so a lost executor or an aborted job cannot cause incorrect reads.
"""

import hashlib
import io
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate, chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.frames import create_local_df
from feedhouse.llm.batches import lengths_to_offsets, slices
from feedhouse.llm.columns import column, text_of
from feedhouse.llm.tokens.text_encoder import (
    ID_TYPE,
    TextEncoder,
    load_tokenizer,
    read_tokenizer,
    bytes_to_token,
)
from feedhouse.operators.sequence import skew_aware_sort
from feedhouse.storage.filesystem import FileSystem
from feedhouse.workers import resolve_arrow_path, ship_library

_INDEX_SCHEMA = "doc_id bigint, file string, offset bigint, length bigint, start_in_file bigint, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, token_ids array<int>"

_COMPRESSION_LEVEL = 3

# The dictionary targets short documents, so training samples are truncated to this many characters.
_SAMPLE_CHARS = 2048

_BYTES_PER_READ = 1 << 20


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str | Path | None = None,
    *,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    dictionary_bytes: int = 110 << 10,
    dictionary_samples: int = 2000,
) -> None:
    """Encode each text with the tokenizers library, append `end_id`, and write a new store in `folder`.

    The dictionary is trained on at most `dictionary_samples` documents, which affects file sizes
    only. `folder` must be on a file system accessible to both Spark and `pyarrow.fs`.

    Null or empty texts are stored as just `end_id`, and long texts are stored in full. Document ids are
    integers. Null ids sort first, and rows with duplicate ids are all stored, in a deterministic order.
    Empty input produces an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    definition = read_tokenizer(tokenizer)
    fs = FileSystem(spark, folder)
    folder = fs.qualified(folder)
    if fs.exists(folder):
        raise FileExistsError(f"{folder} exists already.")
    if not 0 <= end_id < 2**31:
        raise ValueError(f"{end_id} is no token id.")
    max_token_id = max(
        end_id, *load_tokenizer(definition).tokenizer.get_vocab().values()
    )
    id_type = "<u2" if max_token_id < 2**16 else "<u4"

    texts_df = docs.select(
        column(id_column).cast("bigint").alias("doc_id"),
        text_of(text_column).alias("text"),
    )
    samples = _encode_documents(
        _build_library_encoder(definition),
        _sample_texts(texts_df, dictionary_samples),
        end_id,
        id_type,
    )
    dictionary = _train_compression_dictionary(
        [sample.tobytes() for sample in samples], dictionary_bytes
    )
    fs.create_bytes(f"{folder}/dictionary.zstd", dictionary)

    ship_library(spark)
    write_partition = partial(
        _write_frames,
        folder=folder,
        definition=spark.sparkContext.broadcast(definition),
        dictionary=dictionary,
        end_id=end_id,
        id_type=id_type,
    )
    sorted_df = skew_aware_sort(
        texts_df.withColumn("tie", F.xxhash64("text")), ["doc_id", "tie"]
    ).drop("tie")
    sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )

    token_counts = (
        _read_index(spark, folder).groupBy("file").agg(F.sum("n_tokens")).collect()
    )
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "tokenizer_sha256": hashlib.sha256(definition.encode()).hexdigest(),
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokens_by_file": dict(sorted(token_counts)),
    }
    fs.create_text(f"{folder}/manifest.json", json.dumps(manifest, indent=1))


def read_tokens(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> DataFrame:
    """Read documents from a store, fetching only the frames whose `doc_id` satisfies `where`.

    Returns `doc_id`, `start` (the token count of all preceding documents), `n_tokens`, `ids_crc32` (the
    checksum of the ids as little-endian 32-bit integers) and `token_ids`. A mismatched dictionary or a
    corrupt frame raises an error.
    """
    fs = FileSystem(spark, folder)
    folder = fs.qualified(folder)
    manifest = json.loads(fs.read_text(f"{folder}/manifest.json"))
    dictionary = fs.read_bytes(f"{folder}/dictionary.zstd")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {folder} is not the one that the store was written with."
        )

    ship_library(spark)
    token_counts = manifest["tokens_by_file"]
    offsets = zip(token_counts, accumulate(token_counts.values(), initial=0))
    index_df = (
        _read_index(spark, folder)
        .filter(where)
        .join(create_local_df(spark, offsets, "file string, before bigint"), "file")
    )
    entries_df = index_df.selectExpr(
        "file", "offset", "length", "doc_id", "before + start_in_file AS start"
    )
    read_partition = partial(
        _read_frames, folder=folder, dictionary=dictionary, id_type=manifest["id_type"]
    )
    return entries_df.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def _sample_texts(texts_df: DataFrame, max_samples: int) -> pa.Array:
    """Collect the prefixes of up to `max_samples` texts, sampled by hash from across the DataFrame."""
    modulus = max(1, texts_df.count() // max(1, max_samples))
    sampled_df = texts_df.filter(F.pmod(F.xxhash64("doc_id"), F.lit(modulus)) == 0)
    prefixes_df = sampled_df.select(F.substring("text", 1, _SAMPLE_CHARS).alias("text"))
    return pa.array(
        [row.text for row in prefixes_df.orderBy(F.xxhash64("text")).take(max_samples)],
        pa.string(),
    )


def _train_compression_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples. Fall back to using them as a raw-content dictionary.
        return bytes(8) + b"".join(samples)[:size]


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> TextEncoder:
    """Return the worker's cached encoder, so successive tasks reuse its word cache."""
    return _build_library_encoder(definition)


def _build_library_encoder(definition: str) -> TextEncoder:
    bpe = load_tokenizer(definition)
    tokenize = bpe.tokenizer.model.tokenize

    def encode_word(word: bytes) -> bytes:
        ids = [token.id for token in tokenize(bytes_to_token(word))]
        return struct.pack(f"<{len(ids)}I", *ids)

    return TextEncoder(bpe, partial(map, encode_word))


def _encode_documents(
    encoder: TextEncoder, texts: pa.Array, end_id: int, id_type: str
) -> list[np.ndarray]:
    ids, offsets = encoder.encode(texts)
    terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
    return [
        terminated_ids[start:end]
        for start, end in pairwise(offsets + np.arange(len(offsets)))
    ]


def _write_frames(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    definition: Broadcast,
    dictionary: bytes,
    end_id: int,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    """Write one sorted partition to its own file and yield its index rows."""
    chunks = chain.from_iterable(map(slices, batches))
    if (first_chunk := next(chunks, None)) is None:
        return
    encoder = _get_worker_encoder(definition.value)
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    fs, path = resolve_arrow_path(f"{folder}/frames")
    fs.create_dir(path)
    file_name = f"part-{TaskContext.get().partitionId():08}-{uuid.uuid4().hex}.bin"
    with fs.open_output_stream(f"{path}/{file_name}") as output:
        bytes_written, tokens_written = (
            output.write(hashlib.sha256(dictionary).digest()),
            0,
        )
        for chunk in chain([first_chunk], chunks):
            documents = _encode_documents(
                encoder, chunk["text"].cast(pa.string()), end_id, id_type
            )
            frames = [compressor.compress(ids) for ids in documents]
            output.write(b"".join(frames))
            byte_offsets = bytes_written + lengths_to_offsets(
                [len(frame) for frame in frames]
            )
            token_offsets = tokens_written + lengths_to_offsets(
                [len(ids) for ids in documents]
            )
            bytes_written, tokens_written = byte_offsets[-1], token_offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "file": [file_name] * len(chunk),
                    "offset": byte_offsets[:-1],
                    "length": np.diff(byte_offsets),
                    "start_in_file": token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                }
            )


def _read_frames(
    batches: Iterator[pa.RecordBatch], folder: str, dictionary: bytes, id_type: str
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    expected_header = hashlib.sha256(dictionary).digest()
    fs, path = resolve_arrow_path(f"{folder}/frames")
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        with fs.open_input_file(f"{path}/{file_name}") as source:
            if source.read(len(expected_header)) != expected_header:
                raise ValueError(f"{file_name} was written with another dictionary.")
            for group in _group_adjacent_frames(file_entries):
                start = group[0]["offset"]
                buffer = io.BytesIO(
                    source.read_at(
                        group[-1]["offset"] + group[-1]["length"] - start, start
                    )
                )
                frames = (
                    decompressor.decompress(buffer.read(entry["length"]))
                    for entry in group
                )
                yield _build_document_batch(
                    group,
                    [np.frombuffer(frame, id_type).astype(ID_TYPE) for frame in frames],
                )


def _group_adjacent_frames(entries: Iterator[dict]) -> Iterator[list[dict]]:
    """Group index entries with contiguous frames, so each group can be fetched in a single read."""
    group = [next(entries)]
    for entry in entries:
        end = group[-1]["offset"] + group[-1]["length"]
        if entry["offset"] != end or end - group[0]["offset"] > _BYTES_PER_READ:
            yield group
            group = []
        group.append(entry)
    yield group


def _build_document_batch(
    entries: list[dict], documents: list[np.ndarray]
) -> pa.RecordBatch:
    offsets = lengths_to_offsets([len(ids) for ids in documents])
    return pa.record_batch(
        {
            "doc_id": pa.array([entry["doc_id"] for entry in entries], pa.int64()),
            "start": [entry["start"] for entry in entries],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [zlib.crc32(ids) for ids in documents],
            "token_ids": pa.ListArray.from_arrays(
                offsets.astype(np.int32), np.concatenate(documents).view(np.int32)
            ),
        }
    )
