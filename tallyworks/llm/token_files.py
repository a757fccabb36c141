"""Read and write token ids in document order, Huffman-coded using corpus-wide token frequencies.

A dataset directory contains ``part-*.huff`` files, a Parquet ``index`` of their frames, and
``code.json``, which is written last and stores each token id's code length. Each file is a sequence
of frames. All integers are little-endian, and codes are written most significant bit first:

    header       ``HUF1``, CRC-32 of the body, document count and block count (uint32 each)
    documents    per document: id (int64), token count (int64), 1 if the id is null (uint8)
    checkpoints  per block: starting bit offset within the codes section (int64)
    codes        each document starts a new, byte-aligned block

Each block can be decoded independently from its checkpoint.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    parent_indices,
    to_binary,
)
from tallyworks.llm.corpus import (
    compute_num_groups,
    select_id_and_text,
    deterministic_uniform,
)
from tallyworks.llm.files import create_output_dir, create_file, open_file, qualify_path
from tallyworks.llm.huffman import (
    HuffmanCode,
    compute_block_sizes,
    compute_code_lengths,
)
from tallyworks.llm.texts import rebatch_by_bytes
from tallyworks.llm.tokens import TOKEN_ID_DTYPE, TOKENIZE_BATCH_BYTES, SharedEncoder
from tallyworks.operators.ordered import with_prefix_sum
from tallyworks.sources.folders import Folder
from tallyworks.workspace import materialize_table, scratch_folder

CODE_FILE = "code.json"
MAGIC = b"HUF1"
FRAME_HEADER_FORMAT = "<4sIII"
FRAME_HEADER_BYTES = struct.calcsize(FRAME_HEADER_FORMAT)
FRAME_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("n_tokens", "<i8"), ("has_no_id", "?")]
)
CHECKPOINT_DTYPE = np.dtype("<i8")

FRAME_BYTES = 1 << 20
ENCODE_BATCH_BYTES = 128 << 10
TOKENS_PER_TASK = 128_000_000
SAMPLES_PER_FILE = 32

TOKENIZED_SCHEMA = "doc_id bigint, n_tokens bigint, ids binary"
ENCODED_SCHEMA = (
    "file_no int, doc_id bigint, n_tokens bigint, checkpoints binary, codes binary"
)
FRAME_INDEX_SCHEMA = """
    file_no bigint, offset bigint, n_bytes bigint, n_tokens bigint, first_doc_id bigint,
    last_doc_id bigint
"""
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    max_code_bits: int = 20,
    block_ids: int = 256,
    file_tokens: int = TOKENS_PER_TASK,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in ``doc_id`` order.

    Texts are tokenized once, and only the compressed data is shuffled. Null text is treated as
    empty and produces just ``end_id``. Null document ids sort first, and rows with duplicate ids
    are all written, ordered by their encoded bytes. An empty input produces a readable, empty
    dataset. ``output_dir`` must be new or empty. Each file holds up to about ``file_tokens`` tokens.
    """
    spark = docs_df.sparkSession
    folder = create_output_dir(spark, output_dir)
    encoder = SharedEncoder(spark, tokenizer_path, end_id)
    n_ids = encoder.local().n_ids
    id_type = np.min_scalar_type(n_ids - 1)

    with scratch_folder(spark) as scratch:
        tokenize = partial(_tokenize, encoder, id_type)
        tokenized_df = materialize_table(
            select_id_and_text(docs_df).mapInArrow(tokenize, TOKENIZED_SCHEMA), scratch
        )
        counts = _count_token_ids(tokenized_df, id_type, n_ids)
        code = HuffmanCode(compute_code_lengths(counts, max_code_bits), block_ids)

        n_tokens = int(counts.sum())
        boundaries = _estimate_file_boundaries(
            tokenized_df, n_tokens, compute_num_groups(spark, n_tokens, file_tokens)
        )
        sorted_df = (
            tokenized_df.mapInArrow(
                partial(_encode, code, id_type, boundaries), ENCODED_SCHEMA
            )
            .repartitionById(len(boundaries) + 1, "file_no")
            .sortWithinPartitions("doc_id", "codes")
        )
        frames_df = sorted_df.mapInArrow(
            partial(_write_file, folder), FRAME_INDEX_SCHEMA
        )
        index_df = with_prefix_sum(frames_df, [], ["file_no", "offset"], ["n_tokens"])
        start = F.col("n_tokens_before").alias("start")
        index_df.select(*frames_df.columns, start).write.parquet(f"{folder}/index")
    code_metadata = {"block_ids": block_ids, "lengths": code.lengths.tolist()}
    Folder(spark, folder).create_text(CODE_FILE, json.dumps(code_metadata))


def read_token_files(
    spark: SparkSession, path: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for all documents or an inclusive ``doc_ids`` range.

    ``start`` is the document's token offset within the whole dataset, and ``ids`` holds
    little-endian uint32 values. A frame with a checksum mismatch raises an error.
    """
    folder = qualify_path(spark, path)
    code = HuffmanCode(**json.loads(Folder(spark, folder).read_text(CODE_FILE)))
    frames_df = spark.read.schema(f"{FRAME_INDEX_SCHEMA}, start bigint").parquet(
        f"{folder}/index"
    )
    if doc_ids:
        min_doc_id, max_doc_id = doc_ids
        starts_at_or_before_max = (
            F.coalesce("first_doc_id", F.lit(max_doc_id)) <= max_doc_id
        )
        frames_df = frames_df.filter(
            starts_at_or_before_max & (F.col("last_doc_id") >= min_doc_id)
        )
    (n_tokens,) = frames_df.agg(F.sum("n_tokens")).first()
    partitioned_df = frames_df.repartitionByRange(
        compute_num_groups(spark, n_tokens or 0, TOKENS_PER_TASK), "start"
    )
    docs_df = partitioned_df.mapInArrow(
        partial(_read_frames, folder, code), DOCUMENTS_SCHEMA
    )
    return docs_df.filter(F.col("doc_id").between(*doc_ids)) if doc_ids else docs_df


def _file_path(folder: str, file_no: int) -> str:
    return f"{folder}/part-{file_no:06d}.huff"


def _estimate_file_boundaries(
    tokenized_df: DataFrame, n_tokens: int, n_files: int
) -> list[int]:
    """Estimate the maximum ``doc_id`` of each file except the last from a token-weighted sample.

    The boundaries only balance file sizes. They are fixed before any task uses them.
    """
    n_samples = SAMPLES_PER_FILE * n_files
    is_sampled = (
        deterministic_uniform(0, "doc_id") * n_tokens < F.col("n_tokens") * n_samples
    )
    sample_df = (
        tokenized_df.filter(is_sampled)
        .select("doc_id")
        .dropna()
        .distinct()
        .limit(2 * n_samples)
    )
    doc_ids = np.sort(sample_df.toArrow()["doc_id"])
    return [
        int(bucket[-1]) for bucket in np.array_split(doc_ids, n_files) if len(bucket)
    ][:-1]


def _count_token_ids(
    tokenized_df: DataFrame, id_type: np.dtype, n_ids: int
) -> np.ndarray:
    partial_counts_df = tokenized_df.mapInArrow(
        partial(_count, id_type, n_ids), "id bigint, n bigint"
    )
    counts = np.zeros(n_ids, np.int64)
    for token_id, count in partial_counts_df.groupBy("id").sum("n").collect():
        counts[token_id] = count
    return counts


def _tokenize(
    encoder: SharedEncoder, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, size=TOKENIZE_BATCH_BYTES):
        ids, bounds = encoder.local().encode(batch["text"])
        columns = {
            "n_tokens": np.diff(bounds),
            "ids": to_binary(ids.astype(id_type), bounds),
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **columns})


def _count(
    id_type: np.dtype, n_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_ids, np.int64)
    for batch in rebatch_by_bytes(batches, "ids"):
        counts += np.bincount(from_binary(batch["ids"], id_type)[0], minlength=n_ids)
    seen_ids = np.flatnonzero(counts)
    yield pa.record_batch({"id": seen_ids, "n": counts[seen_ids]})


def _encode(
    code: HuffmanCode,
    id_type: np.dtype,
    limits: Sequence[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_boundaries = np.array(limits, np.int64)
    for batch in rebatch_by_bytes(batches, "ids", ENCODE_BATCH_BYTES):
        ids, bounds = from_binary(batch["ids"], id_type)
        encoded = code.encode(ids, bounds)
        doc_ids = batch["doc_id"].fill_null(np.iinfo(np.int64).min)
        yield pa.record_batch(
            {
                "file_no": np.searchsorted(file_boundaries, doc_ids).astype(np.int32),
                "doc_id": batch["doc_id"],
                "n_tokens": batch["n_tokens"],
                "checkpoints": to_binary(
                    encoded.checkpoints, encoded.checkpoint_bounds
                ),
                "codes": to_binary(encoded.data, encoded.data_bounds),
            }
        )


def _write_file(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = rebatch_by_bytes(batches, "codes", FRAME_BYTES)
    if (first_chunk := next(chunks, None)) is None:
        return
    file_no = first_chunk["file_no"][0].as_py()
    index_entries = []
    with create_file(_file_path(folder, file_no)) as file:
        for chunk in chain([first_chunk], chunks):
            offset, n_bytes = file.tell(), file.write(_serialize_frame(chunk))
            entry = {
                "file_no": [file_no],
                "offset": [offset],
                "n_bytes": [n_bytes],
                "n_tokens": [chunk["n_tokens"].sum()],
                "first_doc_id": chunk["doc_id"].take([0]),
                "last_doc_id": chunk["doc_id"].take([len(chunk) - 1]),
            }
            index_entries.append(pa.record_batch(entry))
    yield from index_entries


def _serialize_frame(chunk: pa.RecordBatch) -> bytes:
    documents = np.empty(len(chunk), FRAME_DOCUMENT_DTYPE)
    documents["doc_id"] = chunk["doc_id"].fill_null(0)
    documents["n_tokens"] = chunk["n_tokens"]
    documents["has_no_id"] = chunk["doc_id"].is_null()
    codes, code_bounds = from_binary(chunk["codes"], np.uint8)
    relative_checkpoints, block_bounds = from_binary(chunk["checkpoints"], np.int64)
    checkpoints = (
        relative_checkpoints + 8 * code_bounds[parent_indices(block_bounds)]
    ).astype(CHECKPOINT_DTYPE)
    body = documents.tobytes() + checkpoints.tobytes() + codes.tobytes()
    return (
        struct.pack(
            FRAME_HEADER_FORMAT,
            MAGIC,
            zlib.crc32(body),
            len(documents),
            len(checkpoints),
        )
        + body
    )


def _read_frames(
    folder: str, code: HuffmanCode, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = _file_path(folder, entry["file_no"])
        with open_file(path) as file:
            frame = file.read_at(entry["n_bytes"], entry["offset"]).ljust(
                FRAME_HEADER_BYTES
            )
        magic, checksum, n_documents, n_blocks = struct.unpack_from(
            FRAME_HEADER_FORMAT, frame
        )
        body = frame[FRAME_HEADER_BYTES:]
        if (magic, checksum) != (MAGIC, zlib.crc32(body)):
            raise ValueError(f"{path} has a damaged frame at byte {entry['offset']}")

        documents = np.frombuffer(body, FRAME_DOCUMENT_DTYPE, n_documents)
        checkpoints = np.frombuffer(body, CHECKPOINT_DTYPE, n_blocks, documents.nbytes)
        codes = np.frombuffer(
            body, np.uint8, offset=documents.nbytes + checkpoints.nbytes
        )
        n_tokens = documents["n_tokens"].copy()
        ids = code.decode(
            codes, checkpoints, compute_block_sizes(n_tokens, code.block_ids)[0]
        )
        bounds = lengths_to_bounds(n_tokens)
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["has_no_id"].copy()
                ),
                "start": entry["start"] + bounds[:-1],
                "n_tokens": n_tokens,
                "ids": to_binary(ids.astype(TOKEN_ID_DTYPE, copy=False), bounds),
            }
        )
