"""Read and write token ids as flat binary files that a training loop can memory-map.

A folder holds shards in ascending ``doc_id`` order. Each shard consists of three files:

- ``<name>.bin``: the concatenated token ids of its documents, as little-endian unsigned integers;
- ``<name>.idx``: little-endian unsigned 64-bit offsets into the token ids, one per document plus an end offset;
- ``<name>.docs``: a Parquet file with the ``doc_id`` of each document.

The Parquet table ``manifest`` lists the shards: ``shard``, ``name``, ``id_bytes``, ``n_documents``, ``n_tokens``
and ``base``, the token count of all earlier shards. Each task attempt writes under a unique name and only the
committed attempt is listed, so a lost executor leaves no partially written shard in the dataset.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from larder.llm.arrays import to_list_array, offsets, split_by_size, slice_text_batches
from larder.llm.encoder import WordEncoder, segments, utf8_buffer
from larder.llm.expressions import sanitised_text
from larder.sources.workspace import (
    path_exists,
    get_qualified_uri,
    materialize_as_table,
)

_TOKENS_PER_READ = 1 << 20


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_path: str, eos_token_id: int
) -> None:
    """Tokenize each ``text``, append ``eos_token_id``, and write the shards and their manifest.

    Token ids take two bytes if the vocabulary fits, otherwise four. ``folder`` must be on a file system accessible
    to all executors and PyArrow, and must not already contain token files. A null text is treated as empty and
    yields only the EOS token. Null document ids sort first; rows with the same id are all written, ordered by the
    CRC-32 of their text. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = documents.sparkSession
    if path_exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    uri = get_qualified_uri(spark, folder)
    encoder = WordEncoder(spark, tokenizer_path)
    id_bytes = 2 if max(encoder.id_limit, eos_token_id + 1) <= 1 << 16 else 4

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_text_batches(batches)
        if (first_batch := next(slices, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        shard_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}"
        filesystem, root = fs.FileSystem.from_uri(uri)
        filesystem.create_dir(root)
        doc_ids, lengths = [], []
        with filesystem.open_output_stream(f"{root}/{shard_name}.bin") as out:
            for batch in chain([first_batch], slices):
                token_ids, bounds = encoder.encode(*utf8_buffer(batch["text"]))
                out.write(
                    np.insert(
                        token_ids.astype(f"<u{id_bytes}"), bounds[1:], eos_token_id
                    )
                )
                doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
                lengths.append(np.diff(bounds) + 1)
        doc_offsets = offsets(np.concatenate(lengths))
        with filesystem.open_output_stream(f"{root}/{shard_name}.idx") as out:
            out.write(doc_offsets.astype("<u8"))
        pq.write_table(
            pa.table({"doc_id": pa.chunked_array(doc_ids)}),
            f"{root}/{shard_name}.docs",
            filesystem=filesystem,
        )
        shard_stats = {
            "id_bytes": [id_bytes],
            "n_documents": [len(doc_offsets) - 1],
            "n_tokens": [int(doc_offsets[-1])],
        }
        yield pa.record_batch(
            {"shard": [shard_id], "name": [shard_name], **shard_stats}
        )

    shards = materialize_as_table(
        documents.select(col("doc_id").cast("long"), sanitised_text())
        .orderBy("doc_id", crc32("text"))
        .mapInArrow(
            write_shard,
            "shard long, name string, id_bytes long, n_documents long, n_tokens long",
        )
    )
    base_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("base", base_offset).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array or, if ``packed`` is set, a binary value of little-endian unsigned 32-bit integers.
    Shards on a mounted file system are memory-mapped; others use range reads.
    """
    uri = get_qualified_uri(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        if isinstance(filesystem, fs.LocalFileSystem):
            filesystem = fs.LocalFileSystem(use_mmap=True)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(
                filesystem,
                f"{root}/{shard['name']}",
                shard["id_bytes"],
                shard["base"],
                packed,
            )

    manifest = spark.read.parquet(f"{folder}/manifest")
    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if packed else 'array<long>'}"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_shards, schema
    )


def _read_shard(
    filesystem: fs.FileSystem,
    path_prefix: str,
    id_bytes: int,
    base_offset: int,
    packed: bool,
) -> Iterator[pa.RecordBatch]:
    with filesystem.open_input_file(f"{path_prefix}.docs") as docs_file:
        doc_ids = (
            pq.ParquetFile(docs_file).read(use_threads=False)["doc_id"].combine_chunks()
        )
    with filesystem.open_input_file(
        f"{path_prefix}.idx"
    ) as index_file, filesystem.open_input_file(f"{path_prefix}.bin") as token_file:
        doc_offsets = np.frombuffer(index_file.read_buffer(), "<u8").astype(np.int64)
        lengths = np.diff(doc_offsets)
        for start, stop in split_by_size(lengths, _TOKENS_PER_READ):
            bounds = doc_offsets[start : stop + 1] - doc_offsets[start]
            flat_ids = np.frombuffer(
                token_file.read_buffer(int(bounds[-1]) * id_bytes),
                f"<u{id_bytes}",
                bounds[-1],
            )
            if packed:
                token_ids = segments(
                    flat_ids.astype("<u4").view(np.uint8), 4 * bounds
                ).cast(pa.binary())
            else:
                token_ids = to_list_array(bounds, flat_ids.astype(np.int64))
            span_columns = {
                "start": base_offset + doc_offsets[start:stop],
                "n_tokens": lengths[start:stop],
            }
            yield pa.record_batch(
                {"doc_id": doc_ids[start:stop], **span_columns, "token_ids": token_ids}
            )
