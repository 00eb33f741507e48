import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from larder.llm.encoder import resolve_tokenizer_path
from larder.llm.queries import BYTE_TOKENIZER
from larder.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, text

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


def file_order(row):
    return row[0] is not None, row[0], zlib.crc32((row[1] or "").encode())


def compute_expected_rows(rows, eos_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    offset = 0
    for doc_id, content in sorted(rows, key=file_order):
        token_ids = [
            *tokenizer.encode(content or "", add_special_tokens=False).ids,
            eos_id,
        ]
        yield doc_id, offset, len(token_ids), token_ids
        offset += len(token_ids)


@pytest.fixture
def several_shards(spark):
    spark.conf.set(COALESCE_PARTITIONS_KEY, "false")
    yield
    spark.conf.unset(COALESCE_PARTITIONS_KEY)


def test_round_trip_across_multiple_shards(spark, tmp_path, several_shards):
    output_dir = tmp_path / "with space"
    texts = [
        *EDGE_CASE_TEXTS,
        "a  <|endoftext|> b",
        text(0, 30_000),
        *(text(seed, 30) for seed in range(40)),
    ]
    rows = [(1000 - 31 * i, content) for i, content in enumerate(texts)]
    rows += [(None, "no id"), (7, "b"), (7, "a")]
    write_token_files(
        make_documents_df(spark, rows),
        str(output_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        2,
    )
    # Simulate a partial file left behind by a failed task.
    (output_dir / "shard-000001-lost.bin").write_bytes(b"\x01")

    expected = list(compute_expected_rows(rows, 2))
    assert (
        list(
            map(
                tuple,
                read_token_files(spark, str(output_dir)).orderBy("start").collect(),
            )
        )
        == expected
    )

    shards = spark.read.parquet(f"{output_dir}/manifest").orderBy("shard").collect()
    token_ids = np.concatenate(
        [np.memmap(output_dir / f"{shard.name}.bin", "<u2", "r") for shard in shards]
    )
    offsets = [
        shard.base + np.memmap(output_dir / f"{shard.name}.idx", "<u8", "r")[:-1]
        for shard in shards
    ]
    assert len(shards) == 3
    assert token_ids.tolist() == [token for row in expected for token in row[3]]
    assert np.concatenate(offsets).tolist() == [row[1] for row in expected]


def test_large_token_ids_are_stored_as_uint32(spark, folder):
    write_token_files(
        make_documents_df(spark, [(1, "a")]),
        folder,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        70_000,
    )
    expected_bytes = np.array([64, 70_000], "<u4").tobytes()
    assert next(Path(folder).glob("*.bin")).read_bytes() == expected_bytes
    assert (
        read_token_files(spark, folder, packed=True).first().token_ids == expected_bytes
    )


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(spark, folder):
    write_token_files(
        make_documents_df(spark, []), folder, resolve_tokenizer_path(BYTE_TOKENIZER), 2
    )
    assert read_token_files(spark, folder).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, [(1, "a")]),
            folder,
            resolve_tokenizer_path(BYTE_TOKENIZER),
            2,
        )
