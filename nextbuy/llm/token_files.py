"""Read and write token ids as flat binary files that a trainer can memory-map.

A token store is a directory containing:
- `parts/<name>.ids`: the token ids of consecutive documents, as little-endian unsigned integers;
- `parts/<name>.offsets`: each document's start offset in that file plus the end offset, 64-bit;
- `parts/<name>.docs`: the document ids, signed 64-bit;
- `manifest`: Parquet, one row per part with its `name`, `dtype`, counts and `base`, the number of
  tokens in all preceding parts.

Each task attempt writes to unique file names and the manifest is committed last. Files from failed
attempts are therefore never listed, and a store without a manifest is incomplete.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, substring

from nextbuy.functions.arrays import as_lists, lengths_to_offsets
from nextbuy.llm.batches import split_ranges_by_size, slice_text_batches
from nextbuy.llm.expressions import select_id_and_text
from nextbuy.llm.token_encoding import BatchEncoder
from nextbuy.operators.ordered import add_running_total
from nextbuy.operators.skew import repartition_for_fanout
from nextbuy.session import get_shuffle_partitions

PART_BYTES = 256 << 20

_PART_SCHEMA = (
    "part int, name string, dtype string, n_docs long, n_null_ids long, n_tokens long"
)
_RANGE_KEY_CHARS = 256
_SLICE_BYTES = 12 << 20
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int,
    part_bytes: int = PART_BYTES,
) -> None:
    """Encode all texts with a `tokenizers` file and write a new token store in `doc_id` order.

    The only special token added is `end_id` after each document, so a null or empty text encodes
    to just that id. Null ids sort first. Rows with duplicate ids are all written, ordered by text.
    `location` is a path or URI that PyArrow can open on every executor. Parts roll over after about
    `part_bytes` of input, so writer and reader memory usage is independent of corpus size.
    """
    encoder = BatchEncoder(tokenizer_file)
    texts = select_id_and_text(docs)
    sorted_texts = texts.repartitionByRange(
        *_choose_range_partition_keys(texts)
    ).sortWithinPartitions("doc_id", "text")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_text_batches(batches, min(_SLICE_BYTES, part_bytes))
        for part_index, first_slice in enumerate(slices):
            part_slices = _take_leading_slices(chain([first_slice], slices), part_bytes)
            part_metadata = _write_part(part_slices, location, encoder, end_id)
            yield pa.RecordBatch.from_pylist(
                [{"part": np.int32(part_index), **part_metadata}]
            )

    parts = sorted_texts.mapInArrow(write_partition, _PART_SCHEMA).withColumn(
        "task", spark_partition_id()
    )
    parts.write.parquet(f"{location}/written")

    parts = docs.sparkSession.read.schema(parts.schema).parquet(f"{location}/written")
    running_totals = add_running_total(
        parts, ["dtype"], ["task", "part"], col("n_tokens"), "base"
    )
    manifest = running_totals.withColumn("base", col("base") - col("n_tokens"))
    manifest.write.parquet(f"{location}/manifest")


def read_token_files(
    spark: SparkSession, location: str, packed: bool = False
) -> DataFrame:
    """Return `(doc_id, start, ids)` for each stored document; `start` is its global token offset.

    `ids` is an array by default. If `packed`, it is a binary value of little-endian 32-bit
    integers, which is much cheaper.
    """
    manifest = repartition_for_fanout(spark.read.parquet(f"{location}/manifest"))
    read_fn = partial(_read_parts, location=location, packed=packed)
    id_type = "binary" if packed else "array<int>"
    return manifest.mapInArrow(read_fn, f"doc_id long, start long, ids {id_type}")


def open_array(location: str, dtype: str) -> np.ndarray:
    """Open a token store file as an array, memory-mapped if local and read into memory otherwise."""
    filesystem, path = fs.FileSystem.from_uri(location)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else filesystem.open_input_file(path)
    ) as source:
        return np.frombuffer(source.read_buffer(), dtype)


def _choose_range_partition_keys(texts: DataFrame) -> list[Column]:
    """Return the range partition keys, adding a text prefix only if `doc_id` is skewed.

    This avoids sampling texts unless a single id has more rows than an average partition.
    """
    max_rows_per_id, total_rows = (
        texts.groupBy("doc_id").count().agg(F.max("count"), F.sum("count")).first()
    )
    if total_rows and max_rows_per_id > max(
        total_rows / get_shuffle_partitions(texts.sparkSession), 1
    ):
        return [col("doc_id"), substring("text", 1, _RANGE_KEY_CHARS)]
    return [col("doc_id")]


def _take_leading_slices(
    slices: Iterator[pa.RecordBatch], byte_budget: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices until their total size reaches `byte_budget`, leaving the rest unconsumed."""
    for batch in slices:
        yield batch
        if (byte_budget := byte_budget - batch.nbytes) <= 0:
            return


def _write_part(
    slices: Iterator[pa.RecordBatch], location: str, encoder: BatchEncoder, end_id: int
) -> dict:
    dtype = "<u2" if max(encoder.highest_id, end_id) < 1 << 16 else "<u4"

    filesystem, parts_dir = fs.FileSystem.from_uri(f"{location}/parts")
    filesystem.create_dir(parts_dir)
    name = uuid.uuid4().hex
    lengths = []
    doc_ids = []
    null_id_count = 0
    with filesystem.open_output_stream(f"{parts_dir}/{name}.ids") as sink:
        for batch in slices:
            batch_offsets, token_ids = encoder.encode(batch["text"])
            sink.write(np.insert(token_ids.astype(dtype), batch_offsets[1:], end_id))
            lengths.append(np.diff(batch_offsets) + 1)
            doc_ids.append(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            null_id_count += batch["doc_id"].null_count
    offsets = lengths_to_offsets(np.concatenate(lengths))
    for suffix, values in ("offsets", offsets.astype("<u8")), (
        "docs",
        np.concatenate(doc_ids),
    ):
        with filesystem.open_output_stream(f"{parts_dir}/{name}.{suffix}") as sink:
            sink.write(values)
    counts = {
        "n_docs": len(offsets) - 1,
        "n_null_ids": null_id_count,
        "n_tokens": int(offsets[-1]),
    }
    return {"name": name, "dtype": dtype, **counts}


def _read_parts(
    batches: Iterator[pa.RecordBatch], location: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    build_ids_column = _to_binary_array if packed else as_lists
    for part in chain.from_iterable(batch.to_pylist() for batch in batches):
        path_prefix = f"{location}/parts/{part['name']}"
        token_ids = open_array(f"{path_prefix}.ids", part["dtype"])
        doc_ids = open_array(f"{path_prefix}.docs", "<i8")
        offsets = open_array(f"{path_prefix}.offsets", "<u8").astype(np.int64)
        for start, stop in split_ranges_by_size(np.diff(offsets), _TOKENS_PER_BATCH):
            batch_offsets = offsets[start : stop + 1]
            is_null = np.arange(start, stop) < part["n_null_ids"]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids[start:stop], mask=is_null),
                    "start": part["base"] + batch_offsets[:-1],
                    "ids": build_ids_column(
                        batch_offsets - batch_offsets[0],
                        token_ids[batch_offsets[0] : batch_offsets[-1]].astype("<i4"),
                    ),
                }
            )


def _to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
