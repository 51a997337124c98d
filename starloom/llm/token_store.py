"""Store a corpus as one concatenated array of token ids, with Elias-Fano encoded document boundaries.

A store is a folder with two Parquet tables. Parquet is only a container format, used so that the binary segments get
Spark's atomic task commits on any file system.

``segments``
    One row per contiguous run of whole documents. ``ids`` holds their concatenated little-endian ids of ``id_width``
    bytes each. ``low_width``, ``low_bits``, ``high_bits`` and ``directory`` are the Elias-Fano encoding of the document
    offsets, from 0 through ``n_tokens``, which takes under two bytes per document instead of a 64-bit offset.
    ``doc_ids`` lists the documents. The segment starts ``offset`` ids into its ``part``, the range written by one task.
``parts``
    The ``part_start`` offset of each part in the full array. It is written last, so it marks the store as complete.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from starloom.llm.batches import map_batches, slice_text_batches
from starloom.llm.elias_fano import EliasFano
from starloom.llm.expressions import text_or_empty
from starloom.llm.tokenizing import Vocabulary
from starloom.operators.joins import lookup

# Bytes of input text per segment.
SEGMENT_BYTES = 4 << 20

_SEGMENTS_SCHEMA = (
    "part int, offset long, n_tokens long, id_width int, ids binary, doc_ids array<long>, "
    "low_width int, low_bits binary, high_bits binary, directory binary"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
# Rows are megabytes in size, so the Parquet writer must check its buffer size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_store(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    compression: str = "zstd",
) -> None:
    """Tokenize every text, append ``end_id`` to it, and write all ids in ascending ``doc_id`` order to a new folder.

    A null or empty text is stored as just ``end_id``. Every row is stored, including duplicates. Ties on id are broken
    by text hash, and null ids sort last. Empty input produces an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    order = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    partitioned = (
        texts.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("part", spark_partition_id())
    )
    encode = partial(
        _encode_segments,
        vocabulary=spark.sparkContext.broadcast(vocabulary),
        id_width=vocabulary.id_width(end_id),
        end_id=end_id,
    )
    segments = map_batches(partitioned, encode, _SEGMENTS_SCHEMA)
    segments.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(
        f"{folder}/segments", compression=compression
    )

    part_sizes = (
        _read_segments(spark, folder)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def read_token_store(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` in the full array, ``n_tokens``, ``ids_crc32`` and ``ids``.

    The checksum is computed over the ids as little-endian 32-bit integers, so it doesn't depend on the stored width.
    """
    segments = lookup(
        _read_segments(spark, folder), spark.read.parquet(f"{folder}/parts"), "part"
    )
    schema = f"{_DOCUMENTS_SCHEMA}, ids array<int>" if with_ids else _DOCUMENTS_SCHEMA
    return map_batches(segments, partial(_decode_segments, with_ids=with_ids), schema)


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{folder}/segments")


def _encode_segments(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, id_width: int, end_id: int
) -> Iterator[list]:
    end_token = end_id.to_bytes(id_width, "little")
    offset = 0
    for batch in slice_text_batches(batches, SEGMENT_BYTES):
        encoded_docs = [
            ids + end_token for ids in vocabulary.value.encode(batch["text"], id_width)
        ]
        bounds = np.cumsum([0, *map(len, encoded_docs)]) // id_width
        header = batch["part"][0].as_py(), offset, bounds[-1], id_width
        segment = (
            *header,
            b"".join(encoded_docs),
            batch["doc_id"].to_pylist(),
            *EliasFano.encode(bounds),
        )
        yield [[value] for value in segment]
        offset += bounds[-1]


def _decode_segments(
    batches: Iterator[pa.RecordBatch], with_ids: bool
) -> Iterator[list]:
    for segment in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        encoded_bounds = EliasFano(*(segment[field] for field in EliasFano._fields))
        bounds = encoded_bounds.select(np.arange(len(segment["doc_ids"]) + 1))
        ids = np.frombuffer(segment["ids"], f"<u{segment['id_width']}").astype("<u4")
        checksums = [
            zlib.crc32(ids[start:end]) for start, end in zip(bounds, bounds[1:])
        ]
        starts = segment["part_start"] + segment["offset"] + bounds[:-1]
        columns = [segment["doc_ids"], starts, np.diff(bounds), checksums]
        yield (
            [*columns, pa.ListArray.from_arrays(bounds, ids.astype(np.int32))]
            if with_ids
            else columns
        )
