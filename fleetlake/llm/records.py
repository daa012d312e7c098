"""Token ids as length-delimited binary records with an offset index.

A record file is a sequence of frames::

    uint64  payload length        uint32  masked checksum of the length
    bytes   payload               uint32  masked checksum of the payload

all little-endian; the payload is the document's ids as unsigned 16- or
32-bit integers. A masked checksum is the CRC-32 rotated right by 15 bits
plus a constant, so that a checksum stored inside checked data stays sound.

The index, a Parquet table beside the files, has a row per record: where it
lies and how many ids come before it. Only files that the index names count,
so what a lost or repeated task attempt left behind is never read. Reading
takes index rows in any order, which is how records are read shuffled.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from fleetlake.llm.batches import id_and_text, id_field, map_documents
from fleetlake.llm.tokens import encoder

HEADER = struct.Struct("<QI")
CHECKSUM = struct.Struct("<I")
MASK = 0xA282EAD8

#: Neighbouring records are read together up to this many bytes.
READ_BYTES = 8 << 20


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record as it lies in the file."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, CHECKSUM.pack(masked_checksum(length)), payload, CHECKSUM.pack(masked_checksum(payload))))


def payload_of(record: bytes) -> bytes:
    """The payload of one framed record; raises ValueError if it is damaged."""
    if len(record) < HEADER.size + CHECKSUM.size:
        raise ValueError("record is cut off")
    length, check = HEADER.unpack_from(record)
    if masked_checksum(record[:8]) != check or len(record) != HEADER.size + length + CHECKSUM.size:
        raise ValueError("record has a damaged length")
    payload = record[HEADER.size : HEADER.size + length]
    if CHECKSUM.unpack_from(record, HEADER.size + length)[0] != masked_checksum(payload):
        raise ValueError("record has a damaged payload")
    return payload


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_json: str,
    *,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode all texts and write them to ``folder`` in ascending id order.

    ``folder`` is a new folder on storage that all executors share (a local
    path, or any address that pyarrow's file systems open). Texts are ranged
    over the tasks by id, ties by a hash of the text, and each task writes one
    file; NULL ids come first. A NULL or empty text has only the end id; rows
    that repeat an id keep a record each. An empty table gives an empty index.
    """
    fields = [id_field(docs, id_col)]
    fields += [StructField("part", IntegerType()), StructField("file", StringType()), StructField("width", IntegerType())]
    fields += [StructField(c, LongType()) for c in ("offset", "n_bytes", "start_in_part", "n_tokens")]

    def write(batches: Iterator[tuple[list, list]]) -> Iterator[list]:
        ids = encoder(tokenizer_json)
        end = np.array([end_id], ids.kind).tobytes()
        part = TaskContext.get().partitionId()
        store, path = FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"part-{part:05d}-{uuid.uuid4().hex}.records"
        offset = tokens = 0
        rows = []
        with store.open_output_stream(f"{path}/{name}") as file:
            for doc_ids, texts in batches:
                for doc, text in zip(doc_ids, texts, strict=True):
                    payload = ids.encode(text) + end
                    record = frame(payload)
                    file.write(record)
                    count = len(payload) // len(end)
                    rows.append((doc, part, name, len(end), offset, len(record), tokens, count))
                    offset += len(record)
                    tokens += count
        # Rows of the index leave only once the file is complete.
        for first in range(0, len(rows), 10_000):
            yield list(zip(*rows[first : first + 10_000], strict=True))

    by_id = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    ordered = id_and_text(docs, id_col, text_col).repartitionByRange(*by_id).sortWithinPartitions(*by_id)
    renamed = ordered.select(F.col("id").alias(id_col), F.col("text").alias("text"))
    index = map_documents(renamed, write, fields, id_col=id_col, text_col="text", binary=False)
    index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The offset index with ``start``: the ids of all records before each one."""
    index = spark.read.parquet(f"{folder}/index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("ids"))  # one row per file
    parts = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("ids_before"))
    return index.join(parts, "part").withColumn("start", F.col("ids_before") + F.col("start_in_part")).drop("ids_before")


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records of the given index rows, in their order, checking every checksum.

    Returns the index's columns and ``token_ids``: the ids as little-endian
    unsigned 32-bit integers.
    """
    schema = StructType([*index.schema.fields, StructField("token_ids", BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        opened, file = None, None
        for batch in batches:
            places = list(zip(*(batch[c].to_pylist() for c in ("file", "offset", "n_bytes", "width")), strict=True))
            first = 0
            while first < len(places):
                name, begin, end, _ = places[first]
                end += begin
                last = first + 1
                while last < len(places) and places[last][:2] == (name, end) and end - begin < READ_BYTES:
                    end += places[last][2]
                    last += 1
                if name != opened:
                    if file:
                        file.close()
                    opened, file = name, store.open_input_file(f"{path}/{name}")
                file.seek(begin)
                data = file.read(end - begin)
                ids = [
                    np.frombuffer(payload_of(data[at - begin : at - begin + size]), f"<u{width}").astype("<u4").tobytes()
                    for _, at, size, width in places[first:last]
                ]
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(ids, pa.binary())], names=[*batch.schema.names, "token_ids"]
                )
                first = last
        if file:
            file.close()

    return index.mapInArrow(read, schema)
