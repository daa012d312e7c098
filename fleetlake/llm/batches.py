"""Running a Python function over the documents of each Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from fleetlake.session import shared_folder


def id_and_text(docs: DataFrame, id_col: str, text_col: str, *, binary: bool = False) -> DataFrame:
    """Only the id and the text (a NULL text becomes empty) as ``id`` and ``text``."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), (text.cast("binary") if binary else text).alias("text"))


def id_field(docs: DataFrame, id_col: str) -> StructField:
    """The id column's field, for result schemas that keep the id's type."""
    return StructField(id_col, docs.schema[id_col].dataType, True)


def map_documents(
    docs: DataFrame,
    function: Callable[[Iterator[tuple[list, list]]], Iterator[list]],
    fields: list[StructField],
    *,
    id_col: str,
    text_col: str,
    binary: bool = True,
) -> DataFrame:
    """Apply ``function`` to the documents of each partition, batch by batch.

    The function gets an iterator of (ids, texts) per batch, texts as bytes
    (or strings), and yields lists of result columns in the order of ``fields``.
    """
    schema = StructType(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        pairs = ((b.column(0).to_pylist(), b.column(1).to_pylist()) for b in batches)
        for columns in function(pairs):
            arrays = [pa.array(c, type=f.type) for c, f in zip(columns, arrow, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return id_and_text(docs, id_col, text_col, binary=binary).mapInArrow(run, schema)




def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
