"""Applying a Python function to the texts of a DataFrame, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, longer if ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_texts(docs: DataFrame, start: Callable[[], Callable[[str], tuple]],
              columns: str) -> DataFrame:
    """``doc_id`` with new columns computed from each text (missing: empty).

    ``start`` runs once for every task and returns the function from a text
    to the values of ``columns`` (a schema in SQL notation).  Executors hold
    one batch at a time; no rows are shuffled.
    """
    names = StructType.fromDDL(columns).fieldNames()

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            rows = [function(text or "") for text in batch.column("text").to_pylist()]
            values = zip(*rows) if rows else ((),) * len(names)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(v, type=t) for v, t in zip(values, types))],
                ["doc_id", *names])

    from pyspark.sql.pandas.types import to_arrow_type
    types = [to_arrow_type(f.dataType) for f in StructType.fromDDL(columns)]
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {key}, {columns}")
