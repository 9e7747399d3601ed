"""Row layout operators: replication and repartitioning."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def replicate_rows(df: DataFrame, n: int | None) -> DataFrame:
    """Each row exactly ``n`` times; unchanged for n of 1, 0, negative or None.

    A generator over a literal sequence: narrow, no join and no shuffle, and
    the input is read once whatever ``n`` is.
    """
    if n is None or n <= 1:
        return df
    return df.select("*", F.explode(F.sequence(F.lit(1), F.lit(int(n)))).alias("_copy")).drop(
        "_copy"
    )


#: Rows in a block of columns; in longer ones values hardly repeat more often.
BLOCK_ROWS = 8192
#: Bytes of rows that a task gathers at most before it cuts them into blocks.
GATHERED_BYTES = 64 << 20


def _packed(rows: pa.Table) -> bytes:
    """The rows as one compressed Arrow stream, each text stored once."""
    columns = [c.combine_chunks().dictionary_encode() if pa.types.is_string(c.type) else c for c in rows.columns]
    table = pa.Table.from_arrays(columns, names=rows.column_names)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(block: pa.Scalar) -> Iterator[pa.RecordBatch]:
    """The rows of a block, as they were before :func:`_packed`."""
    for batch in pa.ipc.open_stream(block.as_buffer()):
        columns = [c.dictionary_decode() if pa.types.is_dictionary(c.type) else c for c in batch.columns]
        yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)


def _can_be_packed(df: DataFrame) -> bool:
    """False for streams, which can't be sorted, and for what Arrow can't carry."""
    return bool(df.columns) and not df.isStreaming and not any("interval" in f.dataType.simpleString() for f in df.schema)


def _sort_key(field: T.StructField) -> Column:
    """The column, or its text where its type has no order."""
    nested = isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType, T.VariantType))
    return F.col(field.name).cast("string") if nested else F.col(field.name)


def repartition_rows(df: DataFrame, n: int | None) -> DataFrame:
    """Deal the rows evenly into exactly ``n`` partitions; unchanged for 0 or None.

    Rows travel in compressed blocks of columns.  These take less than half
    the room of single rows, which counts where few partitions each fetch a
    large share of the table.
    """
    if not n or n <= 0:
        return df
    n = int(n)
    if not _can_be_packed(df):
        return df.repartition(n)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId()  # tasks with few rows begin at different partitions
        held: list[pa.RecordBatch] = []

        def blocks() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held)
            ends = [rows.num_rows * i // n for i in range(n + 1)]
            for i, (start, end) in enumerate(zip(ends, ends[1:])):
                if end > start:
                    block = _packed(rows.slice(start, end - start))
                    yield pa.RecordBatch.from_pydict({"part": pa.array([(first + i) % n], pa.int32()), "block": [block]})

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= n * BLOCK_ROWS or sum(b.nbytes for b in held) >= GATHERED_BYTES:
                yield from blocks()
                held.clear()
                first += 1
        if held:
            yield from blocks()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column("block"):
                yield from _unpacked(block)

    # Numbered columns, since names may repeat; rows in an order of their own,
    # so that a task that runs again cuts the same blocks.
    rows = df.toDF(*map(str, range(len(df.columns))))
    ordered = rows.sortWithinPartitions(*map(_sort_key, rows.schema))
    dealt = ordered.mapInArrow(pack, "part int, block binary").repartitionById(n, "part")
    return dealt.mapInArrow(unpack, rows.schema).toDF(*df.columns)
