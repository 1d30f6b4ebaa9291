"""Blocks of documents that are held as numbers of their words."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.session import output_path

CHARS_AT_ONCE = 1 << 21


class Numbers(dict):
    """Numbers its keys from 0 as they are first asked for."""

    def __missing__(self, key: object) -> int:
        self[key] = number = len(self)
        return number


def packed(numbers: np.ndarray, width: int = 4) -> bytes:
    """Small whole numbers of up to ``width`` bytes, byte by byte of equal weight, compressed."""
    return pa.compress(numbers.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, n: int, width: int = 4) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, width * n, "zstd", asbytes=True) if n else b"", np.uint8)
    return np.ascontiguousarray(planes.reshape(width, -1).T).view(f"<u{width}").ravel()


def some_at_once(texts: pa.Array, chars: int = CHARS_AT_ONCE) -> Iterator[list[str]]:
    """The texts in runs of bounded length, null as empty."""
    run, size = [], 0
    for text in texts:
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= chars:
            yield run
            run, size = [], 0
    if run:
        yield run


def bucketed(df: DataFrame, column: str, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder, bucketed by ``column``, and read it back: joins on it then don't shuffle it.

    Spark writes buckets to named tables only. The name is given up at once; the files stay.
    """
    spark, table = df.sparkSession, f"{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.options(compression="zstd", path=output_path(spark, name)).bucketBy(buckets, column).saveAsTable(table)
    found = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return found
