"""Synthetic documents for testing the text operators."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = "row cut others statistics score claim repeat keep_id root edition runs ids block with.dot".split()


def generate_words(seed: int, count: int) -> list[str]:
    """Generate a deterministic sequence of ``count`` synthetic words that differs for each seed."""
    rng = Random(seed)
    return [
        "".join(rng.choices(["ka", "lo", "mi", "nü", "sa", "te", "vo", "ri"], k=4))
        for _ in range(count)
    ]


def join_words(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


LONG_TEXT = join_words(generate_words(1, 30_000))

EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Word"),
    (5, "word"),
    (6, join_words(generate_words(2, 70))),
    (6, join_words(generate_words(2, 70))),
    (7, join_words(generate_words(3, 60))),
    (7, join_words(generate_words(4, 20), generate_words(2, 70))),
    (None, join_words(generate_words(2, 70))),
    (None, "no id"),
    (-(2**62), "茶室 😀 e\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}\x00 ΟΔΟΣ.\r\n"),
    (8, LONG_TEXT),
    (2**62, LONG_TEXT + " end"),
    (9, "x" * 20_000),
]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text)`` rows and add ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_struct_array(
        pa.array(list(rows), pa.struct({"doc_id": pa.int64(), "text": pa.string()}))
    )
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


def sample_rows(
    data_dir: str, name: str = "documents", columns: Iterable[str] = ("doc_id", "text")
) -> list[tuple]:
    """Read a sample table as tuples, sorted by the first column."""
    return sorted(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
