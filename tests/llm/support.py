"""Small synthetic corpora, and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_VOCABULARY = [
    "".join(random.Random(seed).choices(string.ascii_lowercase, k=2 + seed % 7))
    for seed in range(5_000)
]


def generate_text(seed: int, n_words: int) -> str:
    """Return `n_words` random words. Different seeds produce dissimilar texts."""
    return " ".join(random.Random(seed).choices(_VOCABULARY, k=n_words))


LONG_TEXT = "\n".join(generate_text(-1_000 - line, 20) for line in range(3_000))
# Null, empty and blank texts, a very long one, a duplicate row, a duplicate id and a null id.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n"),
    (904, LONG_TEXT),
    (905, "Ünï cödé 😀\u00a0x \x00 É"),
    (906, generate_text(906, 60)),
    (906, generate_text(906, 60)),
    (907, generate_text(907, 60)),
    (907, generate_text(908, 60)),
    (None, generate_text(909, 60)),
]


def table(spark: SparkSession, schema: str, records: Iterable[Sequence]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def create_documents_df(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    return table(spark, "doc_id long, text string", records)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name needs quoting, all set to "extra"."""
    return df.withColumns(dict.fromkeys([*names, "a.b"], F.lit("extra")))


def read_input_rows(data_dir: object, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(zip(*[arrow_table[column].to_pylist() for column in columns]))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def build_shingles(tokens: Sequence[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]
