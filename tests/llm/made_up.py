"""Small test corpora. All texts, addresses, numbers and credentials here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, length, lit

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal columns.
CLASHING_NAMES = (
    *(
        "row_key",
        "document",
        "edited",
        "spans",
        "words",
        "n_words",
        "kept",
        "data",
        "start",
    ),
    *(
        "fingerprint",
        "root",
        "component_id",
        "ids",
        "kind",
        "owner",
        "vector",
        "a.b `c`",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "one",
    "One TWO",
    "a\x00b \x1c\x85\xa0  c﻿ \x7f x\x7fy ~",
    "naïve İstanbul ΟΔΟΣ straße é ́ 日本語のテキスト 🙂👩‍👩‍👧 𝔘𝔫𝔦 ٣٤ ½ ࢏\U00010940",
    "it's they're we'LL i've 'r 'l ''re  two  \n\n  spaces \t\n",
    "<|endoftext|>a <|endoftext|>  <|endoftext|><|endoftext|>!<|endof <|startoftext|>",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate multiline text of random words, some with accented characters."""
    rng = random.Random(seed)
    syllables = [
        "th",
        "er",
        "on",
        "ing",
        "lé",
        "ka",
        "mü",
        "sto",
        "ri",
        "an",
        "qu",
        "el",
        "vo",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(word + ("\n" if rng.random() < 0.03 else " ") for word in words)


def generate_short_words(seed: int, n_words: int) -> str:
    """Generate a single line of random three-letter words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioubdklmnrst", k=3)) for _ in range(n_words))


def edge_case_documents() -> list[Document]:
    """Return unusual and very long texts, null ids, an id with two texts, and duplicate rows."""
    duplicate_doc = (-7, generate_text(1, 120))
    return [
        *enumerate(EDGE_CASE_TEXTS, start=1000),
        *[
            (None, generate_text(2, 90)),
            (None, None),
            (2**62, generate_text(3, 40)),
            (2**62, generate_text(4, 40)),
        ],
        *[
            duplicate_doc,
            duplicate_doc,
            (1100, generate_text(5, 30_000)),
            (1101, "a" * 70_000),
        ],
    ]


def documents(
    spark: SparkSession, rows: Iterable[Document], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from `rows`, adding a null `source`, `n_chars` and `CLASHING_NAMES` columns."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    clashing_columns = [
        create_map(lit(name), lit(1)).alias(name) for name in CLASHING_NAMES
    ]
    source = lit(None).cast("string").alias("source")
    n_chars = length("text").cast("long").alias("n_chars")
    docs_df = spark.createDataFrame(table).repartition(n_partitions)
    return docs_df.select("*", source, n_chars, *clashing_columns)
