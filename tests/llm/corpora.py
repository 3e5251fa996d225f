"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
import re

from pyspark.sql.functions import lit

from riskframe.llm.tables import SCHEMAS
from riskframe.operators.rows import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "no break and\x1cseparators\x85stay",
    "﻿😀 astral 𝒜𝓑 é é İ ß \x00 nul",
    "x" * 30_000,
    "echo " * 5_000,
    "1234567890 !?",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng, length, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def make_language_generator(name):
    """Return a text generator for a synthetic language of 30 syllables, seeded by ``name``."""
    syllable_rng = random.Random(name)
    syllables = [
        "".join(
            map(syllable_rng.choice, ("bcdfghklmnprstvz", "aeiouéö", ["", *"lnrs"]))
        )
        for _ in range(30)
    ]

    def generate_text(rng, length):
        return " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)
        )

    return generate_text


def documents(spark, texts, partitions=3):
    """Create a DataFrame from texts or explicit ``(doc_id, text)`` pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )


def make_full_documents(spark, rows):
    """Create a DataFrame with the full ``documents`` schema from (id, text, language, source) rows."""
    rows = [(*row, row[1] and len(row[1]) or 0) for row in rows]
    return create_local_df(spark, rows, SCHEMAS["documents"]).repartition(3)


def with_clashing_columns(df, *output_columns):
    """Add columns whose names collide with an operator's output and intermediate columns."""
    names = [
        *output_columns,
        "key",
        "_key",
        "_fields",
        "id",
        "start",
        "count",
        "row",
        "group",
        "a.b",
    ]
    return df.select("*", *(lit("mine").alias(name) for name in names))


def assert_other_columns_preserved(result):
    assert len(result.columns) == len(set(result.columns))
    passthrough_df = result.select(
        "key", "_key", "_fields", "id", "start", "count", "row", "`a.b`"
    )
    assert {value for row in passthrough_df.collect() for value in row} == {"mine"}
