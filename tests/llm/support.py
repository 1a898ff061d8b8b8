"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, label int"

SYLLABLES = {
    "en": "th er ing ou an sh wh ed ly ea".split(),
    "de": "sch ung ei ge keit ü tz pf ich ß".split(),
    "fr": "eau é oi ment ç eux è que ier aux".split(),
}

# All intermediate and output column names used by the operators.
CLASHING_NAMES = (
    "row key digest kept keep_id group_size identity node size score label features word bits "
    "copies rate ids lang_pred verdict count content part speaker rank position a.b"
).split()


def words(rng: random.Random, num_words: int, language: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    return " ".join(words(rng, num_words, language))


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    return create_df(
        DOCUMENT_SCHEMA, [(*row, None, None, None)[:5] for row in rows]
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit(name) for name in CLASHING_NAMES}
    return df.withColumns(extra_columns | {"tags": create_map(lit("k"), lit(1))})


def assert_extra_columns_unchanged(df: DataFrame, *replaced_columns: str) -> None:
    assert len(set(df.columns)) == len(df.columns)
    for row in df.collect():
        assert all(
            row[name] == name for name in CLASHING_NAMES if name not in replaced_columns
        )
        assert row.tags == {"k": 1}
