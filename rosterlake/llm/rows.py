"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from rosterlake.operators.joins import lookup
from rosterlake.runtime import materialize

# Maximum number of 16-byte rows in a Bloom filter, regardless of the number of ids.
FILTER_WORDS = 1 << 22


def sanitized_text() -> Column:
    """Return `text` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce("text", lit("")))


def uniform(*values: Column | str, seed: int) -> Column:
    """Hash `values` to a pseudorandom number in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *values), 11) / float(1 << 53)


def pack_row(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with temporary columns."""
    return df.select(struct("*").alias("row"), *_alias_columns(temp_columns))


def unpack_row(packed: DataFrame, **added: Column) -> DataFrame:
    """Reverse `pack_row`. Columns in `added` replace existing columns with the same name."""
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in added
    ]
    return packed.select(
        *(col("row")[name].alias(name) for name in names), *_alias_columns(added)
    )


def build_bloom_filter(df: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter on `doc_id` for use with `split_by_bloom_filter`."""
    word_index, mask = _bloom_filter_slot(col("doc_id"))
    return df.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))


def split_by_bloom_filter(
    documents: DataFrame, ids: DataFrame, condition: Column | bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those matching both the Bloom filter `ids` and `condition`, and the rest.

    `ids` comes from `build_bloom_filter`. No text is shuffled. The false positive rate is about 1%
    at 20 million ids and increases beyond that.
    """
    word_index, mask = _bloom_filter_slot(documents["doc_id"])
    is_match = (
        (ids["word"] == word_index) & (ids["bits"].bitwiseAND(mask) == mask) & condition
    )
    return tuple(
        documents.join(broadcast(ids), is_match, how) for how in ("semi", "anti")
    )


def stratified_sample(labels: DataFrame, rows_per_label: int) -> DataFrame:
    """Sample at most `rows_per_label` distinct, non-null (`doc_id`, `label`) rows per label.

    Sampling is deterministic by id. Rows whose hash is far too high to be selected are filtered
    out before the window, to avoid shuffling all rows of a large label to a single task.
    """
    labels = labels.select("doc_id", "label").dropna().distinct()
    label_counts = labels.groupBy("label").count()
    candidates = lookup(labels, label_counts, "label").withColumn(
        "draw", uniform("doc_id", seed=1)
    )
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy("draw", "doc_id")
    )
    return materialize(
        candidates.filter(col("draw") * col("count") < 2 * rows_per_label + 100)
        .withColumn("place", row_number)
        .filter(col("place") <= rows_per_label)
        .select("doc_id", "label", "place", col("count").alias("label_size"))
    )


def _bloom_filter_slot(doc_id: Column) -> tuple[Column, Column]:
    id_hash = xxhash64(doc_id.cast("bigint"))
    one = lit(1).cast("bigint")
    positions = [
        shiftrightunsigned(id_hash, shift).bitwiseAND(63) for shift in (40, 46, 52, 58)
    ]
    bits = [
        call_function("shiftleft", one, position.cast("int")) for position in positions
    ]
    return pmod(id_hash, lit(FILTER_WORDS)), reduce(lambda a, b: a.bitwiseOR(b), bits)


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
