"""Dictionary encoding of frequent strings to reduce shuffle size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    isnull,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from tillscope.sources.scratch import materialize

# Together, these limits cap the size of the broadcast dictionary.
_MOST_ENTRIES, _MOST_ENTRY_BYTES = 100_000, 200


class DictionaryEncoder:
    """Map frequent combinations of string column values to integer codes.

    Rows with rare, oversized or null values are left unencoded, so the round trip is lossless
    regardless of the dictionary's contents.
    """

    def __init__(self, sample: DataFrame, text_cols: Sequence[str]):
        self.texts = list(text_cols)
        self.entries = materialize(
            sample.filter(
                sum(octet_length(name) for name in text_cols) <= _MOST_ENTRY_BYTES
            )
            .groupBy(*text_cols)
            .count()
            .filter("count > 1")
            .orderBy(desc("count"), *text_cols)
            .limit(_MOST_ENTRIES)
            .select(*text_cols, monotonically_increasing_id().alias("_code"))
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the text columns with a `_code`, falling back to a `_texts` struct."""
        fallback = when(isnull("_code"), struct(*self.texts)).alias("_texts")
        joined = df.join(broadcast(self.entries), self.texts, "left")
        return joined.select("_code", fallback, *df.drop(*self.texts).columns)

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore the text columns of encoded rows without a shuffle."""
        decoded_columns = {
            name: coalesce(name, col("_texts")[name]) for name in self.texts
        }
        joined = df.join(broadcast(self.entries), "_code", "left")
        return joined.withColumns(decoded_columns).drop("_code", "_texts")
