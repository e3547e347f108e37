"""Split a backlog of received rows into batches by arrival time."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillscope.functions.dates import moment_literal
from tillscope.operators.ranking import estimate_quantiles


def split_by_arrival_time(df: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split a stored DataFrame into at most `num_batches` batches of similar size.

    Batches are yielded in `received_at` order. Rows with the same timestamp stay in the same batch.
    """
    received_at = col("received_at")
    boundaries = []
    if num_batches > 1:
        probabilities = [i / num_batches for i in range(1, num_batches)]
        (boundaries,) = estimate_quantiles(
            df, ["received_at"], probabilities, accuracy=10 * num_batches
        )
    remaining_df = df
    for boundary in map(moment_literal, sorted(set(boundaries))):
        yield remaining_df.filter(received_at <= boundary)
        remaining_df = df.filter(received_at > boundary)
    yield remaining_df
