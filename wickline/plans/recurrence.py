"""First-order linear recurrences, which no window frame can express."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when


def decay_of(name: str) -> str:
    """Return the name of the decay factor column for the column ``name``."""
    return f"_decay_{name}"


def solve_recurrences(
    df: DataFrame, names: Sequence[str], reset_condition: Column
) -> DataFrame:
    """Replace each named column ``x`` by ``y``, where ``y[i] = decay[i] * y[i - 1] + x[i]``.

    Rows are processed in their existing order within each partition, one Arrow batch at a time.
    The state resets at rows where ``reset_condition`` is true. The decay columns are dropped.
    """
    decay_cols = [decay_of(name) for name in names]
    df = df.withColumns(
        {c: when(reset_condition, 0.0).otherwise(col(c)) for c in decay_cols}
    )

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_values = dict.fromkeys(names, 0.0)
        for batch in batches:
            for name, decay_col in zip(names, decay_cols):
                values = scan(
                    batch[decay_col].to_numpy(),
                    batch[name].to_numpy(),
                    last_values[name],
                )
                last_values[name] = values[-1]
                index = batch.schema.get_field_index(name)
                batch = batch.set_column(
                    index, batch.schema.field(index), pa.array(values)
                )
            yield batch.drop_columns(decay_cols)

    return df.mapInArrow(solve_partition, df.drop(*decay_cols).schema)


def scan(decay: np.ndarray, terms: np.ndarray, initial_value: float) -> np.ndarray:
    """Solve one recurrence with a vectorized prefix scan that doubles its stride at each step."""
    decay = np.concatenate(([0.0], decay))
    values = np.concatenate(([initial_value], terms))
    stride = 1
    while stride < len(values):
        # Masking, unlike multiplying by zero, also stops an overflow from propagating past a reset.
        values[stride:] += decay[stride:] * np.where(
            decay[stride:] > 0, values[:-stride], 0.0
        )
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return values[1:]
