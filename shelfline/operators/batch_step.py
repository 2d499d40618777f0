"""A hook for transforms that their author prefers to write in pandas."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from shelfline.operators.columns import Schema, to_ddl

Step = Callable[[pd.DataFrame], pd.DataFrame]


def map_batches(rows: DataFrame, step: Step, schema: Schema) -> DataFrame:
    """Apply ``step`` to each batch of a table or a stream.

    The step's columns are matched to ``schema`` by name: extras are dropped, a missing one is an error.
    Batches have any size, so the step must treat each row on its own.
    """
    names = list(schema)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for result in map(step, batches):
            if len(result) == 0:
                continue
            missing = [name for name in names if name not in result.columns]
            if missing:
                raise ValueError(
                    f"the step did not return the declared columns {missing}"
                )
            yield result[names]

    return rows.mapInPandas(run, to_ddl(schema))
