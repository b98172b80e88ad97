"""Observed metrics collected during an existing write, with no extra scan or Spark job."""

from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Observation

from firmatlas.functions.expressions import named


class Counters:
    """Named numeric or date aggregates observed on a single DataFrame.

    Attach them after the last shuffle. Only there does Spark count a partition exactly once if its task is retried.
    """

    def __init__(self, **aggregates: str):
        self._aggregates = aggregates
        self._observation = Observation()

    def on(self, df: DataFrame) -> DataFrame:
        return df.observe(self._observation, *named(**self._aggregates))

    @cached_property
    def values(self) -> dict[str, Any]:
        """The observed values. Access only after the DataFrame has been written."""
        return self._observation.get
