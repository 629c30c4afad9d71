"""Functions over whole texts as Spark columns, fed with Arrow batches cut to a bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from vitrine.llm.words import slices
from vitrine.session import ship_package


def text_function(make: Callable[[], Callable[[pa.Array], pa.Array]], returns: str, shard_bytes: int = 2 << 20):
    """A Spark function of one text column.

    ``make`` runs once per task and returns the function that turns an array of
    texts into an array of results; it sees whole texts, about ``shard_bytes``
    at a time. Marked as not deterministic only so that Spark doesn't run it
    again for every place that uses its result.
    """
    ship_package(SparkSession.active())
    result_type = to_arrow_type(DataType.fromDDL(returns))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = make()
        for batch in batches:
            parts = [function(shard).cast(result_type) for shard in slices(batch, shard_bytes)]
            yield pa.concat_arrays(parts) if parts else pa.array([], result_type)

    return arrow_udf(apply, returns).asNondeterministic()
