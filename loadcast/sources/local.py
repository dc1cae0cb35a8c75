"""Small DataFrames built from driver-side rows, such as a job summary."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame with the given DDL schema. Missing fields become null and extra fields are ignored.

    Going through Arrow gives a local relation, whose size the planner knows and which needs no Python worker to read.
    """
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
