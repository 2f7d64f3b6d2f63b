"""Small results kept as local data, so that later jobs neither compute them again nor leave caches behind.

How small is checked when the rows are fetched: of a result that turns out larger, no more than
one row above the bound ever reaches the Spark driver, and the result stays distributed.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

LOCAL_ROWS = 50_000


def local_table(df: DataFrame, local_rows: int = LOCAL_ROWS) -> pa.Table | None:
    """The rows of ``df`` in order, or None if there are more than ``local_rows``."""
    table = df.limit(local_rows + 1).toArrow()
    return table if table.num_rows <= local_rows else None


def from_arrow(df: DataFrame, table: pa.Table, id_name: str | None = None) -> DataFrame:
    """``table``, fetched from ``df``, as a DataFrame; ``id_name`` numbers its rows from 1 in a first column."""
    schema = df.schema
    if id_name is not None:
        table = table.add_column(0, id_name, pa.array(range(1, table.num_rows + 1), pa.int64()))
        schema = StructType([StructField(id_name, LongType()), *schema.fields])
    return df.sparkSession.createDataFrame(table, schema)


def settled(df: DataFrame, local_rows: int = LOCAL_ROWS) -> DataFrame:
    """``df`` computed now and kept as local data if it is small, else cached as it is used."""
    table = local_table(df, local_rows)
    return df.persist() if table is None else from_arrow(df, table)
