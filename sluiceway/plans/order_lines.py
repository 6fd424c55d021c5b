"""Dataset configuration for loading order lines, with a referential check against orders.

The source rows are already typed, the master is as large as a fact table, and duplicate keys are
deduplicated.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StructType,
    TimestampNTZType,
)

from sluiceway.dataset import Dataset, Field, Master

_COLUMNS = {
    "l_orderkey": LongType(),
    "l_linenumber": IntegerType(),
    "l_shipdate": TimestampNTZType(),
    "l_partkey": LongType(),
    "l_quantity": DoubleType(),
    "l_extendedprice": DoubleType(),
}

ORDER_LINES = Dataset(
    name="lineitem",
    fields=tuple(
        Field(name, dtype, staged_type=dtype) for name, dtype in _COLUMNS.items()
    ),
    key=("l_orderkey", "l_linenumber"),
    critical=("l_orderkey", "l_linenumber", "l_shipdate"),
    master=Master(
        name="orders",
        schema=StructType().add("o_orderkey", LongType(), nullable=False),
        key="o_orderkey",
        referenced_by="l_orderkey",
        reject_reason="ORPHAN_ORDER",
    ),
    partition_by_range_of=("l_orderkey", 10_000_000),
    latest_by=("l_shipdate", "l_partkey", "l_quantity", "l_extendedprice"),
    count_column="source_rows",
)
