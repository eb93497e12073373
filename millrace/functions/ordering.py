"""Global ordering: positions, running totals and neighbours, computed without a single-task window.

All three sort by ranges once and write the sorted rows to the checkpoint folder. Range bounds come from
a sample, so two separately planned sorts of the same rows may cut them differently; what is read
back twice has the same partitions in the same order, even after an executor is lost. What one
partition needs from those before it is one row for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from millrace.session import checkpoint_root

# monotonically_increasing_id puts the partition index in the upper 31 bits and the row's
# index inside its partition in the lower 33 bits.
_PARTITION_SHIFT = 33


def _range_sorted(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """The rows in ``order`` with the partition they lie in (``_part``) and their place there (``_idx``)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    place = F.monotonically_increasing_id()
    return ordered.withColumn("_mid", place).select(
        *df.columns,
        F.shiftright("_mid", _PARTITION_SHIFT).cast("int").alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << _PARTITION_SHIFT) - 1)).alias("_idx"),
    )


def _before_partition(sums: DataFrame, column: str) -> Column:
    """The sum of a column over the partitions before each one (one row for each partition)."""
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(before), F.lit(0))


def with_position(df: DataFrame, order: list[Column | str], position: str = "pos") -> DataFrame:
    """Sort ``df`` globally by ``order`` and number the rows 1, 2, 3, ... in that order.

    A window ``row_number()`` without ``partitionBy`` would pull every row into one task. Here each
    partition numbers its own rows and adds the rows of those before it. The sort runs when this
    function is called. ``order`` must be a total order (end with a unique key) for the numbering
    to be repeatable.
    """
    tagged = _range_sorted(df, order)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select("_part", _before_partition(counts, "_n").alias("_start"))
    numbered = tagged.join(F.broadcast(starts), "_part")
    return numbered.select((F.col("_start") + F.col("_idx") + 1).alias(position), *df.columns)


def with_running_total(df: DataFrame, order: list[Column | str], value: str, before: str = "before") -> DataFrame:
    """Adds ``before``: the exact sum (DECIMAL(38,0)) of ``value`` over all rows that come earlier in ``order``.

    Each partition adds up its own rows, on top of the sum of those before it.
    """
    tagged = _range_sorted(df.withColumn(before, F.col(value).cast("decimal(38,0)")), order)
    sums = tagged.groupBy("_part").agg(F.sum(before).alias("_sum"))
    starts = sums.select("_part", _before_partition(sums, "_sum").alias("_start"))
    earlier = Window.partitionBy("_part").orderBy("_idx").rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum(before).over(earlier), F.lit(0)) + F.col("_start")
    summed = tagged.join(F.broadcast(starts), "_part")
    return summed.select(*df.columns, total.cast("decimal(38,0)").alias(before))


def secondary_sort(df: DataFrame, group: list[Column | str], order: list[Column | str], rank: str = "rank") -> DataFrame:
    """Rows grouped by a coarse key and ranked inside each group by a finer order.

    The rank is a window ``row_number``; a following filter on it (``rank <= k``) lets Spark
    keep only the top rows of each group before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int"))


def with_previous(df: DataFrame, group: list[str], order: list[Column | str], columns: list[str]) -> DataFrame:
    """Adds ``prev_<c>`` for each of ``columns``: the value of the previous row of the same
    group in ``order``, and ``has_prev``. Rows with a null in ``group`` have no previous row.

    A per-group window would put a whole group in one task. Here rows are sorted by (group, order)
    once, however many partitions a group spreads over; each partition shifts its own rows by one and
    starts with the last row of the partition before it.
    """
    needed = list(dict.fromkeys([*group, *columns]))
    tagged = _range_sorted(df, [*group, *order])
    # One row for each partition.
    lasts = tagged.groupBy("_part").agg(F.max_by(F.struct(*needed), "_idx").alias("last")).orderBy("_part").toArrow()
    parts, last = lasts["_part"].to_pylist(), lasts["last"].combine_chunks()
    kinds = {f.name: f.dataType for f in df.schema}
    schema = StructType([*df.schema, *[StructField(f"prev_{c}", kinds[c]) for c in columns], StructField("has_prev", BooleanType())])
    schema = StructType([StructField(f.name, f.dataType) for f in schema])

    def shift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried: dict[str, pa.Array] = {}
        for batch in filter(len, batches):
            if not carried:
                own = parts.index(batch.column(len(batch.schema) - 1)[0].as_py())
                carried = {c: last.field(c).slice(max(own - 1, 0), min(own, 1)) for c in needed}
            before = {}
            for c in needed:
                values = batch.column(batch.schema.get_field_index(c))
                start = carried[c].cast(values.type) if len(carried[c]) else pa.nulls(1, values.type)
                before[c] = pa.concat_arrays([start, values.slice(0, len(values) - 1)])
                carried[c] = values.slice(len(values) - 1)
            same = pa.array([True] * len(batch))
            for c in group:
                same = pc.and_(same, pc.fill_null(pc.equal(before[c], batch.column(batch.schema.get_field_index(c))), False))
            found = [pc.if_else(same, before[c], pa.nulls(len(batch), before[c].type)) for c in columns]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found, same], schema.fieldNames())

    return tagged.select(*df.columns, "_part").mapInArrow(shift, schema)
