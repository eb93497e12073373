"""Running a user's own record, combine and reduce functions.

These are the only operators that execute user Python, always over Arrow batches:

* ``flat_map``: a record function, one input record to any number of output rows
  (``mapInArrow``; no shuffle).
* ``reduce_groups``: a grouped function that receives a key and an *iterator* of pandas
  batches of its values, so a hot key streams through it instead of being held in memory.
* ``combine``: an associative, commutative fold applied to each partition before the shuffle
  and again after it; it may run any number of times without changing the result.
* ``map_reduce``: mapper, optional combiner and optional reducer chained lazily; without a
  reducer the job is map-only and has no shuffle.
* ``register_aggregate``: an aggregate function with a mergeable state, called from SQL.

A mapper is a DataFrame transformation, so a mapper written with built-in Column functions
stays in the JVM; wrap a Python record function with ``flat_map`` to use it as a mapper.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import ArrowUDFType
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.session import ship_package

RecordFunction = Callable[..., Iterable[tuple]]
Fold = Callable[[pd.DataFrame], pd.DataFrame]
GroupFunction = Callable[[tuple, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


def _schema(df: DataFrame, ddl: str | StructType) -> StructType:
    if isinstance(ddl, StructType):
        return ddl
    return StructType.fromDDL(ddl)


def flat_map(
    df: DataFrame,
    fn: RecordFunction,
    output: str | StructType,
    inputs: tuple[str, ...] = ("line",),
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Call ``fn(*input_values)`` once per record; each tuple it yields becomes a row.

    ``carry`` columns of the record are put in front of every row it produces. The output
    does not depend on how the input is split, because ``fn`` sees one record at a time.
    """
    out_schema = _schema(df, output)
    carried = df.select(*carry).schema.fields if carry else []
    schema = StructType(list(carried) + list(out_schema.fields))
    columns = list(dict.fromkeys(carry + inputs))
    kinds = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            origin, rows = [], []
            values = [batch.column(columns.index(c)).to_pylist() for c in inputs]
            for i, record in enumerate(zip(*values, strict=True)):
                for produced in fn(*record):
                    origin.append(i)
                    rows.append(tuple(produced))
            kept = [batch.column(columns.index(c)).take(pa.array(origin, pa.int64())) for c in carry]
            made = [pa.array([row[k] for row in rows], kinds.field(len(kept) + k).type) for k in range(len(out_schema))]
            yield pa.RecordBatch.from_arrays(kept + made, kinds.names)

    ship_package(df.sparkSession)
    return df.select(*columns).mapInArrow(run, schema)


def register_record_function(spark, name: str, fn: RecordFunction, output: str) -> None:
    """Make a record function callable from SQL as a table function, e.g.
    ``SELECT t.* FROM lines, LATERAL name(line) t``. Rows cross to Python in Arrow batches."""
    from pyspark.sql.functions import udtf

    class RecordFunctionTable:
        def eval(self, *values):
            yield from fn(*values)

    spark.udtf.register(name, udtf(RecordFunctionTable, returnType=output, useArrow=True))


def reduce_groups(df: DataFrame, keys: list[str], fn: GroupFunction, output: str | StructType) -> DataFrame:
    """Call ``fn(key, batches)`` once per key with an iterator over its values in pandas batches."""

    def run(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from fn(key, batches)

    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInPandas(run, _schema(df, output))


def _fold_batches(fold: Fold) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fold(pdf)

    return run


def _fold_sorted(fold: Fold, keys: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Folds batches sorted by key; only the last key of a batch can go on in the next one."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for pdf in batches:
            if pdf.empty:
                continue
            folded = fold(pdf if held is None else pd.concat([held, pdf], ignore_index=True))
            open_key = pd.Series(True, index=folded.index)
            for key in keys:
                last = pdf[key].iloc[-1]
                open_key &= folded[key].isna() if pd.isna(last) else folded[key] == last
            held = folded[open_key]
            if not open_key.all():
                yield folded[~open_key]
        if held is not None:
            yield held

    return run


def combine(df: DataFrame, keys: list[str], fold: Fold, before_shuffle: bool = True) -> DataFrame:
    """Fold rows with equal keys: each batch first (unless ``before_shuffle`` is False), then once
    more after hash-partitioning and sorting by the keys, which gives one row set per key.

    ``fold`` takes and returns a pandas DataFrame with the schema of ``df``; it must be
    associative and commutative. A task holds one batch and one folded row set at a time, and a
    hot key costs one row set per batch at the shuffle.
    """
    ship_package(df.sparkSession)
    partial = df.mapInPandas(_fold_batches(fold), df.schema) if before_shuffle else df
    return partial.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(_fold_sorted(fold, keys), df.schema)


def map_reduce(
    df: DataFrame,
    mapper: Callable[[DataFrame], DataFrame] | None = None,
    keys: list[str] | None = None,
    combiner: Fold | None = None,
    reducer: GroupFunction | Fold | None = None,
    output: str | StructType | None = None,
) -> DataFrame:
    """A user's job: mapper (identity when None), then combiner and reducer by ``keys``.

    With no reducer the job is map-only: the mapper's rows are the result and nothing is
    shuffled. A grouped ``reducer`` needs ``output``; a fold reducer keeps the mapped schema.
    """
    mapped = mapper(df) if mapper is not None else df
    if reducer is None:
        return mapped
    if not keys:
        raise ValueError("a reduce step needs its grouping keys")
    staged = mapped.mapInPandas(_fold_batches(combiner), mapped.schema) if combiner is not None else mapped
    if output is None:
        return combine(staged, keys, reducer, before_shuffle=False)
    return reduce_groups(staged, keys, reducer, output)


def sum_fold(keys: list[str], value: str) -> Fold:
    """A fold that adds ``value`` per key: the classic combiner and reducer of a count."""

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.groupby(keys, as_index=False, sort=False, dropna=False)[value].sum()

    return fold


def top_rows_fold(keys: list[str], order: list[tuple[str, bool]], n: int) -> Fold:
    """A fold that keeps the first ``n`` rows per key under ``order`` ((column, ascending) pairs)."""
    by = [c for c, _ in order]
    asc = [a for _, a in order]

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.sort_values(by, ascending=asc, kind="mergesort").groupby(keys, sort=False, dropna=False).head(n)

    return fold


def top_rows_reducer(order: list[tuple[str, bool]], n: int, columns: list[str]) -> GroupFunction:
    """A grouped reducer that streams a key's batches and emits its first ``n`` rows with a rank."""
    by = [c for c, _ in order]
    asc = [a for _, a in order]

    def reduce(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = None
        for pdf in batches:
            both = pdf if best is None else pd.concat([best, pdf], ignore_index=True)
            best = both.sort_values(by, ascending=asc, kind="mergesort").head(n)
        if best is not None and len(best):
            out = best.reset_index(drop=True)
            out["rank"] = range(1, len(out) + 1)
            yield out[columns]

    return reduce


class Aggregate(NamedTuple):
    """A user's aggregate function with a state that can be merged.

    ``state`` turns some of a group's values into a row of type ``state_type``, ``merge`` turns several such
    rows into one, and ``result`` turns the last one into a value of type ``result_type``. Values and states
    come as Arrow arrays. Merged in any split and order, the states must give the same result.
    """

    state_type: str
    result_type: str
    state: Callable[[pa.Array], dict[str, Any]]
    merge: Callable[[pa.StructArray], dict[str, Any]]
    result: Callable[[dict[str, Any]], Any]


def register_aggregate(spark: SparkSession, name: str, aggregate: Aggregate) -> None:
    """Makes a user's aggregate callable from SQL.

    ``name(value)`` works with GROUP BY like a built-in function, but has all values of a group in one
    task's memory. For groups of any size, ``name_state(value)`` aggregates pieces of them;
    ``name_merged(state)`` and ``name_values(state)`` give the result of all pieces and their number of
    non-null values. ``group_in_pieces`` writes such a statement.
    """

    def whole(values: pa.Array) -> Any:
        return aggregate.result(aggregate.state(values))

    def state(values: pa.Array) -> Any:
        return {"n": len(values) - values.null_count, "state": aggregate.state(values)}

    def merged(states: pa.Array) -> Any:
        return aggregate.result(aggregate.merge(states.field("state")))

    def count(states: pa.Array) -> Any:
        return pc.sum(states.field("n")).as_py()

    ship_package(spark)
    kinds = {whole: aggregate.result_type, state: f"struct<n bigint, state {aggregate.state_type}>", merged: aggregate.result_type, count: "bigint"}
    for suffix, fn in (("", whole), ("_state", state), ("_merged", merged), ("_values", count)):
        spark.udf.register(name + suffix, F.arrow_udf(fn, kinds[fn], ArrowUDFType.GROUPED_AGG))


def group_in_pieces(function: str, value: str, key: str, table: str, piece_rows: int = 100_000) -> str:
    """A SQL statement for ``key``, ``n`` (its non-null values) and ``result``, the registered aggregate of them.

    Neighbouring rows form pieces of ``piece_rows`` at most, which are aggregated first, wherever a key's
    rows lie. So no task holds more than one piece and the small states of a key.
    """
    return f"""
    SELECT {key}, {function}_values(state) AS n, {function}_merged(state) AS result FROM (
        SELECT {key}, {function}_state({value}) AS state
        FROM (SELECT {key}, {value}, monotonically_increasing_id() DIV {piece_rows} AS piece FROM {table})
        GROUP BY {key}, piece)
    GROUP BY {key}
    """


def _spread_state(values: pa.Array) -> dict[str, Any]:
    found = np.asarray(values.drop_null(), float)
    mean = float(found[0] + (found - found[0]).mean()) if len(found) else 0.0
    return {"n": len(found), "mean": mean, "squares": float(((found - mean) ** 2).sum())}


def _spread_merge(states: pa.StructArray) -> dict[str, Any]:
    n, mean, squares = (np.asarray(states.field(name), float) for name in ("n", "mean", "squares"))
    mean, squares, n = mean[n > 0], squares[n > 0], n[n > 0]
    if not len(n):
        return {"n": 0, "mean": 0.0, "squares": 0.0}
    away = mean - mean[0]  # exactly 0 if all means are equal
    middle = float((n * away).sum() / n.sum())
    return {"n": int(n.sum()), "mean": float(mean[0] + middle), "squares": float((squares + n * (away - middle) ** 2).sum())}


#: The population standard deviation: NULL without values, exactly 0 if all are equal.
SPREAD = Aggregate(
    "struct<n bigint, mean double, squares double>",
    "double",
    _spread_state,
    _spread_merge,
    lambda state: (state["squares"] / state["n"]) ** 0.5 if state["n"] else None,
)
