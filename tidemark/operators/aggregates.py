"""Aggregates written in Python whose partial results can be merged."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Groups that a task aggregates before it passes their partial results on.
GROUPS_IN_TASK = 50_000
#: Partial results of one group are merged in so many parts first.
MERGE_PARTS = 64


class Accumulator:
    """A user's aggregate: ``create`` an empty state, ``add`` rows, ``merge`` two states, ``finish`` with the result.

    States are picklable and may be changed in place. The order in which rows are added and states merged is open.
    """

    def create(self) -> object:
        raise NotImplementedError

    def add(self, state: object, rows: pd.DataFrame) -> object:
        raise NotImplementedError

    def merge(self, state: object, other: object) -> object:
        raise NotImplementedError

    def finish(self, state: object) -> object:
        return state


def _add_rows(accumulator: Accumulator, keys: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[tuple, object] = {}
        types: list[pa.DataType] = []

        def partial_results() -> pa.RecordBatch:
            columns = [pa.array(values, t) for values, t in zip(zip(*states, strict=True), types, strict=True)]
            packed = pa.array([pickle.dumps(s) for s in states.values()], pa.binary())
            return pa.RecordBatch.from_arrays([*columns, packed], names=[*keys, "_state"])

        for batch in batches:
            types = [batch.schema.field(k).type for k in keys]
            rows = pa.Table.from_batches([batch]).select(keys).append_column("_row", pa.array(range(batch.num_rows)))
            groups = rows.group_by(keys).aggregate([("_row", "list")])
            values = batch.to_pandas()
            for *key, members in zip(*(groups.column(c).to_pylist() for c in [*keys, "_row_list"]), strict=True):
                state = states.pop(tuple(key), None)
                states[tuple(key)] = accumulator.add(accumulator.create() if state is None else state, values.iloc[members])
            if len(states) >= GROUPS_IN_TASK:
                yield partial_results()
                states.clear()
        if states:
            yield partial_results()

    return run


def _merge_states(accumulator: Accumulator, keys: list[str], name: str, finish: Callable, result: pa.DataType) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        state = reduce(accumulator.merge, (pickle.loads(s.as_py()) for s in table.column("_state")))
        return table.select(keys).slice(0, 1).append_column(name, pa.array([finish(state)], result))

    return run


def aggregate_with(df: DataFrame, keys: list[str], columns: list[str], accumulator: Accumulator, result_type: str, name: str) -> DataFrame:
    """One row per group of ``keys`` with the accumulator's result over ``columns`` as ``name``.

    Tasks aggregate their own rows first, so only states are shuffled and no task holds a group's rows, however
    large it is. Null keys form a group; a table without rows gives none.
    """
    types = dict(df.select(*keys).dtypes)
    schema = lambda column: ", ".join([*(f"`{k}` {types[k]}" for k in keys), column])
    partial = df.select(*dict.fromkeys([*keys, *columns])).mapInArrow(_add_rows(accumulator, keys), schema("_state binary"))
    merged = partial.withColumn("_part", F.spark_partition_id() % MERGE_PARTS).groupBy(*keys, "_part").applyInArrow(
        _merge_states(accumulator, keys, "_state", pickle.dumps, pa.binary()), schema("_state binary")
    )
    result = to_arrow_type(StructType.fromDDL(f"value {result_type}")[0].dataType)
    return merged.groupBy(*keys).applyInArrow(
        _merge_states(accumulator, keys, name, accumulator.finish, result), schema(f"`{name}` {result_type}")
    )
