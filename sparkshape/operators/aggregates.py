"""User-defined aggregates built from zero, add, merge and finish steps.

PySpark has no typed ``Aggregator``, and a grouped pandas aggregate ships every
row of a group to one task. Here the user's steps run in two phases, as a
built-in aggregate would:

1. Inside each input partition, rows are folded with ``add`` into one buffer
   per group key (``mapInArrow``, no shuffle).
2. Buffers are shuffled by key — at most one per partition and key, however
   hot the key — merged with ``merge`` and closed with ``finish``.

The window form folds buffers of each distinct order key, then merges them in
key order, so peers share a value just as with a default window frame.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType


@dataclasses.dataclass(frozen=True)
class AggregateSpec:
    """A mergeable aggregate.

    ``zero()`` gives an empty buffer; ``add(buffer, value)`` folds one input
    value; ``merge(a, b)`` combines two buffers; ``finish(buffer)`` gives the
    result. ``add_batch(buffer, values)``, if given, folds a whole pandas
    Series at once and is used instead of ``add``. ``buffer_type`` and
    ``output_type`` are Spark SQL type names. ``deterministic=False`` tells
    the optimizer not to duplicate or reorder the aggregate; it changes no value.
    """

    zero: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    buffer_type: str
    output_type: str
    add_batch: Callable[[Any, Any], Any] | None = None
    deterministic: bool = True


def row_counter(deterministic: bool = True) -> AggregateSpec:
    """The counting aggregate: zero 0, add one per row (NULLs included), merge by addition."""
    return AggregateSpec(
        zero=lambda: 0,
        add=lambda buf, _value: buf + 1,
        merge=lambda a, b: a + b,
        finish=lambda buf: buf,
        buffer_type="bigint",
        output_type="bigint",
        add_batch=lambda buf, values: buf + len(values),
        deterministic=deterministic,
    )


def _steps(spec: AggregateSpec):
    """The spec's functions alone: workers then need nothing from this package."""
    return spec.zero, spec.add, spec.merge, spec.finish, spec.add_batch


def _partial_fn(spec: AggregateSpec, keys: list[str], out_schema):
    zero, add, _merge, _finish, add_batch = _steps(spec)

    def run(batches):
        import numpy as np
        import pyarrow as pa

        buffers: dict = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            values = batch.column(len(keys)).to_pandas()
            group = np.zeros(batch.num_rows, np.int64)
            for k in range(len(keys)):  # numbered in Arrow, where integers beside NULLs stay exact
                coded = batch.column(k).dictionary_encode(null_encoding="encode")
                group = np.unique(group * len(coded.dictionary) + coded.indices.to_numpy(), return_inverse=True)[1]
            order = np.argsort(group, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
                key = tuple(batch.column(k)[int(rows[0])].as_py() for k in range(len(keys)))
                part = values.iloc[rows]
                buf = buffers.get(key)
                if buf is None:
                    buf = zero()
                if add_batch is not None:
                    buf = add_batch(buf, part)
                else:
                    for v in part:
                        buf = add(buf, None if v is None or v != v else v)
                buffers[key] = buf
        if buffers:
            rows = [dict(zip(keys, k)) | {"_buf": b} for k, b in buffers.items()]
            yield pa.RecordBatch.from_pylist(rows, schema=out_schema)

    return run


def _merge_fn(spec: AggregateSpec, keys: list[str], out: str, out_schema):
    zero, _add, merge, finish, _add_batch = _steps(spec)

    def run(table):
        import pyarrow as pa

        buf = zero()
        for b in table["_buf"].to_pylist():
            buf = merge(buf, b)
        row = {k: table[k][0].as_py() for k in keys}
        return pa.Table.from_pylist([row | {out: finish(buf)}], schema=out_schema)

    return run


def _with_field(fields: Sequence[StructField], name: str, ddl: str) -> StructType:
    return StructType([*fields, *StructType.fromDDL(f"`{name}` {ddl}").fields])


def partial_buffers(df: DataFrame, value: str, spec: AggregateSpec, by: Sequence[str] = ()) -> DataFrame:
    """One buffer per input partition and group key: ``by..., _buf``."""
    keys = list(by)
    schema = _with_field(df.select(*keys).schema.fields, "_buf", spec.buffer_type)
    return df.select(*keys, value).mapInArrow(_partial_fn(spec, keys, to_arrow_schema(schema)), schema)


def aggregate(df: DataFrame, value: str, spec: AggregateSpec, by: Sequence[str] = (), out: str = "value") -> DataFrame:
    """Apply ``spec`` to column ``value``, per group of ``by`` or over the whole table.

    Without ``by`` an empty input still gives one row, ``finish(zero())``.
    """
    keys = list(by)
    partial = partial_buffers(df, value, spec, keys)
    if not keys:
        seed = df.sparkSession.range(1).select(F.lit(spec.zero()).cast(spec.buffer_type).alias("_buf"))
        partial = partial.unionByName(seed)
    out_schema = _with_field(df.select(*keys).schema.fields, out, spec.output_type)
    grouped = partial.groupBy(*keys) if keys else partial.groupBy(F.lit(0).alias("_all"))
    merged = grouped.applyInArrow(_merge_fn(spec, keys, out, to_arrow_schema(out_schema)), out_schema)
    return merged if spec.deterministic else merged.select(*keys, _nondeterministic(F.col(out)).alias(out))


def _nondeterministic(col):
    """Mark a column nondeterministic, so the optimizer neither duplicates nor reorders it.

    ``rand() < 2`` always holds; it only carries the flag, inside the JVM.
    """
    return F.when(F.rand() < 2, col)


def _fold_in_order_fn(spec: AggregateSpec, partition_by: list[str], order_by: list[str], out_schema):
    """Per task: merge sorted buffers in order within each stretch of equal partition keys.

    Gives one row per key, whose buffer covers the task's rows of its partition up
    to that key; ``_pid`` is the number of the task.
    """
    zero, _add, merge, _finish, _add_batch = _steps(spec)

    def run(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        task, last, done = TaskContext.get().partitionId(), None, []
        for batch in batches:
            for row in batch.to_pylist():
                part, order = [row[c] for c in partition_by], [row[c] for c in order_by]
                same_part = last is not None and [last[c] for c in partition_by] == part
                row["_buf"] = merge(last["_buf"] if same_part else zero(), row["_buf"])
                row["_pid"] = task
                if last is not None and not (same_part and [last[c] for c in order_by] == order):
                    done.append(last)
                last = row
            yield pa.RecordBatch.from_pylist(done, schema=out_schema)
            done = []
        if last is not None:
            yield pa.RecordBatch.from_pylist([last], schema=out_schema)

    return run


def _fold_tasks_fn(spec: AggregateSpec, out_schema):
    """Per partition: what the tasks before each one add up to."""
    zero, _add, merge, _finish, _add_batch = _steps(spec)

    def run(table):
        import pyarrow as pa

        rows, buf = sorted(table.to_pylist(), key=lambda row: row["_pid"]), zero()
        for row in rows:
            row["_before"], buf = buf, merge(buf, row.pop("_buf"))
        return pa.Table.from_pylist(rows, schema=out_schema)

    return run


def _finish_fn(spec: AggregateSpec, out: str, out_schema):
    """Merge what came before a task with each of its rows, and finish the buffer."""
    _zero, _add, merge, finish, _add_batch = _steps(spec)

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                row[out] = finish(merge(row.pop("_before"), row.pop("_buf")))
            yield pa.RecordBatch.from_pylist(rows, schema=out_schema)

    return run


def window_aggregate(
    df: DataFrame,
    value: str,
    spec: AggregateSpec,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    out: str = "value",
) -> DataFrame:
    """Add ``out``: ``spec`` over all rows of the partition up to and including the row's peers.

    That is the default frame of an ordered window: rows with equal order keys
    (NULLs included, sorted first) share the value. Buffers are range-partitioned by
    key and merged in order by each task; what earlier tasks add up to is merged in
    afterwards, so no partition has to fit into one task.
    """
    from sparkshape.operators.windows import _materialize, _null_safe_join

    partition_by, order_by = list(partition_by), list(order_by)
    keys = partition_by + order_by
    buffers = partial_buffers(df, value, spec, keys)
    sort_cols = [F.col(c).asc_nulls_first() for c in keys]
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = buffers.repartitionByRange(tasks, *sort_cols).sortWithinPartitions(*sort_cols)
    schema = StructType(list(buffers.schema.fields)).add("_pid", IntegerType())
    folded = _materialize(
        ranged.mapInArrow(_fold_in_order_fn(spec, partition_by, order_by, to_arrow_schema(schema)), schema), "window-folds"
    )
    # The last buffer of a partition in a task is what that task adds to later ones.
    totals = folded.groupBy("_pid", *partition_by).agg(
        F.max_by("_buf", F.struct(*[c for k in order_by for c in (F.col(k).isNotNull(), F.col(k))])).alias("_buf")
    )
    schema = _with_field(totals.drop("_buf").schema.fields, "_before", spec.buffer_type)
    grouped = totals.groupBy(*partition_by) if partition_by else totals.groupBy(F.lit(0).alias("_all"))
    before = grouped.applyInArrow(_fold_tasks_fn(spec, to_arrow_schema(schema)), schema)
    joined = _null_safe_join(folded, before, ["_pid", *partition_by]).select(*keys, "_before", "_buf")
    out_schema = _with_field(df.select(*keys).schema.fields, out, spec.output_type)
    finished = joined.mapInArrow(_finish_fn(spec, out, to_arrow_schema(out_schema)), out_schema)
    if not spec.deterministic:
        finished = finished.select(*keys, _nondeterministic(F.col(out)).alias(out))
    return _null_safe_join(df, finished, keys)


def sorted_median() -> AggregateSpec:
    """The median of the non-NULL values, the mean of the middle two if their number is even; NULL without any."""

    def finish(values):
        middle = len(values) // 2
        if not values:
            return None
        return float(values[middle]) if len(values) % 2 else (values[middle - 1] + values[middle]) / 2

    return AggregateSpec(
        zero=list,
        add=lambda values, value: values if value is None else sorted([*values, value]),
        merge=lambda a, b: sorted(a + b),
        finish=finish,
        buffer_type="array<double>",
        output_type="double",
    )


def _moving_fn(spec: AggregateSpec, value: str, rows: int, out: str, out_schema):
    """Per stretch of rows: the aggregate of every frame, in two merges a row however wide the frame is.

    The stretch is cut into blocks as long as a frame. A frame then is the end of one
    block and the beginning of the next; both are folded once, from the cut outwards.
    """
    zero, add, merge, finish, _add_batch = _steps(spec)

    def run(table):
        table = table.sort_by("_at")
        values = table[value].to_pylist()
        own = table["_own"].to_pylist()
        results, ends = [], []
        for start in range(0, len(values), rows):
            block, begun = values[start : start + rows], zero()
            for i, v in enumerate(block):
                begun = add(begun, v)
                if own[start + i]:
                    results.append(finish(merge(ends[i + 1], begun) if i + 1 < len(ends) else begun))
            ends = [zero()]
            for v in reversed(block):
                ends.append(merge(add(zero(), v), ends[-1]))
            ends = ends[:0:-1]
        kept = table.filter(table["_own"]).select([n for n in out_schema.names if n != out])
        import pyarrow as pa

        return kept.append_column(out, pa.array(results, out_schema.field(out).type)).cast(out_schema)

    return run


def moving_aggregate(
    df: DataFrame,
    value: str,
    spec: AggregateSpec,
    order_by: Sequence[str],
    rows: int,
    partition_by: Sequence[str] = (),
    out: str = "value",
    stretch: int = 50_000,
) -> DataFrame:
    """Add ``out``: ``spec`` over each row and the ``rows - 1`` rows before it.

    Rows are ordered by ``order_by`` (ascending, NULL first), which should identify each
    row of its partition; there are no peers. The aggregate needs no way to take a value
    out again, but its steps must return new buffers. Rows are numbered first; each
    task then gets up to ``stretch`` neighbouring rows and copies of the ``rows - 1``
    before them, so neither a hot partition nor the whole table has to fit into one task.
    """
    from sparkshape.operators.windows import running_count

    partition_by, stretch = list(partition_by), max(stretch, rows)
    numbered = running_count(df, order_by, partition_by, ties="distinct", out="_at")
    home = F.floor((F.col("_at") - 1) / stretch)
    last = F.floor((F.col("_at") + (rows - 2)) / stretch)  # the stretch of the last frame that holds the row
    dealt = numbered.withColumn("_stretch", F.explode(F.sequence(home, last))).withColumn("_own", F.col("_stretch") == home)
    schema = _with_field(df.schema.fields, out, spec.output_type)
    run = _moving_fn(spec, value, rows, out, to_arrow_schema(schema))
    moved = dealt.groupBy(*partition_by, "_stretch").applyInArrow(run, schema)
    return moved if spec.deterministic else moved.withColumn(out, _nondeterministic(F.col(out)))
