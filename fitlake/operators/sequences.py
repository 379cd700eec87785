"""The next row within a group, without sending a whole group to one task.

``Window.partitionBy(group).orderBy(...)`` with ``lead`` puts every row of a
group in one task, so a group holding a large share of the table becomes one
huge task. Here the rows are range partitioned on the full sort key, so a big
group spans as many slices as its size needs; each slice pairs its own
consecutive rows while streaming its Arrow batches, and only the first row of
every slice (one row per task) is looked up afterwards to complete the pairs
that straddle slice borders.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitlake.plans.workspace import materialized

_PART = "_slice"
_FIRST = "_first_in_slice"
_LAST = "_last_in_slice"


def _slice_pairer(group_cols: Sequence[str], carry_cols: Sequence[str]):
    """Per slice: the carried values of each row's successor in its group, and edge flags.

    One row is held back across Arrow batches so pairs spanning two batches
    are found; memory stays at one batch.
    """

    def finish(pdf: pd.DataFrame, nxt: pd.DataFrame | None, part: int, first: bool) -> pd.DataFrame:
        out = pdf.reset_index(drop=True)
        n = len(out)
        ahead = out.iloc[1:]
        if nxt is not None:
            ahead = pd.concat([ahead, nxt.iloc[:1]])
        ahead = ahead.reset_index(drop=True).reindex(range(n))
        same = pd.Series(True, index=out.index)
        if nxt is None:
            same.iloc[n - 1] = False
        for g in group_cols:
            same &= (out[g] == ahead[g]) | (out[g].isna() & ahead[g].isna())
        out = out.assign(**{f"next_{c}": ahead[c].where(same, None) for c in carry_cols})
        out[_PART] = part
        out[_FIRST] = False
        out[_LAST] = False
        if first:
            out.loc[0, _FIRST] = True
        if nxt is None:
            out.loc[n - 1, _LAST] = True
        return out

    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        pending: pd.DataFrame | None = None
        first = True
        for pdf in batches:
            if pdf.empty:
                continue
            if pending is not None:
                yield finish(pending, pdf, part, first)
                first = False
            pending = pdf
        if pending is not None:
            yield finish(pending, None, part, first)

    return pair


def with_next(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    carry_cols: Sequence[str],
    slices: int | None = None,
) -> DataFrame:
    """``df`` with ``next_<c>`` for each carried column: the values of the next row of the
    same group under ``order_cols`` (ascending), null for a group's last row.

    The order must be total (end with a unique column) for a repeatable result.
    ``slices`` fixes the number of range partitions; by default the session's
    shuffle partitions.
    """
    keys = [*group_cols, *order_cols]
    sliced = df.repartitionByRange(slices, *keys) if slices else df.repartitionByRange(*keys)
    out_schema = T.StructType(
        list(df.schema.fields)
        + [T.StructField(f"next_{c}", df.schema[c].dataType, True) for c in carry_cols]
        + [
            T.StructField(_PART, T.IntegerType(), False),
            T.StructField(_FIRST, T.BooleanType(), False),
            T.StructField(_LAST, T.BooleanType(), False),
        ]
    )
    # Saved once: slice bounds are sampled per execution, and the heads below
    # must come from the same slicing as the rows they complete.
    paired = materialized(
        sliced.sortWithinPartitions(*keys).mapInPandas(_slice_pairer(group_cols, carry_cols), out_schema)
    )

    # The first row of the following non-empty slice, for every slice: one
    # row per task, ordered by slice number.
    order = Window.orderBy(_PART)
    heads = paired.filter(F.col(_FIRST)).select(
        _PART,
        *[F.lead(g).over(order).alias(f"_head_{g}") for g in group_cols],
        *[F.lead(c).over(order).alias(f"_head_{c}") for c in carry_cols],
        F.lead(_PART).over(order).alias("_head_slice"),
    )
    joined = paired.join(F.broadcast(heads), _PART, "left")
    continues = F.col(_LAST) & F.col("_head_slice").isNotNull()
    for g in group_cols:
        continues = continues & F.col(g).eqNullSafe(F.col(f"_head_{g}"))
    fixed = {
        f"next_{c}": F.when(continues, F.col(f"_head_{c}")).otherwise(F.col(f"next_{c}")) for c in carry_cols
    }
    return joined.withColumns(fixed).select(*df.columns, *[f"next_{c}" for c in carry_cols])
