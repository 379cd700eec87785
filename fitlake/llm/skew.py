"""Joining rows with their classes when some classes hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Classes that hold more than this fraction of all rows are common.
COMMON = 2_000


def with_class(rows: DataFrame, classes: DataFrame, keys: list[str], total: int) -> DataFrame:
    """``rows`` joined by ``keys`` with ``classes``, which has one row for each class and its number of rows, ``copies``.

    ``total`` is the number of rows. Fewer than ``COMMON`` classes can be common; they are
    sent to the rows, so that these do not meet in one task. ``classes`` is read three times.
    """
    common = F.col("copies") * COMMON > total
    few = classes.filter(common).drop("copies")
    rest = rows.join(F.broadcast(few.select(*keys)), keys, "left_anti").join(classes.filter(~common).drop("copies"), keys)
    return rows.join(F.broadcast(few), keys).unionByName(rest)
