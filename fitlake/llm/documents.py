"""Documents as the corpus operators need them: each with an id of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids made for documents without one start here, so that any given id is smaller.
FIRST_MADE_ID = 1 << 62


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` with a single row for every ``doc_id``.

    Of rows with the same id one stays, whatever their order. Rows with a null id
    are documents of their own: they get an id made from their content, larger
    than any given one. Tables without such rows are returned as they are.
    """
    odd = docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL")
    if odd.isEmpty():
        return docs
    content = F.xxhash64(*docs.columns)
    made = content.bitwiseAND(F.lit(FIRST_MADE_ID - 1)) + F.lit(FIRST_MADE_ID)
    named = docs.select(F.coalesce(F.col("doc_id").cast("long"), made).alias("_id"), content.alias("_content"), F.struct("*").alias("_row"))
    kept = named.groupBy("_id").agg(F.min_by("_row", "_content").alias("_row"))
    return kept.select(*(F.col("_id").alias(c) if c == "doc_id" else F.col("_row")[c].alias(c) for c in docs.columns))
