"""From raw documents to a training corpus: five stages, each saved and read again by the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitlake.llm import decontamination, line_dedup, mixing, simhash, toxicity
from fitlake.llm.documents import one_row_per_id
from fitlake.llm.queries import MIX, held_out, labelled_domains
from fitlake.llm.storage import table
from fitlake.plans.workspace import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic, one row for each id, which all later stages go by."""
    docs = one_row_per_id(docs)
    labels = table(spark, data_dir, "labels").filter(~held_out())
    scores = toxicity.score(docs, toxicity.learn(docs, labels))
    return docs.join(scores.filter("score >= 0.5").select("doc_id"), "doc_id", "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, without passages that an earlier one has."""
    cut = line_dedup.drop_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each near-duplicate group."""
    return simhash.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_leaks(docs, table(spark, data_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with ``rate``, how often to draw them for the target mix; those never drawn are left out."""
    rates = mixing.mixing_rates(docs, labelled_domains(docs, table(spark, data_dir, "labels")), MIX)
    by_id = rates.groupBy("doc_id").agg(F.max("rate").alias("rate"))
    return docs.join(by_id.filter("rate > 0"), "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
