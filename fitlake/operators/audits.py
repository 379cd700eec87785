"""Data-quality audits over raw and cleaned tables.

They explain what cleaning does and what it leaves behind: which raw rows
break a rule, which rows cleaning drops and why, which keys arrive in
conflicting versions, and which links between tables dangle. Every audit is an
aggregation or a join on reduced rows; raw rows are grouped by their full
content before anything is compared, so a row copied a million times costs
one group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitlake.functions import folded_label, strict_date
from fitlake.operators.cleaning import (
    CLEAN_DIET_CTE,
    CLEAN_MEMBERS_CTE,
    CLEAN_WORKOUTS_CTE,
    STRICT_DATE_SQL,
    drop_incomplete,
    order_columns,
)
from fitlake.schemas import CLEANING_RULES, OFFICIAL_LABELS, CleaningRule


def _missing(df: DataFrame, cols) -> Column:
    """True when any column is null, or NaN for floating-point columns."""
    types = dict(df.dtypes)
    checks = []
    for c in cols:
        check = F.col(c).isNull()
        if types[c] in ("double", "float"):
            check = check | F.isnan(F.col(c))
        checks.append(check)
    return reduce(lambda a, b: a | b, checks)


def row_versions(df: DataFrame) -> DataFrame:
    """Distinct rows with ``copies``, the number of identical raw rows (nulls equal)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


# How many parts two tables are compared in before any of their rows meet.
_PARTS = 4096


def multiset_difference(candidate: DataFrame, expected: DataFrame) -> DataFrame:
    """One row: ``row_count`` of candidate and ``mismatched``, its rows with no identical
    expected row, counted with multiplicity (nulls equal).

    Rows are dealt to parts by a hash of their content, and each part is first compared by
    its number of rows and the sum of a second, 64-bit hash. Only rows of parts that differ
    are then grouped by their full content, so equal tables are compared without a shuffle of rows.
    """
    cols = expected.columns
    tagged = candidate.select(*cols, F.lit(1).alias("_c"), F.lit(0).alias("_r")).unionByName(
        expected.select(*cols, F.lit(0).alias("_c"), F.lit(1).alias("_r"))
    )
    part, content, side = F.pmod(F.hash(*cols), F.lit(_PARTS)), F.xxhash64(*cols), F.col("_c") - F.col("_r")
    halves = [F.shiftrightunsigned(content, 32), content.bitwiseAND(0xFFFFFFFF)]  # their sums can't overflow
    sums = (
        tagged.select(part.alias("part"), "_c", side.alias("side"), *[(side * h).alias(f"h{i}") for i, h in enumerate(halves)])
        .groupBy("part")
        .agg(F.sum("_c").alias("rows"), *[F.sum(c).alias(c) for c in ("side", "h0", "h1")])
        .collect()
    )
    uneven = [s["part"] for s in sums if s["side"] or s["h0"] or s["h1"]]
    per_row = tagged.filter(part.isin(uneven)).groupBy(*cols).agg(F.sum("_c").alias("c"), F.sum("_r").alias("r"))
    return per_row.agg(
        F.lit(sum(s["rows"] for s in sums)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.greatest(F.col("c") - F.col("r"), F.lit(0))), F.lit(0))
        .cast("bigint")
        .alias("mismatched"),
    )


def raw_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each raw table before cleaning: table_name, row_count (one job for all)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _stack(table: str, metrics: dict[str, Column], source: DataFrame) -> DataFrame:
    """One (table_name, rule, failing_rows) row per metric of a one-row aggregate."""
    row = source.agg(*[F.coalesce(m.cast("bigint"), F.lit(0).cast("bigint")).alias(name) for name, m in metrics.items()])
    pairs = ", ".join(f"'{name}', `{name}`" for name in metrics)
    return row.selectExpr(f"'{table}' AS table_name", f"stack({len(metrics)}, {pairs}) AS (rule, failing_rows)")


def _orphans(table: str, raw_logs: DataFrame, known: DataFrame) -> DataFrame:
    """Rows whose member_id matches no raw member, counted per member_id first (map-side)."""
    per_member = (
        raw_logs.filter(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    orphan = per_member.join(known, "member_id", "left_anti")
    return _stack(table, {"orphan_member": F.coalesce(F.sum("n"), F.lit(0))}, orphan)


def _rule_counts(table: str, raw: DataFrame, key: str, flags: dict[str, Column], roster: DataFrame | None) -> DataFrame:
    """exact_repeat, conflicting_key and one count per row flag, in one chain.

    Raw rows are grouped into distinct versions with copy counts, versions
    into keys, and keys into one row, so the table is shuffled once in full.
    """
    versions = row_versions(raw)
    if roster is not None:
        versions = versions.join(roster, versions["trainer_id"] == roster["_listed"], "left")
    copies = F.col("copies")
    per_key = versions.groupBy(key).agg(
        F.count(F.lit(1)).alias("_versions"),
        F.sum(copies - 1).alias("exact_repeat"),
        *[F.sum(F.when(flag, copies).otherwise(0)).alias(name) for name, flag in flags.items()],
    )
    metrics = {name: F.sum(name) for name in flags}
    metrics["exact_repeat"] = F.sum("exact_repeat")
    metrics["conflicting_key"] = F.count(F.when(F.col(key).isNotNull() & (F.col("_versions") >= 2), 1))
    return _stack(table, metrics, per_key)


def raw_quality_report(
    members: DataFrame, workouts: DataFrame, diet: DataFrame, trainers: DataFrame
) -> DataFrame:
    """Rows breaking each cleaning rule or link, per raw table and rule (zeros included).

    Per table one chain groups raw rows into versions, versions into keys and
    keys into the counts; orphan links are counted from per-member totals.
    """
    known = members.filter(F.col("member_id").isNotNull()).select("member_id").distinct()
    roster = trainers.select(F.col("trainer_id").alias("_listed")).distinct()
    parts = []
    for table, raw in (("members", members), ("workout_logs", workouts), ("diet_logs", diet)):
        rule = CLEANING_RULES[table]
        date_text = F.col(rule.date_col)
        flags = {
            "missing_required": _missing(raw, rule.required),
            "bad_date": date_text.isNotNull() & strict_date(date_text).isNull(),
        }
        if table == "members":
            flags["unknown_trainer"] = F.col("trainer_id").isNotNull() & F.col("_listed").isNull()
            flags["bad_height"] = F.col("height_cm") <= 0
        parts.append(_rule_counts(table, raw, rule.key, flags, roster if table == "members" else None))
        if table != "members":
            parts.append(_orphans(table, raw, known))
    parts.append(_rule_counts("trainers", trainers, "trainer_id", {}, None))
    return reduce(DataFrame.unionByName, parts)


def quarantine_rows(raw: DataFrame, rule: CleaningRule) -> DataFrame:
    """Distinct raw rows cleaning drops, with ``reason`` and ``copies`` dropped.

    missing_required: rows with a null required column. duplicate: complete
    rows that do not survive deduplication; of the surviving version one copy
    is kept and the others are counted. Raw rows keep their text exactly.
    """
    raw_cols = raw.columns
    versions = row_versions(raw).withColumns({"_missing": _missing(raw, rule.required), "_parsed": strict_date(rule.date_col)})
    order = [c if c != rule.date_col else "_parsed" for c in rule.order]
    # Incomplete rows compete with none; the hash spreads those that share a key, such as null.
    alone = F.when(F.col("_missing"), F.xxhash64(*raw_cols))
    w = Window.partitionBy(rule.key, alone).orderBy(*order_columns(order), F.col(rule.date_col).asc_nulls_last())
    kept = F.when(~F.col("_missing") & (F.col("_rank") == 1), 1).otherwise(0)
    return (
        versions.withColumn("_rank", F.row_number().over(w))
        .withColumn("dropped", (F.col("copies") - kept).cast("bigint"))
        .filter("dropped > 0")
        .select(*raw_cols, F.when(F.col("_missing"), "missing_required").otherwise("duplicate").alias("reason"), "dropped")
    )


def quarantine_summary(table: str, rows: DataFrame, key: str) -> DataFrame:
    """Dropped raw rows per key value and reason for one table."""
    return rows.groupBy(F.col(key).alias("key_value"), "reason").agg(
        F.sum("dropped").alias("dropped_rows")
    ).select(F.lit(table).alias("table_name"), "key_value", "reason", "dropped_rows")


def orphan_logs(workouts: DataFrame, diet: DataFrame, members: DataFrame) -> DataFrame:
    """Cleaned workouts and meals whose member_id matches no cleaned member.

    The distinct member ids of the logs are checked against members first;
    only the (small) set of orphan ids is then matched back to log rows, so
    the large log tables are not shuffled to meet the member table.
    """
    known = members.select("member_id")

    def orphans(logs: DataFrame, source: str, key: str, date: str) -> DataFrame:
        ids = logs.select("member_id").distinct().join(known, "member_id", "left_anti")
        return logs.join(ids, "member_id", "left_semi").select(
            F.lit(source).alias("source"),
            F.col(key).alias("log_key"),
            "member_id",
            F.col(date).alias("log_date"),
        )

    return orphans(workouts, "workout_logs", "log_id", "workout_date").unionByName(
        orphans(diet, "diet_logs", "diet_id", "log_date")
    )


def unknown_trainer_members(members: DataFrame, trainers: DataFrame) -> DataFrame:
    """Cleaned members whose non-null trainer_id is not on the trainer list."""
    roster = trainers.select("trainer_id").distinct()
    return (
        members.filter(F.col("trainer_id").isNotNull())
        .join(roster, "trainer_id", "left_anti")
        .select("member_id", "trainer_id")
    )


def conflicting_duplicates(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Keys delivered in two or more differing rows, with row and version counts.

    ``tables`` maps table name to (rows, key column).
    """
    parts = []
    for table, (df, key) in tables.items():
        per_key = (
            row_versions(df)
            .filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .filter(F.col("n_versions") >= 2)
        )
        parts.append(
            per_key.select(
                F.lit(table).alias("table_name"),
                F.col(key).alias("key_value"),
                "n_rows",
                "n_versions",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def raw_conflict_inputs(
    members: DataFrame, workouts: DataFrame, diet: DataFrame, trainers: DataFrame
) -> dict[str, tuple[DataFrame, str]]:
    """Raw tables as conflicting_duplicates reads them: logs and members without incomplete rows."""
    out = {"trainers": (trainers, "trainer_id")}
    for table, raw in (("members", members), ("workout_logs", workouts), ("diet_logs", diet)):
        rule = CLEANING_RULES[table]
        out[table] = (drop_incomplete(raw, rule.required), rule.key)
    return out


def inactive_members(members: DataFrame, workouts: DataFrame) -> DataFrame:
    """Cleaned members with no cleaned workout at all."""
    trained = workouts.select("member_id").distinct()
    return members.join(trained, "member_id", "left_anti").select(
        "member_id", "name", "trainer_id", "join_date"
    )


def workouts_before_join(workouts: DataFrame, members: DataFrame) -> DataFrame:
    """Workouts dated before their member's join date, with the gap in days."""
    dated = workouts.filter(F.col("workout_date").isNotNull()).select("log_id", "member_id", "workout_date")
    joined = members.filter(F.col("join_date").isNotNull()).select("member_id", "join_date")
    # Only members whose earliest workout predates their join date can have
    # such rows; finding them from per-member minima first keeps the row-level
    # join to that (usually small) set of members.
    earliest = dated.groupBy("member_id").agg(F.min("workout_date").alias("_first"))
    suspects = (
        earliest.join(joined, "member_id", "inner")
        .filter(F.col("_first") < F.col("join_date"))
        .select("member_id", "join_date")
    )
    return (
        dated.join(suspects, "member_id", "inner")
        .filter(F.col("workout_date") < F.col("join_date"))
        .select(
            "log_id",
            "member_id",
            "workout_date",
            "join_date",
            F.datediff("join_date", "workout_date").alias("days_before"),
        )
    )


def label_variants_audit(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Raw category labels that are not an official spelling, with counts and the label they mean.

    ``canonical`` is the official label equal to the raw value after trimming
    white space at both ends and ignoring case, else null.
    """
    parts = []
    for (table, column), labels in OFFICIAL_LABELS.items():
        counts = (
            raw_tables[table]
            .filter(F.col(column).isNotNull() & ~F.col(column).isin(*labels))
            .groupBy(F.col(column).alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        folded = folded_label("raw_value")
        canonical = F.lit(None).cast("string")
        for label in reversed(labels):
            canonical = F.when(folded == label.lower(), F.lit(label)).otherwise(canonical)
        parts.append(
            counts.select(F.lit(column).alias("column_name"), "raw_value", "n", canonical.alias("canonical"))
        )
    return reduce(DataFrame.unionByName, parts)


def member_trainer_integrity(members: DataFrame, trainers: DataFrame) -> DataFrame:
    """Per trainer_id seen in members or trainers: members pointing at it and times listed."""
    assigned = (
        members.filter(F.col("trainer_id").isNotNull())
        .groupBy("trainer_id")
        .agg(F.count(F.lit(1)).alias("members"))
    )
    listed = trainers.groupBy("trainer_id").agg(F.count(F.lit(1)).alias("listings"))
    return assigned.join(listed, "trainer_id", "full").select(
        "trainer_id",
        F.coalesce("members", F.lit(0).cast("bigint")).alias("members"),
        F.coalesce("listings", F.lit(0).cast("bigint")).alias("listings"),
    )


# DuckDB statements stating the same results over the raw tables.

_STRICT = {c: STRICT_DATE_SQL.format(c=c) for c in ("join_date", "workout_date", "log_date")}

RAW_QUALITY_REPORT_SQL = f"""
WITH known AS (SELECT DISTINCT member_id FROM members WHERE member_id IS NOT NULL),
roster AS (SELECT DISTINCT trainer_id FROM trainers),
m AS (SELECT
  count(*) FILTER (WHERE member_id IS NULL OR name IS NULL OR weight_kg IS NULL OR height_cm IS NULL
                   OR isnan(weight_kg) OR isnan(height_cm)) AS missing_required,
  count(*) FILTER (WHERE join_date IS NOT NULL AND {_STRICT['join_date']} IS NULL) AS bad_date,
  count(*) FILTER (WHERE trainer_id IS NOT NULL AND trainer_id NOT IN (SELECT trainer_id FROM roster))
    AS unknown_trainer,
  count(*) FILTER (WHERE height_cm <= 0) AS bad_height,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM members)) AS exact_repeat,
  (SELECT count(*) FROM (SELECT member_id FROM (SELECT DISTINCT * FROM members)
     WHERE member_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS conflicting_key
  FROM members),
w AS (SELECT
  count(*) FILTER (WHERE log_id IS NULL OR member_id IS NULL OR workout_date IS NULL) AS missing_required,
  count(*) FILTER (WHERE workout_date IS NOT NULL AND {_STRICT['workout_date']} IS NULL) AS bad_date,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM workout_logs)) AS exact_repeat,
  (SELECT count(*) FROM (SELECT log_id FROM (SELECT DISTINCT * FROM workout_logs)
     WHERE log_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS conflicting_key,
  count(*) FILTER (WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM known))
    AS orphan_member
  FROM workout_logs),
d AS (SELECT
  count(*) FILTER (WHERE diet_id IS NULL OR member_id IS NULL OR log_date IS NULL) AS missing_required,
  count(*) FILTER (WHERE log_date IS NOT NULL AND {_STRICT['log_date']} IS NULL) AS bad_date,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM diet_logs)) AS exact_repeat,
  (SELECT count(*) FROM (SELECT diet_id FROM (SELECT DISTINCT * FROM diet_logs)
     WHERE diet_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS conflicting_key,
  count(*) FILTER (WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM known))
    AS orphan_member
  FROM diet_logs),
t AS (SELECT
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trainers)) AS exact_repeat,
  (SELECT count(*) FROM (SELECT trainer_id FROM (SELECT DISTINCT * FROM trainers)
     WHERE trainer_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS conflicting_key
  FROM trainers)
SELECT table_name, rule, CAST(failing_rows AS BIGINT) AS failing_rows FROM (
  SELECT 'members' AS table_name, * FROM (UNPIVOT m ON COLUMNS(*) INTO NAME rule VALUE failing_rows)
  UNION ALL SELECT 'workout_logs', * FROM (UNPIVOT w ON COLUMNS(*) INTO NAME rule VALUE failing_rows)
  UNION ALL SELECT 'diet_logs', * FROM (UNPIVOT d ON COLUMNS(*) INTO NAME rule VALUE failing_rows)
  UNION ALL SELECT 'trainers', * FROM (UNPIVOT t ON COLUMNS(*) INTO NAME rule VALUE failing_rows))
"""


def _quarantine_sql(table: str, key: str, required: str, not_nan: str) -> str:
    return f"""
  SELECT '{table}' AS table_name, {key} AS key_value, 'missing_required' AS reason,
         count(*) AS dropped_rows
  FROM {table} WHERE NOT ({required}{not_nan}) GROUP BY 2
  UNION ALL
  SELECT '{table}', {key}, 'duplicate', count(*) - 1
  FROM {table} WHERE {required}{not_nan} GROUP BY 2 HAVING count(*) > 1"""


CLEANING_QUARANTINE_SQL = " UNION ALL ".join(
    [
        _quarantine_sql(
            "members",
            "member_id",
            "member_id IS NOT NULL AND name IS NOT NULL AND weight_kg IS NOT NULL AND height_cm IS NOT NULL",
            " AND NOT isnan(weight_kg) AND NOT isnan(height_cm)",
        ),
        _quarantine_sql(
            "workout_logs",
            "log_id",
            "log_id IS NOT NULL AND member_id IS NOT NULL AND workout_date IS NOT NULL",
            "",
        ),
        _quarantine_sql(
            "diet_logs", "diet_id", "diet_id IS NOT NULL AND member_id IS NOT NULL AND log_date IS NOT NULL", ""
        ),
    ]
)

ORPHAN_LOGS_SQL = f"""
WITH {CLEAN_MEMBERS_CTE}, {CLEAN_WORKOUTS_CTE}, {CLEAN_DIET_CTE}
SELECT 'workout_logs' AS source, log_id AS log_key, member_id, workout_date AS log_date
FROM clean_workouts WHERE member_id NOT IN (SELECT member_id FROM clean_members)
UNION ALL
SELECT 'diet_logs', diet_id, member_id, log_date
FROM clean_diet WHERE member_id NOT IN (SELECT member_id FROM clean_members)
"""

UNKNOWN_TRAINER_MEMBERS_SQL = f"""
WITH {CLEAN_MEMBERS_CTE}
SELECT member_id, trainer_id FROM clean_members
WHERE trainer_id IS NOT NULL AND trainer_id NOT IN (SELECT trainer_id FROM trainers)
"""

CONFLICTING_DUPLICATES_SQL = """
WITH t AS (SELECT trainer_id AS k, * FROM trainers),
m AS (SELECT member_id AS k, * FROM members
      WHERE member_id IS NOT NULL AND name IS NOT NULL AND weight_kg IS NOT NULL
        AND height_cm IS NOT NULL AND NOT isnan(weight_kg) AND NOT isnan(height_cm)),
w AS (SELECT log_id AS k, * FROM workout_logs
      WHERE log_id IS NOT NULL AND member_id IS NOT NULL AND workout_date IS NOT NULL),
d AS (SELECT diet_id AS k, * FROM diet_logs
      WHERE diet_id IS NOT NULL AND member_id IS NOT NULL AND log_date IS NOT NULL),
v AS (SELECT 'trainers' AS table_name, k, c FROM (SELECT *, count(*) AS c FROM t GROUP BY ALL)
      WHERE k IS NOT NULL
      UNION ALL SELECT 'members', k, c FROM (SELECT *, count(*) AS c FROM m GROUP BY ALL)
      UNION ALL SELECT 'workout_logs', k, c FROM (SELECT *, count(*) AS c FROM w GROUP BY ALL)
      UNION ALL SELECT 'diet_logs', k, c FROM (SELECT *, count(*) AS c FROM d GROUP BY ALL))
SELECT table_name, k AS key_value, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM v GROUP BY 1, 2 HAVING count(*) >= 2
"""

INACTIVE_MEMBERS_SQL = f"""
WITH {CLEAN_MEMBERS_CTE}, {CLEAN_WORKOUTS_CTE}
SELECT member_id, name, trainer_id, join_date FROM clean_members
WHERE member_id NOT IN (SELECT member_id FROM clean_workouts)
"""

WORKOUTS_BEFORE_JOIN_SQL = f"""
WITH {CLEAN_MEMBERS_CTE}, {CLEAN_WORKOUTS_CTE}
SELECT w.log_id, w.member_id, w.workout_date, m.join_date,
       CAST(m.join_date - w.workout_date AS INTEGER) AS days_before
FROM clean_workouts w JOIN clean_members m ON w.member_id = m.member_id
WHERE w.workout_date < m.join_date
"""


def _variants_sql(table: str, column: str, labels: tuple[str, ...]) -> str:
    listed = ", ".join(f"'{label}'" for label in labels)
    cases = " ".join(
        f"WHEN lower(regexp_replace({column}, '^\\s+|\\s+$', '', 'g')) = '{label.lower()}' THEN '{label}'"
        for label in labels
    )
    return f"""
  SELECT '{column}' AS column_name, {column} AS raw_value, count(*) AS n,
         CASE {cases} END AS canonical
  FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN ({listed}) GROUP BY 2"""


LABEL_VARIANTS_AUDIT_SQL = " UNION ALL ".join(
    _variants_sql(table, column, labels) for (table, column), labels in OFFICIAL_LABELS.items()
)

MEMBER_TRAINER_INTEGRITY_SQL = f"""
WITH {CLEAN_MEMBERS_CTE},
a AS (SELECT trainer_id, count(*) AS members FROM clean_members WHERE trainer_id IS NOT NULL GROUP BY 1),
l AS (SELECT trainer_id, count(*) AS listings FROM trainers GROUP BY 1)
SELECT coalesce(a.trainer_id, l.trainer_id) AS trainer_id, coalesce(a.members, 0) AS members,
       coalesce(l.listings, 0) AS listings
FROM a FULL JOIN l ON a.trainer_id = l.trainer_id
"""
