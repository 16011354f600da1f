"""Release validation: the history table's column and key rules.

A release is loaded whole or not at all. Before anything is written the
landed rows (those with a year; rows without one are dropped on load) are
checked against the history table's rules:

* ``null_entity``   - the entity is NULL;
* ``long_entity``   - the entity has more than 255 characters;
* ``long_code``     - the code has more than 10 characters;
* ``rate_overflow`` - the rate does not fit ``DECIMAL(10,6)``;
* repeated keys     - an ``(entity, year)`` occurs twice in the release
  (text compared exactly; identical repeated rows count).

All checks are narrow filters or hash aggregations with a partial step, so
a hot key or a release holding most rows is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagepanel import schemas as S
from vintagepanel.functions import columns as C

#: Rule names, in report order.
RULES = ["null_entity", "long_entity", "long_code", "rate_overflow"]


def rule_conditions(rate_column: str = S.RAW_RATE) -> dict[str, F.Column]:
    """Boolean column per rule (NULL rates and codes break nothing)."""
    return {
        "null_entity": F.col("entity").isNull(),
        "long_entity": F.coalesce(C.over_length(F.col("entity"), S.MAX_ENTITY_CHARS), F.lit(False)),
        "long_code": F.coalesce(C.over_length(F.col("code"), S.MAX_CODE_CHARS), F.lit(False)),
        "rate_overflow": F.coalesce(C.rate_overflows(F.col(rate_column)), F.lit(False)),
    }


def invalid_rows(raw: DataFrame, rate_column: str = S.RAW_RATE) -> DataFrame:
    """One row per landed row (with a year) and rule it breaks."""
    rows = raw.where(F.col("year").isNotNull())
    broken = F.array_compact(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rule_conditions(rate_column).items()])
    )
    return rows.select(
        "load_date",
        "entity",
        "code",
        "year",
        F.col(rate_column).alias("rate"),
        F.explode(broken).alias("rule"),
    )


def duplicate_keys(raw: DataFrame, release: str = "load_date") -> DataFrame:
    """Keys ``(release, entity, year)`` occurring more than once, with ``n``."""
    rows = raw.where(F.col("year").isNotNull())
    counts = rows.groupBy(release, "entity", "year").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > 1)


def release_gate(raw: DataFrame, rate_column: str = S.RAW_RATE) -> DataFrame:
    """Per landed release: rule counts and whether it may be loaded."""
    has_year = F.col("year").isNotNull()
    conds = rule_conditions(rate_column)
    counters = raw.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~has_year).alias("no_year"),
        *[F.count_if(has_year & cond).alias(name) for name, cond in conds.items()],
    )
    repeated = duplicate_keys(raw).groupBy("load_date").agg(F.count(F.lit(1)).alias("repeated_keys"))
    # Both sides hold one row per release.
    gate = counters.join(repeated, "load_date", "left").fillna(0, ["repeated_keys"])
    ok = F.lit(True)
    for name in RULES + ["repeated_keys"]:
        ok = ok & (F.col(name) == 0)
    return gate.select("load_date", "rows", "no_year", *RULES, "repeated_keys", ok.alias("valid"))


def violation_counts(rows: DataFrame, rate_column: str = S.RAW_RATE) -> dict[str, int]:
    """Rule and repeated-key counts of one release's rows, as plain numbers.

    Runs one aggregation job; the release may be loaded when all are zero.
    """
    gate = release_gate(rows.withColumn("load_date", F.lit("release")), rate_column)
    found = gate.collect()
    if not found:
        return {name: 0 for name in RULES + ["repeated_keys"]}
    row = found[0]
    return {name: int(row[name]) for name in RULES + ["repeated_keys"]}
