"""Table contracts: not-null columns and maximum text lengths, checked before a write.

Parquet accepts nulls in a column declared not null and has no length limit, so the warehouse's
declarations are enforced here with one aggregate pass over the rows about to be written.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload import schemas


@dataclass(frozen=True)
class Contract:
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)


# The raw video table: three text columns with limits (characters, not bytes).
RAW_VIDEO = Contract(max_length=dict(schemas.RAW_LIMITS))
# Washed starts: every column is required.
VIDEO_START = Contract(not_null=("datetime", "platform", "site", "video"),
                       max_length={"platform": 200, "site": 200, "video": 200})
# Dimension members: minute keys, platforms, sites and videos.
DIMENSION = Contract(not_null=("dimension", "member", "skey"), max_length={"member": 200})
# Fact rows: every key and the load time are required.
FACT = Contract(not_null=("datetime_skey", "platform_skey", "site_skey", "video_skey",
                          "insert_dt"))


def without_lengths(contract: Contract) -> Contract:
    return replace(contract, max_length={})


class ContractViolation(ValueError):
    """Raised when rows about to be written break their table's contract."""


def guarded(df: DataFrame, contract: Contract, where: Column | None = None) -> DataFrame:
    """``df``, but evaluating a row that breaks the contract raises an error.

    The check is part of the columns that are written, so it needs no pass of its own. ``where``
    names the rows that the contract holds for (all, if not given).
    """
    def checked(name: str) -> Column:
        column, broken = F.col(name), []
        if name in contract.not_null:
            broken.append((column.isNull(), "null"))
        if name in contract.max_length:
            broken.append((F.length(column) > contract.max_length[name], "too long"))
        for rule, label in broken:
            rule = rule if where is None else rule & where
            column = F.when(rule, F.raise_error(F.lit(f"{name} is {label}"))).otherwise(column)
        return column.alias(name)

    return df.select(*[checked(name) for name in df.columns])


def violation_flags(df: DataFrame, contract: Contract) -> DataFrame:
    """``df`` plus ``violation``: the first broken rule as ``column:rule`` text, or null."""
    checks = [(F.col(c).isNull(), f"{c}:null") for c in contract.not_null]
    checks += [(F.length(F.col(c)) > n, f"{c}:too_long") for c, n in contract.max_length.items()]
    flag = None
    for cond, label in checks:
        flag = F.when(cond, F.lit(label)) if flag is None else flag.when(cond, F.lit(label))
    return df.withColumn("violation", flag if flag is not None else F.lit(None).cast("string"))


def violation_counts(df: DataFrame, contract: Contract) -> dict[str, int]:
    """Count of rows breaking each rule, in one aggregate (only nonzero rules are returned)."""
    aggs = [F.sum(F.col(c).isNull().cast("long")).alias(f"{c}:null")
            for c in contract.not_null]
    aggs += [F.sum(F.coalesce((F.length(F.col(c)) > n).cast("long"), F.lit(0)))
             .alias(f"{c}:too_long") for c, n in contract.max_length.items()]
    if not aggs:
        return {}
    row = df.agg(*aggs).first()
    return {k: int(v) for k, v in row.asDict().items() if v}


def enforce(df: DataFrame, contract: Contract) -> None:
    """Fail before writing when any row breaks the contract."""
    broken = violation_counts(df, contract)
    if broken:
        raise ContractViolation(f"rows break the table contract: {broken}")
