"""Dividing rows into usable ones and ones to quarantine, so that none disappears unexplained."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, nullif, when

from tabclass.functions.columns import column, evaluate_once, make_unique_name

REASON = "reason"


@dataclass(frozen=True)
class Screened:
    """Every input row is in exactly one of the two tables; rejected rows have a `reason`."""

    accepted: DataFrame
    rejected: DataFrame

    def quarantine(self, path: str) -> DataFrame:
        """Write the rejected rows, replacing those of an earlier run, and return the others."""
        self.rejected.write.parquet(path, mode="overwrite")
        return self.accepted

    def followed_by(self, later: "Screened") -> "Screened":
        """Combine with a later screening of the accepted rows, keeping this one's reject format."""
        also_rejected = later.rejected.select(*map(column, self.rejected.columns))
        return Screened(later.accepted, self.rejected.unionByName(also_rejected))


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Fail before any job runs, naming each column that the table lacks."""
    missing = [name for name in dict.fromkeys(names) if name not in rows.columns]
    if missing:
        raise ValueError(
            f"the input lacks the column(s) {missing}; it has {rows.columns}"
        )


def screen(
    rows: DataFrame, values: Mapping[str, Column], required: Sequence[str]
) -> Screened:
    """Convert columns, and reject the rows in which a required one ends up null.

    `values` maps input columns to their converted form and makes up the accepted table. Rejected
    rows keep their raw columns and get a reason such as `dates: unreadable; x: missing`. A raw
    column that is itself called `reason` is kept there as `reason_`.
    """
    require_columns(rows, values)
    converted = [values[name].alias(f"_checked_{i}") for i, name in enumerate(required)]
    checked = {name: col(f"_checked_{i}") for i, name in enumerate(required)}
    rows_checked = rows.select("*", evaluate_once(*converted)) if required else rows

    complete = lit(True)
    for value in checked.values():
        complete &= value.isNotNull()
    reason = describe_validation_errors(
        {name: (column(name), value) for name, value in checked.items()}
    )
    names = [
        make_unique_name(n, rows.columns) if n.lower() == REASON else n
        for n in rows.columns
    ]
    return Screened(
        accepted=rows_checked.filter(complete).select(
            *[checked.get(name, value).alias(name) for name, value in values.items()]
        ),
        rejected=rows_checked.filter(~complete)
        .select(*map(column, rows.columns), reason)
        .toDF(*names, REASON),
    )


def describe_validation_errors(required: Mapping[str, tuple[Column, Column]]) -> Column:
    """Which named values, each given raw and converted, are missing or unreadable; else null."""
    faults = [
        when(raw.isNull(), f"{name}: missing").when(
            value.isNull(), f"{name}: unreadable"
        )
        for name, (raw, value) in required.items()
    ]
    return nullif(concat_ws("; ", *faults), lit(""))
