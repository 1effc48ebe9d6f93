"""What changed between two extracts of one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changes_between(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The records that were added, removed or changed, with the names of the changed columns.

    ``key`` is unique in each extract. Values compare exactly, and NULL equals
    only NULL. ``changed_columns`` follows the column order of ``new``; a column
    that one extract lacks is NULL there. Equal records have no row.
    """
    columns = [*new.columns, *[c for c in old.columns if c not in new.columns]]

    def packed(extract: DataFrame, name: str) -> DataFrame:
        values = [(F.col(f"`{c}`") if c in extract.columns else F.lit(None)).alias(c) for c in columns]
        return extract.select(F.col(key).alias(f"{name}_key"), F.struct(*values).alias(name))

    pairs = packed(old, "old").join(packed(new, "new"), F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    differing = [F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in columns]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    found = pairs.select(
        F.when(F.col("new").isNull(), F.col("old_key")).otherwise(F.col("new_key")).alias(key),
        change.alias("change"),
        F.when(F.col("old").isNotNull() & F.col("new").isNotNull(), F.concat_ws(",", *differing)).alias("changed_columns"),
    )
    return found.where("changed_columns is null or changed_columns <> ''")
