"""Admission checks for raw operational tables: keys, text lengths and references.

A row is rejected for a NULL or repeated key (every copy), for any text
longer than its column allows, and for a non-NULL reference with no
*accepted* parent, so rejections cascade from parents to children.  Rows with
no reason are accepted unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendstar.operators.quality import too_long
from lendstar.sources import schemas


def check_table(df: DataFrame, name: str, parents: dict[str, DataFrame]) -> DataFrame:
    """``df`` plus ``_reasons``: the array of reasons it is rejected (empty when accepted).

    ``parents`` maps each referenced table to its accepted rows.  Repeated keys
    are found with a grouped count joined back, so a heavily repeated key is
    split by adaptive execution instead of landing whole in one window task.
    """
    key = schemas.KEYS[name]
    dups = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).select(key, F.lit(True).alias("_dup")))
    out = df.join(dups, key, "left")
    reasons = [
        F.when(F.col(key).isNull(), F.lit("null key")),
        F.when(F.col("_dup"), F.lit("duplicate key")),
    ]
    reasons += [F.when(cond, F.lit(reason)) for reason, cond in too_long(df, name)]
    for child, col, parent in schemas.REFERENCES:
        if child != name:
            continue
        marker = f"_has_{col}"
        # Accepted parents have unique keys, so this lookup cannot repeat a child row.
        keys = parents[parent].select(F.col(schemas.KEYS[parent]).alias(col)).withColumn(marker, F.lit(True))
        out = out.join(keys, col, "left")
        reasons.append(F.when(F.col(col).isNotNull() & F.col(marker).isNull(), F.lit(f"missing parent: {col}")))
    checked = out.withColumn("_reasons", F.filter(F.array(*reasons), lambda r: r.isNotNull()))
    return checked.select(*df.columns, "_reasons")


def accepted(checked: DataFrame) -> DataFrame:
    """The rows with no rejection reason, without the reasons column."""
    return checked.where(F.size("_reasons") == 0).drop("_reasons")


def rejected(checked: DataFrame, name: str) -> DataFrame:
    """One row per rejected row and reason."""
    key = schemas.KEYS[name]
    return (checked.where(F.size("_reasons") > 0)
            .select(F.lit(name).alias("table_name"), F.col(key).cast("long").alias("row_key"),
                    F.explode("_reasons").alias("reason")))
