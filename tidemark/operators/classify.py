"""Rule classification: adjustments, normalized types, closure values, status classes and flags.

Conditions are evaluated as SQL CASE: the first true branch wins and a null comparison is not true.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.schema import RECURRING_STATUSES

CLASSIFY_KEYS = ["management_category", "management_type", "management_status", "value",
                 "effective_date", "ineffective_date"]


def with_classification(df: DataFrame, value_column: str = "value_use") -> DataFrame:
    """Adds adjustment, management_type_use, the rewritten value, management_status_use,
    status_type, reg_removed, general and complex. The rewritten value goes to `value_column`.
    """
    mtype = F.col("management_type")
    category = F.col("management_category")
    ineff = F.col("ineffective_date")
    adjustment = (
        F.when(mtype.contains("ADJUSTMENT"), 1)
        .when((category == "TEMPORAL CONTROLS") & (F.month(ineff) == 12) & (F.dayofmonth(ineff) == 31), 0)
        .when((mtype == "REOPENING") & ineff.isNotNull(), 1)
        .otherwise(0)
    )
    type_use = F.when(mtype == "REOPENING", F.lit("CLOSURE")).otherwise(
        F.regexp_replace(mtype, r"(?s)^(.*?) ADJUSTMENT", "$1")
    )
    value_use = (
        F.when(mtype == "CLOSURE", F.lit("CLOSE")).when(mtype == "REOPENING", F.lit("OPEN")).otherwise(F.col("value"))
    )
    status_use = F.coalesce(F.col("management_status"), F.lit("ONCE"))
    staged = df.withColumns({
        "adjustment": adjustment.cast("int"),
        "management_type_use": type_use,
        "_value_use": value_use,
        "management_status_use": status_use,
    })
    status_type = (
        F.when(F.col("management_status_use") == "ONCE", F.lit("SIMPLE"))
        .when(F.col("management_status_use").isin(*RECURRING_STATUSES), F.lit("RECURRING"))
        .otherwise(F.lit("COMPLEX"))
    )
    staged = staged.withColumn("status_type", status_type)
    flags = {
        "reg_removed": F.when(F.col("effective_date") == ineff, 1).otherwise(0).cast("int"),
        "general": F.when((F.col("status_type") == "SIMPLE") & F.col("_value_use").isNull(), 1).otherwise(0).cast("int"),
        "complex": F.when(F.col("status_type") == "COMPLEX", 1).otherwise(0).cast("int"),
    }
    return staged.withColumns(flags).withColumnRenamed("_value_use", value_column)


def classification_table(clean: DataFrame) -> DataFrame:
    """The classification of each distinct combination of the columns it depends on."""
    keys = clean.select(*CLASSIFY_KEYS).distinct()
    return with_classification(keys).select(
        *CLASSIFY_KEYS, "adjustment", "management_type_use", "value_use", "management_status_use",
        "status_type", "reg_removed", "general", "complex",
    )
