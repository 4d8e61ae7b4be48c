"""Shared helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Decimal types for a policy's total across its covers, and for totals across policies.
POLICY_AMOUNT_TYPE = "decimal(28,2)"
BOOK_AMOUNT_TYPE = "decimal(38,2)"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def sum_amount(amount: ColumnOrName) -> Column:
    """Return the exact sum of an amount over a group, or 0 if the group has no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(BOOK_AMOUNT_TYPE)


def null_count(*column_names: str) -> Column:
    """Count how many of the given columns are null in each row."""
    return F.expr(" + ".join(f"int({name} IS NULL)" for name in column_names))


def fingerprint(*column_names: str) -> Column:
    """Compute a 64-bit row hash to compare the few rows sharing a key without shuffling all their columns.

    Spark's hash functions skip nulls, so a null indicator for each column is hashed as well.
    """
    return F.expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in column_names)})"
    )
