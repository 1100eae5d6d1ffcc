"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Split on commas that are outside double quotes: a comma splits only when an
# even number of quote characters follows it on the line.
CSV_SPLIT_PATTERN = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
BOM = "\ufeff"

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
PLAIN_DECIMAL_PATTERN = r"^-?\d+(\.\d+)?$"


def strip_line(line: Column) -> Column:
    """Remove a leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, f"^{BOM}", ""), "\r$", "")


def csv_fields(line: Column) -> Column:
    """Split a CSV line into its fields; quoted fields lose their quotes.

    An empty line has no fields.  ``""`` inside a quoted field is an escaped
    quote.  Lines without any quote take a plain split; only quoted lines pay
    for the quote-aware pattern.
    """
    quoted = F.transform(
        F.split(line, CSV_SPLIT_PATTERN, -1),
        lambda f: F.when(f.rlike('^".*"$'),
                         F.regexp_replace(F.regexp_replace(f, '^"|"$', ""), '""', '"'))
        .otherwise(f),
    )
    return (F.when(line == "", F.array().cast("array<string>"))
            .when(line.contains('"'), quoted)
            .otherwise(F.split(line, ",", -1)))


def empty_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def strict_date(text: Column) -> Column:
    """A date only when the text is exactly yyyy-MM-dd and a real calendar date."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def strict_decimal(text: Column, precision: int = 15, scale: int = 2) -> Column:
    """A decimal only for an optional '-', digits and an optional fraction.

    Extra fraction digits round half-up; values that do not fit the precision
    give NULL.  No trimming, so ' 12.50' gives NULL.
    """
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN),
                  text.try_cast(T.DecimalType(precision, scale)))


def flags(*checks: tuple[str, Column]) -> Column:
    """Sorted array of the names whose condition is true (NULL counts as false).

    Built as a concatenation of one-element arrays in name order, so no
    sorting or lambda runs per row.
    """
    empty = F.array().cast("array<string>")
    return F.concat(*[F.when(F.coalesce(cond, F.lit(False)), F.array(F.lit(name))).otherwise(empty)
                      for name, cond in sorted(checks, key=lambda c: c[0])])


def too_long(lengths: dict[str, int]) -> Column:
    """True when any named text column exceeds its character limit."""
    return reduce(lambda a, b: a | b,
                  [F.coalesce(F.char_length(F.col(c)) > n, F.lit(False)) for c, n in lengths.items()])


def is_missing(df: DataFrame, column: str) -> Column:
    """NULL, or NaN in a floating column."""
    c = F.col(column)
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def first_day_of_month(d: Column) -> Column:
    return F.trunc(d, "month")


def date_key(d: Column) -> Column:
    """yyyymmdd as an int."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def signed_amount(type_col: Column, amount: Column, credit: str = "CREDIT", debit: str = "DEBIT") -> Column:
    """Default sign rule: credits add, debits subtract, anything else (or NULL) adds 0."""
    zero = F.lit(0).cast(T.DecimalType(15, 2))
    return (F.when(type_col == credit, F.coalesce(amount, zero))
            .when(type_col == debit, -F.coalesce(amount, zero))
            .otherwise(zero)).cast(T.DecimalType(15, 2))
