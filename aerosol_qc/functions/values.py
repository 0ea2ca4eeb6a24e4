"""Column helpers for null handling, masking, rounding and other scalar operations.

Functions that are applied to all 41 measures take a column name and build their expression from a SQL string, which
needs one JVM call where the Column API would need dozens.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Missing-value marker used in files. Tables use null.
SENTINEL = -999.0
FLOAT_TOLERANCE = 1e-9


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinite values. Spark orders NaN above infinity, so one comparison covers both."""
    return F.abs(value) < float("inf")


def positive_or_null(name: str) -> Column:
    """Return a concentration if it is finite and positive, else null. A zero reading means nothing was measured."""
    return F.expr(f"if(`{name}` > 0 AND `{name}` < double('inf'), `{name}`, NULL)")


def decode_sentinel(name: str) -> Column:
    """Replace the sentinel and non-finite values read from a file with null."""
    return F.expr(
        f"if(`{name}` != {SENTINEL} AND abs(`{name}`) < double('inf'), `{name}`, NULL)"
    )


def encode_sentinel(name: str) -> Column:
    """Format a number as a string for file output, replacing null and NaN with the sentinel."""
    return F.expr(
        f"if(`{name}` IS NULL OR isnan(`{name}`), '{SENTINEL}', string(`{name}`))"
    )


def count_non_null(names: Iterable[str]) -> Column:
    """Count how many of the columns are non-null in each row."""
    return F.expr(" + ".join(f"int(`{name}` IS NOT NULL)" for name in names))


def all_non_null(names: Iterable[str]) -> Column:
    """Check whether all of the columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names) or "true")


def null_column_names(names: Iterable[str]) -> Column:
    """Return the names of the null columns as a comma-separated string."""
    return F.concat_ws(
        ",", *[F.expr(f"if(`{name}` IS NULL, '{name}', NULL)") for name in names]
    )


def columns_to_array(names: Iterable[str]) -> Column:
    """Combine the columns into one array column."""
    return F.expr(f"array({', '.join(f'`{name}`' for name in names)})")


def column_name_at(names: Iterable[str], position: str) -> Column:
    """Return the column name for a zero-based position in `columns_to_array(names)`."""
    return F.expr(f"array({', '.join(map(repr, names))})[{position}]")


def nullify_where(condition: Column, value: ColumnOrName) -> Column:
    """Return null where the condition is true, and the original value where it is false or null."""
    return F.when(condition, None).otherwise(as_column(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null instead of raising an error on division by zero."""
    return F.try_divide(numerator, denominator)


def round_thousandths(value: ColumnOrName) -> Column:
    """Round half-even to three decimals, scaling first as NumPy does."""
    return F.rint(as_column(value) * 1000) / 1000


def within(
    value: ColumnOrName, low=None, high=None, *, inclusive: bool = True
) -> Column:
    """Check whether a value is between two bounds, both optional; null if the value is null."""
    value = as_column(value)
    in_range = F.when(value.isNotNull(), True)
    if low is not None:
        in_range &= (value >= low) if inclusive else (value > low)
    if high is not None:
        in_range &= (value <= high) if inclusive else (value < high)
    return in_range


def exceeds_with_tolerance(value: ColumnOrName, threshold: ColumnOrName) -> Column:
    """Check whether a value exceeds a computed threshold by more than the relative floating-point tolerance."""
    return as_column(value) - as_column(threshold) > FLOAT_TOLERANCE * F.abs(threshold)


def equal_width_bin(
    value: ColumnOrName, low: ColumnOrName, high: ColumnOrName, num_bins: int
) -> Column:
    """Return a value's zero-based bin index in `[low, high]`. The last bin includes `high`; equal bounds give bin 0."""
    low = as_column(low)
    position = safe_divide(num_bins * (as_column(value) - low), as_column(high) - low)
    return F.least(F.floor(F.coalesce(position, F.lit(0.0))), F.lit(num_bins - 1)).cast(
        "int"
    )


def translate(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up a key in a small literal map, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*[F.lit(item) for entry in mapping.items() for item in entry]),
        as_column(key),
    )
