"""Operators for the hourly series, which has one row per station and hour, with invalid measures set to null."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosol_qc.functions.hours import (
    hours_between,
    timestamp_ntz_literal,
    month_key,
    parse_hour_text,
)
from aerosol_qc.functions.rules import relative_change
from aerosol_qc.functions.values import (
    all_non_null,
    count_non_null,
    decode_sentinel,
    null_column_names,
    column_name_at,
    columns_to_array,
    positive_or_null,
)
from aerosol_qc.species import (
    COORDINATES,
    FAMILY_VIEWS,
    HOUR_KEY,
    MEASURES,
    MONTH,
    STATION,
    TIME,
)


def series_from_lines(
    lines: DataFrame,
    columns: Sequence[str] = COORDINATES + MEASURES,
    required: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Build the hourly series from station file lines, keeping only hours that have all `required` measures.

    Lines without a valid timestamp are dropped. The rest are deduplicated with `collect_set` per station and month
    (at most 744 rows). This removes duplicates before the shuffle and partitions the result by station and month, so
    windows need no further shuffle and per-station aggregates benefit from partial aggregation. If `tasks` is set,
    the station-months are first repartitioned into exactly that many partitions and then deduplicated.
    """
    cleaned = {
        name: (decode_sentinel if name in COORDINATES else positive_or_null)(name)
        for name in (*columns, *required)
    }
    parsed = filter_complete_rows(
        lines.withColumns(cleaned | {TIME: parse_hour_text("time_text")}),
        [STATION, *required],
    )
    hour_expr = (
        f"if({TIME} IS NULL, NULL, struct({', '.join([TIME, *columns])})) AS hour"
    )
    hourly_rows = with_month(parsed).selectExpr(STATION, MONTH, hour_expr)
    if tasks:
        hourly_rows = hourly_rows.filter(F.col(MONTH) != "").repartition(
            tasks, STATION, MONTH
        )
    return (
        hourly_rows.groupBy(STATION, MONTH)
        .agg(F.collect_set("hour").alias("hours"))
        .select(STATION, MONTH, F.inline("hours"))
        .selectExpr(*HOUR_KEY, MONTH, *columns)
    )


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that `series_from_lines` drops for an invalid timestamp or a null station."""
    return lines.filter(parse_hour_text("time_text").isNull() | F.col(STATION).isNull())


def with_month(rows: DataFrame) -> DataFrame:
    """Add the month column if it is missing. It is non-nullable, so joins on it add no null filter."""
    return (
        rows
        if MONTH in rows.columns
        else rows.withColumn(MONTH, F.coalesce(month_key(TIME), F.lit("")))
    )


def select_family(series: DataFrame, family: str) -> DataFrame:
    """Select the key, particle mass and measure columns for the 'ion', 'carbon' or 'metal' family."""
    return series.select(*HOUR_KEY, *FAMILY_VIEWS[family])


def filter_complete_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows where all `columns` are non-null."""
    return rows.filter(all_non_null(columns))


def filter_missing_rows(
    rows: DataFrame, null_cols: Sequence[str], non_null_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the rows where all `null_cols` are null and all `non_null_cols` are non-null."""
    return rows.filter((count_non_null(null_cols) == 0) & all_non_null(non_null_cols))


def family_gaps(series: DataFrame) -> DataFrame:
    """Return the count and names of missing measures for each station, hour and family view that has any."""
    gap_structs = [
        F.struct(
            F.lit(family).alias("family"),
            (len(columns) - count_non_null(columns)).alias("n_missing"),
            null_column_names(columns).alias("missing"),
        )
        for family, columns in FAMILY_VIEWS.items()
    ]
    return series.select(*HOUR_KEY, F.inline(F.array(*gap_structs))).filter(
        F.col("n_missing") > 0
    )


def in_episode(start: datetime, end: datetime) -> Column:
    """Return a predicate for hours strictly between `start` and `end`. The month filter enables partition pruning."""
    start = timestamp_ntz_literal(start)
    end = timestamp_ntz_literal(end)
    return (
        F.col(MONTH).between(month_key(start), month_key(end))
        & (F.col(TIME) > start)
        & (F.col(TIME) < end)
    )


def melt(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    var_name: str = "measure",
    keep_nulls: bool = False,
) -> DataFrame:
    """Unpivot `columns` to long format: the keys, the source column name in `var_name`, and `value`.

    Null values are dropped unless `keep_nulls` is set. Exploding an array generates far less code than `unpivot`,
    which repeats its generated code for every column.
    """
    values = rows.select(
        *keys, F.posexplode(columns_to_array(columns)).alias("_position", "value")
    )
    values = values.select(
        *keys, column_name_at(columns, "_position").alias(var_name), "value"
    )
    return values if keep_nulls else filter_complete_rows(values, ["value"])


def with_adjacent(
    rows: DataFrame, columns: Sequence[str], max_gap_hours: int | None = None
) -> DataFrame:
    """Add the station's previous and next rows as `previous` and `following` structs of the timestamp and `columns`.

    Windows are partitioned by station and month to spread a long series over many tasks. Only each month's first and
    last rows go through a station-level window, which links them to the nearest non-empty months. A neighbour more
    than `max_gap_hours` away is set to null. Catalyst prunes either struct if it is unused.
    """
    rows = with_month(rows)
    record = F.struct(TIME, *columns)
    month_window = Window.partitionBy(STATION, MONTH).orderBy(TIME)
    station_window = Window.partitionBy(STATION).orderBy(MONTH)
    month_boundaries = (
        rows.groupBy(STATION, MONTH)
        .agg(F.min(record).alias("first"), F.max(record).alias("last"))
        .select(
            STATION,
            MONTH,
            F.lag("last").over(station_window).alias("_previous"),
            F.lead("first").over(station_window).alias("_following"),
        )
    )
    with_neighbours = (
        rows.withColumns(
            {
                "previous": F.lag(record).over(month_window),
                "following": F.lead(record).over(month_window),
            }
        )
        .join(month_boundaries, [STATION, MONTH], "left")
        .withColumns(
            {name: F.coalesce(name, f"_{name}") for name in ("previous", "following")}
        )
        .select(*rows.columns, "previous", "following")
    )
    if max_gap_hours is None:
        return with_neighbours
    return with_neighbours.withColumns(
        {
            name: F.when(
                F.abs(hours_between(f"{name}.{TIME}", TIME)) <= max_gap_hours,
                F.col(name),
            )
            for name in ("previous", "following")
        }
    )


def with_changes(
    rows: DataFrame, columns: Sequence[str], max_gap_hours: int | None = None
) -> DataFrame:
    """Add each column's change from the previous row.

    `_diff` is the signed difference, and `_change` is its magnitude relative to the current value.
    """
    differences = {
        f"{name}_diff": F.col(name) - F.col(f"previous.{name}") for name in columns
    }
    changes = {
        f"{name}_change": relative_change(name, f"previous.{name}") for name in columns
    }
    return (
        with_adjacent(rows, columns, max_gap_hours)
        .withColumns(differences | changes)
        .drop("previous", "following")
    )


def values_with_neighbours(
    rows: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    max_gap_hours: int | None = None,
) -> DataFrame:
    """Return one row per non-null value, with `prev_value` and `next_value` from the adjacent rows."""
    with_neighbours = with_adjacent(
        rows.withColumn("cells", columns_to_array(columns)), ["cells"], max_gap_hours
    )
    values = filter_complete_rows(
        with_neighbours.select("*", F.posexplode("cells").alias("_position", "value")),
        ["value"],
    )
    return values.select(
        *HOUR_KEY,
        *keep,
        column_name_at(columns, "_position").alias("measure"),
        "value",
        F.get("previous.cells", "_position").alias("prev_value"),
        F.get("following.cells", "_position").alias("next_value"),
    )
