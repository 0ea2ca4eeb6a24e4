"""Deterministic sampling of station-hours. Hashing the key makes results independent of row order and partitioning."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosol_qc.functions.hours import epoch_hours
from aerosol_qc.operators.groups import apply_by_group_size
from aerosol_qc.operators.joins import join_small
from aerosol_qc.operators.quantiles import order_statistics
from aerosol_qc.operators.ranking import top_k
from aerosol_qc.species import STATION, TIME

# 27 bits cover over 10,000 years of hours, and a double represents integers of up to 53 bits exactly.
HOUR_BITS = 27
RANDOM_BITS = 53 - HOUR_BITS


def random_sort_key(seed: int) -> Column:
    """Return a pseudorandom integer sort key. The low bits encode the hour, making it unique within a station."""
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), STATION, TIME), 64 - RANDOM_BITS
    )
    return F.shiftleft(random_bits, HOUR_BITS) + F.pmod(
        epoch_hours(TIME), F.lit(2**HOUR_BITS)
    )


def first_hours(rows: DataFrame, num_rows: int) -> DataFrame:
    """Return the earliest `num_rows` rows per station."""
    return top_k(rows, [STATION], [TIME], num_rows).drop("place")


def sample_hours(rows: DataFrame, num_rows: int, seed: int) -> DataFrame:
    """Sample up to `num_rows` rows per station, uniformly and without replacement."""
    return top_k(rows, [STATION], [random_sort_key(seed)], num_rows).drop("place")


def with_test_flag(rows: DataFrame, test_fraction: float, seed: int) -> DataFrame:
    """Flag a random `test_fraction` of each station's rows as `is_test`. The test set size is exact, rounded up."""
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"the test share must lie between 0 and 1, not {test_fraction}"
        )

    def get_test_size(group_size: Column) -> Column:
        return F.ceil(group_size * F.lit(Decimal(str(test_fraction))))

    def flag_by_rank(keyed_rows: DataFrame) -> DataFrame:
        station_window = Window.partitionBy(STATION)
        rank = F.row_number().over(station_window.orderBy("_draw"))
        return keyed_rows.withColumn(
            "is_test", rank <= get_test_size(F.count("*").over(station_window))
        )

    def flag_by_cutoff(keyed_rows: DataFrame) -> DataFrame:
        cutoffs = order_statistics(
            keyed_rows, [STATION], "_draw", {"_cutoff": get_test_size(F.col("n")) - 1}
        ).drop("n")
        is_test = F.col("_draw") <= F.col("_cutoff")
        return join_small(keyed_rows, cutoffs, [STATION]).select(
            *keyed_rows.columns, is_test.alias("is_test")
        )

    flagged = apply_by_group_size(
        rows.withColumn("_draw", random_sort_key(seed)),
        [STATION],
        flag_by_rank,
        flag_by_cutoff,
    )
    return flagged.select(*rows.columns, "is_test")
