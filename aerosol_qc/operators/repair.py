"""Validation and deduplication of station file lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosol_qc.functions.hours import parse_hour_text
from aerosol_qc.operators.ranking import top_k
from aerosol_qc.species import COORDINATES, HOUR_KEY, MEASURES, STATION, TIME


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's parsed timestamp and a validation `outcome`, which is null for valid lines.

    The outcome is 'bad_time' if the timestamp or station is null. Otherwise it is 'short' if the last field is missing,
    since values may have shifted into the wrong species columns. The sentinel value and NaN count as present.
    """
    has_null_key = F.col(TIME).isNull() | F.col(STATION).isNull()
    outcome = F.when(has_null_key, "bad_time").when(
        F.col(MEASURES[-1]).isNull(), "short"
    )
    return lines.withColumn(TIME, parse_hour_text("time_text")).withColumn(
        "outcome", outcome
    )


def get_malformed_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, including duplicates, with their `outcome`."""
    return validated_lines.filter(F.col("outcome").isNotNull()).drop(TIME)


def deduplicate_valid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the first valid line per station and hour, ordered by coordinates and measures.

    Duplicates within a partition are dropped before the shuffle.
    """
    return top_k(
        validated_lines.filter(F.col("outcome").isNull()),
        HOUR_KEY,
        [*COORDINATES, *MEASURES],
        1,
    )


def count_outcomes(validated_lines: DataFrame) -> DataFrame:
    """Count the 'bad_time', 'short', duplicate and retained lines per station."""
    outcome = F.col("outcome")
    valid_hour = F.when(outcome.isNull(), F.col(TIME))
    return validated_lines.groupBy(STATION).agg(
        F.count_if(outcome == "bad_time").alias("n_bad_time"),
        F.count_if(outcome == "short").alias("n_short"),
        (F.count(valid_hour) - F.count_distinct(valid_hour)).alias("n_repeat"),
        F.count_distinct(valid_hour).alias("n_kept"),
    )
