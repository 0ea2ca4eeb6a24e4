"""Parsing, deduplication and lookups for station lists and site registers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosol_qc.functions.hours import month_key
from aerosol_qc.functions.values import ColumnOrName, is_finite, round_thousandths
from aerosol_qc.operators.joins import Lookup
from aerosol_qc.species import COORDINATES, MONTH, STATION


def parse_station_code(text: ColumnOrName) -> Column:
    """Parse a station code as a bigint, allowing surrounding spaces and a spreadsheet `.0` suffix; null if invalid."""
    return F.regexp_extract(text, r"\A *([0-9]{1,18})(\.0)? *\z", 1).try_cast("bigint")


def deduplicate_stations(station_list: DataFrame) -> DataFrame:
    """Return one row per station with the minimum finite value of each coordinate, rounded to three decimals."""
    min_coords = [
        round_thousandths(F.min(F.when(is_finite(name), F.col(name)))).alias(name)
        for name in COORDINATES
    ]
    return station_list.groupBy(STATION).agg(*min_coords)


def build_station_lookup(station_list: DataFrame) -> Lookup:
    """Build a lookup keyed by each station code's canonical string, with the original code in `listed_code`."""
    codes = station_list.select(
        F.col(STATION).cast("string"), F.col(STATION).alias("listed_code")
    )
    return Lookup(codes.distinct(), [STATION])


def monthly_activity(readings: DataFrame) -> DataFrame:
    """Count non-null values per station code and month, regardless of quality."""
    return readings.groupBy(month_key("lst").alias(MONTH), STATION).agg(
        F.count("value").alias("n_values")
    )


def stations_from_readings(readings: DataFrame) -> DataFrame:
    """Derive a station list for a network without one: the readings' distinct numeric codes, with null coordinates."""
    codes = (
        readings.select(STATION)
        .distinct()
        .select(parse_station_code(STATION).alias(STATION))
        .dropna()
        .distinct()
    )
    return codes.withColumns({name: F.lit(None).cast("double") for name in COORDINATES})


def build_site_name_lookup(site_register: DataFrame) -> Lookup:
    """Build a lookup from station code to `site_name`, taking the minimum name if a code has several."""
    sites_with_code = site_register.filter(F.col(STATION) != "")
    return Lookup(
        sites_with_code.groupBy(STATION).agg(F.min("name").alias("site_name")),
        [STATION],
    )


def match_sites(site_sheet: DataFrame, site_register: DataFrame) -> DataFrame:
    """Look up the minimum registered station code for each sheet row by exact match on official code and name."""
    codes = (
        site_register.filter(F.col(STATION) != "")
        .groupBy(
            F.col("statecode").alias("unique_code"),
            F.col("name").alias("position_name"),
        )
        .agg(F.min(STATION).alias(STATION))
    )
    return (
        Lookup(codes, ["unique_code", "position_name"])
        .join(site_sheet)
        .select(*site_sheet.columns, STATION)
    )
