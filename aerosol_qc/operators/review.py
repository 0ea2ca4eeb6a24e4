"""Contextual review of values flagged by QC rules.

The rules assume typical atmospheric conditions, so a violation alone does not invalidate a value. Each flagged value
is checked against the day's pollution regime and the adjacent hours. The first matching reason sets the verdict:

    isolated_spike      invalid    the value spikes relative to both neighbours, with no matching PM2.5 spike
    pm25_spike          valid      the rule compares against PM2.5, which dips while the value has no spike
    exceeds_mass        invalid    total metal mass exceeds PM2.5
    dust_day, heavy_day,
    clean_day           valid      the day's regime is exempt from the rule
    other_value_spiked  valid      another value flagged by the same rule in that hour is an isolated spike
    follows_pm25        valid      an out-of-range metal peaks or dips together with PM2.5
    continuous          uncertain  the violation persists, suggesting drift or a real local source
    no_context          uncertain  there are no nearby hours to compare against
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosol_qc.functions import rules
from aerosol_qc.functions.chemistry import NANOGRAMS_PER_MICROGRAM
from aerosol_qc.functions.values import (
    all_non_null,
    column_name_at,
    columns_to_array,
    safe_divide,
    translate,
)
from aerosol_qc.operators.series import with_adjacent
from aerosol_qc.species import CARBON, HOUR_KEY, METALS, MONTH, PM, SNA, STATION, TIME

REVIEWED = SNA + CARBON + METALS
MAX_CONTEXT_GAP_HOURS = 3

# Day regimes in which each rule is not expected to hold.
EXEMPT_REGIMES_BY_RULE = {
    "ion_balance": ["clean", "dust"],
    "oc_share": ["clean"],
    "ec_share": ["clean"],
    "carbon_share": ["clean"],
    "oc_ec": ["clean"],
    "metal_above_limit": ["dust", "heavy"],
    "metal_below_limit": ["clean"],
}
RULES_AGAINST_PM25 = ("oc_share", "ec_share", "carbon_share", "metal_total")
METAL_LIMIT_RULES = ("metal_above_limit", "metal_below_limit")


class RuleViolation(NamedTuple):
    """A rule's name, its violation condition and the measures it flags."""

    rule_name: str
    broken: Column
    measures: Sequence[str]


def _shared_violations() -> list[RuleViolation]:
    carbon_rules = rules.carbon_rules()
    return [
        RuleViolation("ion_balance", ~rules.is_ion_balanced(), SNA),
        RuleViolation("oc_share", ~carbon_rules["oc_ok"], ["oc"]),
        RuleViolation("ec_share", ~carbon_rules["ec_ok"], ["ec"]),
        RuleViolation("carbon_share", ~carbon_rules["ocec_ok"], CARBON),
        RuleViolation("oc_ec", ~carbon_rules["ratio_ok"], CARBON),
        RuleViolation("metal_total", rules.metals_exceed_mass(), METALS),
    ]


def _flagged_positions_by_rule() -> Column:
    """Build a map from rule name to the positions in `REVIEWED` of the measures it flags in the row."""
    positions_by_rule = {
        violation.rule_name: F.when(
            violation.broken,
            F.lit([REVIEWED.index(name) for name in violation.measures]),
        )
        for violation in _shared_violations()
    }
    for rule_name, comparison, limit_idx in (
        ("metal_above_limit", ">", 1),
        ("metal_below_limit", "<", 0),
    ):
        limit_checks = [
            f"if(`{metal}` / {NANOGRAMS_PER_MICROGRAM} {comparison} {limits[limit_idx]}D, {REVIEWED.index(metal)}, -1)"
            for metal, limits in rules.METAL_LIMITS.items()
        ]
        positions_by_rule[rule_name] = F.expr(
            f"array_remove(array({', '.join(limit_checks)}), -1)"
        )
    return F.map_from_arrays(
        F.lit(list(positions_by_rule)), F.array(*positions_by_rule.values())
    )


def _day_regime() -> Column:
    day_window = Window.partitionBy(STATION, MONTH, F.col(TIME).cast("date"))
    mean_pm25 = F.avg("pm25").over(day_window)
    fine_fraction = safe_divide(
        *[
            F.sum(F.when(all_non_null(PM), F.col(name))).over(day_window)
            for name in ("pm25", "pm10")
        ]
    )
    return (
        F.when(fine_fraction < rules.DUST_FINE_SHARE, "dust")
        .when(mean_pm25 > rules.HEAVY_PM25, "heavy")
        .when(mean_pm25 <= rules.CLEAN_PM25, "clean")
        .when(mean_pm25.isNotNull(), "ordinary")
        .otherwise("unknown")
    )


def _spike_direction(value_col: str, prev_col: str, next_col: str) -> Column:
    """Return 1 for an upward spike, -1 for a downward spike, 0 for no spike, or null if either neighbour is missing."""
    direction = (
        F.signum(F.col(value_col) - F.col(prev_col))
        + F.signum(F.col(value_col) - F.col(next_col))
    ) / 2
    return direction.cast("int") * rules.is_spike(value_col, prev_col, next_col).cast(
        "int"
    )


def _flagged_values(series: DataFrame) -> DataFrame:
    """Return one row per violated rule and flagged value, with its neighbours, day regime and PM2.5 spike direction."""
    flagged = series.withColumns(
        {"doubted": _flagged_positions_by_rule(), "cells": columns_to_array(REVIEWED)}
    )
    pm25_direction = _spike_direction("pm25", "previous.pm25", "following.pm25")
    source_arrays = {
        "value": "cells",
        "prev_value": "previous.cells",
        "next_value": "following.cells",
    }
    return (
        with_adjacent(flagged, ["pm25", "cells"], MAX_CONTEXT_GAP_HOURS)
        .withColumns({"day_regime": _day_regime(), "pm25_direction": pm25_direction})
        .select("*", F.explode("doubted").alias("rule_name", "positions"))
        .withColumn("position", F.explode("positions"))
        .withColumns(
            {
                name: F.get(array_col, "position")
                for name, array_col in source_arrays.items()
            }
        )
        .withColumn("measure", column_name_at(REVIEWED, "position"))
        .filter(F.col("value").isNotNull())
    )


def review_flagged_values(series: DataFrame) -> DataFrame:
    """Assign each flagged value a `verdict` ('valid', 'invalid' or 'uncertain') and a `reason`."""
    rule = F.col("rule_name")
    direction = F.col("direction")
    pm25_direction = F.col("pm25_direction")
    is_isolated = (direction != 0) & ~direction.eqNullSafe(pm25_direction)
    is_stable = [
        rules.relative_change("value", name) <= rules.MAX_SNA_CHANGE
        for name in ("prev_value", "next_value")
    ]
    is_exempt = F.array_contains(
        translate(rule, EXEMPT_REGIMES_BY_RULE), F.col("day_regime")
    )
    # Including the month in the window keys reuses the station-month partitioning and avoids a shuffle.
    is_explained = ~rule.isin(*METAL_LIMIT_RULES) & F.bool_or(is_isolated).over(
        Window.partitionBy(*HOUR_KEY, MONTH, rule)
    )
    reason = (
        F.when(is_isolated, "isolated_spike")
        .when(
            rule.isin(*RULES_AGAINST_PM25) & (pm25_direction == -1) & (direction == 0),
            "pm25_spike",
        )
        .when(rule == "metal_total", "exceeds_mass")
        .when(is_exempt, F.concat("day_regime", F.lit("_day")))
        .when(is_explained & (direction == 0), "other_value_spiked")
        .when(rule.isin(*METAL_LIMIT_RULES) & (direction != 0), "follows_pm25")
        .when(is_stable[0] | is_stable[1], "continuous")
        .otherwise("no_context")
    )
    verdict = (
        F.when(F.col("reason").isin("isolated_spike", "exceeds_mass"), "invalid")
        .when(F.col("reason").isin("continuous", "no_context"), "uncertain")
        .otherwise("valid")
    )
    return (
        _flagged_values(series)
        .withColumn("direction", _spike_direction("value", "prev_value", "next_value"))
        .withColumn("reason", reason)
        .select(
            *HOUR_KEY,
            "rule_name",
            "measure",
            "value",
            "prev_value",
            "next_value",
            "day_regime",
            verdict.alias("verdict"),
            "reason",
        )
    )
