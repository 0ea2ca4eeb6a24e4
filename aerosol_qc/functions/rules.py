"""Quality rules, expressed as Boolean columns that are null where an hour cannot be evaluated.

Use a rule as a flag, as a filter (drops unknown hours) or as a mask with `nullify_where` (keeps unknown hours).
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerosol_qc.functions import chemistry
from aerosol_qc.functions.values import (
    ColumnOrName,
    all_non_null,
    as_column,
    safe_divide,
    within,
)
from aerosol_qc.species import METALS, PM

# The network's review thresholds. Masses are in µg/m³, and changes are fractions of the current value.
MAX_PM_RATIO = 12.8
MAX_PM25_RISE = 30
MAX_PM25_CHANGE = 0.3
MAX_PM_STEP = 27
MAX_CARBON_STEP = 5
BALANCE_RANGE = (0.7, 1.3)
MAX_CHARGE_RATIO = 2
MAX_SNA_CHANGE = 0.4
STRICT_MAX_SULFATE_CHANGE = 0.31
CLEAN_PM25 = 15
POLLUTED_PM25 = 75
HEAVY_PM25 = 150
DUST_FINE_SHARE = 0.3
MAX_OC_SHARE = 0.3
MAX_EC_SHARE = 0.2
MAX_CARBON_SHARE = 0.5
OC_EC_RANGE = (0.6, 10)
CRUSTAL_METAL_LIMITS = {"ca": (0.1, 10.0), "si": (0.1, 10.0), "fe": (0.0, 2.0)}
TRACE_METAL_LIMITS = (0.0, 1.0)
METAL_LIMITS = dict.fromkeys(METALS, TRACE_METAL_LIMITS) | CRUSTAL_METAL_LIMITS


def is_pm_consistent(limit: float = MAX_PM_RATIO) -> Column:
    """Check whether the PM10/PM2.5 ratio is within the plausible upper limit."""
    return chemistry.pm_ratio() <= limit


def is_ion_balanced(
    low: float = BALANCE_RANGE[0], high: float = BALANCE_RANGE[1]
) -> Column:
    """Check whether ammonium approximately neutralises sulfate and nitrate."""
    return chemistry.sna_balance().between(low, high)


def is_clean(limit: float = CLEAN_PM25) -> Column:
    """Check whether PM2.5 is so low that its component ratios are mostly noise."""
    return F.col("pm25") <= limit


def is_dusty(limit: float = DUST_FINE_SHARE) -> Column:
    """Check whether coarse dust dominates. Dust adds cations that the ion balance does not account for."""
    return chemistry.fine_share() < limit


def is_clean_and_dusty() -> Column:
    """Check whether an hour is both clean and dusty; false if unknown. Jump rules exclude these hours."""
    return F.coalesce(is_clean() & is_dusty(), F.lit(False))


def is_clean_or_dusty() -> Column:
    """Check whether an hour is clean or dusty; false if unknown."""
    return F.coalesce(is_clean() | is_dusty(), F.lit(False))


def is_ordinary_air() -> Column:
    """Check whether an hour is neither clean nor dusty; null if PM2.5 or PM10 is null."""
    return F.when(all_non_null(PM), ~is_clean() & ~is_dusty())


def air_regime() -> Column:
    """Classify an hour as 'both', 'clean', 'dust' or 'ordinary', in that order of precedence, else 'unknown'."""
    return (
        F.when(is_clean_and_dusty(), "both")
        .when(is_clean(), "clean")
        .when(is_dusty(), "dust")
        .when(is_ordinary_air(), "ordinary")
        .otherwise("unknown")
    )


def carbon_rules(
    max_oc_share: float = MAX_OC_SHARE,
    max_ec_share: float = MAX_EC_SHARE,
    max_carbon_share: float = MAX_CARBON_SHARE,
    oc_ec_range: tuple[float, float] = OC_EC_RANGE,
) -> dict[str, Column]:
    """Return the four carbon checks: three on fractions of PM2.5 and one on the OC/EC ratio."""
    ratios = chemistry.carbon_ratios()
    return {
        "oc_ok": ratios["oc_pm25"] <= max_oc_share,
        "ec_ok": ratios["ec_pm25"] <= max_ec_share,
        "ocec_ok": ratios["ocec_pm25"] <= max_carbon_share,
        "ratio_ok": ratios["oc_ec"].between(*oc_ec_range),
    }


def passes_carbon_rules() -> Column:
    """Check whether all four carbon rules pass."""
    return reduce(operator.and_, carbon_rules().values())


def carbon_label() -> Column:
    """Return the carbon classifiers' training label: 0 if an hour passes all carbon rules, else 1."""
    return F.when(passes_carbon_rules(), 0).otherwise(1)


def is_oc_share_too_high() -> Column:
    """Check whether the OC or OC + EC fraction of PM2.5 exceeds its limit."""
    checks = carbon_rules()
    return ~checks["oc_ok"] | ~checks["ocec_ok"]


def metals_exceed_mass() -> Column:
    """Check whether total metal mass, computed from the stored values, exceeds the PM2.5 mass that includes it."""
    return F.col("pm25") < chemistry.metal_total()


def metal_limits(metal: ColumnOrName) -> tuple[Column, Column]:
    """Return the lower and upper limits of the normal range, in µg/m³, for a column of metal names."""

    def get_limit(index: int) -> Column:
        crustal = [
            F.when(as_column(metal) == name, limits[index])
            for name, limits in CRUSTAL_METAL_LIMITS.items()
        ]
        return F.coalesce(*crustal, F.lit(TRACE_METAL_LIMITS[index]))

    return get_limit(0), get_limit(1)


def count_metals_out_of_range() -> Column:
    """Count the metals outside their normal ranges. Values must already be in µg/m³."""
    flags = [
        f"if(`{metal}` < {low}D OR `{metal}` > {high}D, 1, 0)"
        for metal, (low, high) in METAL_LIMITS.items()
    ]
    return F.expr(" + ".join(flags))


def hourly_rules() -> dict[str, Column]:
    """Return all single-hour rules, keyed by name. True means that the hour passes."""
    carbon_checks = carbon_rules()
    return {
        "pm_ratio": is_pm_consistent(),
        "ion_balance": is_ion_balanced(),
        "ordinary_air": is_ordinary_air(),
        "oc_share": carbon_checks["oc_ok"],
        "ec_share": carbon_checks["ec_ok"],
        "carbon_share": carbon_checks["ocec_ok"],
        "oc_ec": carbon_checks["ratio_ok"],
        "calcium": within(
            F.col("ca") / chemistry.NANOGRAMS_PER_MICROGRAM, high=METAL_LIMITS["ca"][1]
        ),
        "metal_total": ~metals_exceed_mass(),
    }


def relative_change(value: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the absolute difference between `value` and `other` as a fraction of `value`."""
    return safe_divide(F.abs(as_column(value) - as_column(other)), value)


def bounded_step(difference: ColumnOrName, limit: float) -> Column:
    """Return the signed difference if its absolute value is below the limit, else null."""
    return F.when(F.abs(difference) < limit, as_column(difference))


def pm25_jump_rules(value: ColumnOrName, previous: ColumnOrName) -> dict[str, Column]:
    """Return the two PM2.5 jump checks: a large absolute increase, and a large relative change in either direction."""
    return {
        "by_rise": as_column(value) - as_column(previous) > MAX_PM25_RISE,
        "by_change": relative_change(value, previous) > MAX_PM25_CHANGE,
    }


def is_spike(
    value: ColumnOrName,
    before: ColumnOrName,
    after: ColumnOrName,
    limit: float = MAX_SNA_CHANGE,
) -> Column:
    """Check whether a value's relative change from both of its neighbours exceeds `limit`."""
    return (relative_change(value, before) > limit) & (
        relative_change(value, after) > limit
    )


def rule_result_counts(passed: ColumnOrName) -> list[Column]:
    """Return aggregate expressions that count a rule's pass, fail and unknown (null) results."""
    passed = as_column(passed)
    return [
        F.count_if(passed).alias("n_pass"),
        F.count_if(~passed).alias("n_fail"),
        F.count_if(passed.isNull()).alias("n_unknown"),
    ]
