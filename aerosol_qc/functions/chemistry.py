"""Quantities derived from the measures of one station-hour.

Totals treat null measures as zero. Equivalents and ratios are null if any input is null.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerosol_qc.functions.values import safe_divide
from aerosol_qc.species import IONS, METALS, OTHER_IONS, PM, SNA

NANOGRAMS_PER_MICROGRAM = 1000


def total_mass(names: Iterable[str]) -> Column:
    """Sum the non-null measures in the given order."""
    return F.expr(" + ".join(f"coalesce(`{name}`, 0)" for name in names))


def metals_in_micrograms() -> dict[str, Column]:
    """Convert each metal from its stored ng/m³ to µg/m³, the unit of the other measures."""
    return {metal: F.expr(f"`{metal}` / {NANOGRAMS_PER_MICROGRAM}") for metal in METALS}


def metal_total() -> Column:
    """Sum the non-null metals, converting their stored values to µg/m³."""
    return F.expr(
        " + ".join(
            f"coalesce(`{metal}` / {NANOGRAMS_PER_MICROGRAM}, 0)" for metal in METALS
        )
    )


def pm_ratio() -> Column:
    """Return the PM10/PM2.5 ratio."""
    return safe_divide("pm10", "pm25")


def fine_share() -> Column:
    """Return the PM2.5/PM10 ratio, which is low during dust events."""
    return safe_divide("pm25", "pm10")


def coarse_mass() -> Column:
    """Return the mass of particles between 2.5 and 10 µm."""
    return F.col("pm10") - F.col("pm25")


def acid_equivalents() -> Column:
    """Return the charge equivalents of sulfate and nitrate, in µeq/m³."""
    return F.col("so4") * 2 / 96 + F.col("no3") / 62


def ammonium_equivalents() -> Column:
    """Return the charge equivalents of ammonium, in µeq/m³."""
    return F.col("nh4") / 18


def sna_balance() -> Column:
    """Return the ratio of acid to ammonium equivalents, which is close to 1 when ammonium neutralises both acids."""
    return safe_divide(acid_equivalents(), ammonium_equivalents())


def anion_equivalents() -> Column:
    """Return the charge equivalents of all measured anions, in µeq/m³."""
    return F.expr("so4 / 48 + no3 / 62 + cl_ion / 35.5")


def cation_equivalents() -> Column:
    """Return the charge equivalents of all measured cations, in µeq/m³."""
    return F.expr("na_ion / 23 + nh4 / 18 + k_ion / 39 + mg_ion / 12 + ca_ion / 20")


def charge_ratio() -> Column:
    """Return the ratio of anion to cation equivalents."""
    return safe_divide(anion_equivalents(), cation_equivalents())


def carbon_share() -> Column:
    """Return organic plus elemental carbon as a fraction of PM2.5."""
    return safe_divide(F.col("oc") + F.col("ec"), "pm25")


class Quantity(NamedTuple):
    """A derived quantity's expression builder and input measures."""

    compute: Callable[[], Column]
    measures: Sequence[str]


QUANTITIES = {
    "pm_ratio": Quantity(pm_ratio, PM),
    "fine_share": Quantity(fine_share, PM),
    "coarse": Quantity(coarse_mass, PM),
    "ionic": Quantity(partial(total_mass, IONS), IONS),
    "sna": Quantity(partial(total_mass, SNA), SNA),
    "other_ions": Quantity(partial(total_mass, OTHER_IONS), OTHER_IONS),
    "acid_eq": Quantity(acid_equivalents, ("so4", "no3")),
    "nh4_eq": Quantity(ammonium_equivalents, ("nh4",)),
    "balance": Quantity(sna_balance, SNA),
    "ae": Quantity(anion_equivalents, IONS),
    "ce": Quantity(cation_equivalents, IONS),
    "ae_ce": Quantity(charge_ratio, IONS),
    "oc_pm25": Quantity(partial(safe_divide, "oc", "pm25"), ("oc", "pm25")),
    "ec_pm25": Quantity(partial(safe_divide, "ec", "pm25"), ("ec", "pm25")),
    "ocec_pm25": Quantity(carbon_share, ("oc", "ec", "pm25")),
    "oc_ec": Quantity(partial(safe_divide, "oc", "ec"), ("oc", "ec")),
    "total": Quantity(metal_total, METALS),
}
ION_TOTALS = ("ionic", "sna", "other_ions")
CARBON_RATIOS = ("oc_pm25", "ec_pm25", "ocec_pm25", "oc_ec")


def derived_quantities(*names: str) -> dict[str, Column]:
    """Return the expressions for the requested `QUANTITIES`, keyed by name."""
    return {name: QUANTITIES[name].compute() for name in names}


def carbon_ratios() -> dict[str, Column]:
    """Return the organic, elemental and total carbon fractions of PM2.5, and the OC/EC ratio."""
    return derived_quantities(*CARBON_RATIOS)
