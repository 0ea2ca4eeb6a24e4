"""Column names, species families and the instrument parameter catalog for the monitoring network."""

from dataclasses import dataclass
from typing import NamedTuple

STATION = "stationcode"
TIME = "obs_time"
MONTH = "month_key"
HOUR_KEY = (STATION, TIME)
COORDINATES = ("longitude", "latitude")

# Each family's measures in column order, mapped to their labels in hour files and station files.
# Ti is titanium and TI is thallium; Spark is case-insensitive, so the labels cannot be used as column names.
FAMILY_LABELS = {
    "pm": {"pm10": "PM10", "pm25": "PM25"},
    "ion": {
        "cl_ion": "Cl-",
        "no3": "NO3-",
        "so4": "SO42-",
        "ca_ion": "Ca2+",
        "na_ion": "Na+",
        "k_ion": "K+",
        "nh4": "NH4+",
        "mg_ion": "Mg2+",
    },
    "carbon": {"oc": "OC", "ec": "EC"},
    "metal": {
        "hg": "Hg",
        "br": "Br",
        "arsenic": "As",
        "si": "Si",
        "se": "Se",
        "te": "Te",
        "v": "V",
        "ca": "Ca",
        "ti": "Ti",
        "ba": "Ba",
        "sc": "Sc",
        "pd": "Pd",
        "co": "Co",
        "mo": "Mo",
        "k": "K",
        "fe": "Fe",
        "pb": "Pb",
        "tl": "TI",
        "cu": "Cu",
        "cr": "Cr",
        "cs": "Cs",
        "ag": "Ag",
        "zn": "Zn",
        "sb": "Sb",
        "sn": "Sn",
        "mn": "Mn",
        "cd": "Cd",
        "ni": "Ni",
        "ga": "Ga",
    },
}

FILE_LABELS = {
    measure: label
    for labels in FAMILY_LABELS.values()
    for measure, label in labels.items()
}
MEASURES = tuple(FILE_LABELS)
PM = tuple(FAMILY_LABELS["pm"])
IONS = tuple(FAMILY_LABELS["ion"])
CARBON = tuple(FAMILY_LABELS["carbon"])
METALS = tuple(FAMILY_LABELS["metal"])

# Sulfate, nitrate and ammonium (SNA) make up most of the ion mass.
SNA = ("so4", "no3", "nh4")
OTHER_IONS = tuple(ion for ion in IONS if ion not in SNA)

# A family is always analysed together with particle mass.
ION_VIEW = PM + IONS
CARBON_VIEW = PM + CARBON
METAL_VIEW = PM + METALS
FAMILY_VIEWS = {"ion": ION_VIEW, "carbon": CARBON_VIEW, "metal": METAL_VIEW}

# Carbon methods in priority order, and the database parameter ID of each measure (one per method for carbon).
CARBON_METHODS = ("trans", "refl", "optics", "raw")
CARBON_PARAMETER_IDS = {"oc": (15, 555, 17, 578), "ec": (16, 556, 18, 577)}
PARAMETER_IDS = {
    "ca_ion": 1,
    "mg_ion": 2,
    "k_ion": 3,
    "nh4": 4,
    "na_ion": 5,
    "so4": 6,
    "no3": 7,
    "cl_ion": 9,
    "pm10": 23,
    "pm25": 24,
    "pb": 29,
    "se": 30,
    "hg": 31,
    "cr": 32,
    "cd": 33,
    "zn": 34,
    "cu": 35,
    "ni": 36,
    "fe": 37,
    "mn": 38,
    "ti": 39,
    "sb": 40,
    "sn": 41,
    "v": 42,
    "ba": 43,
    "arsenic": 44,
    "ca": 45,
    "k": 46,
    "co": 47,
    "mo": 48,
    "ag": 49,
    "sc": 50,
    "tl": 51,
    "pd": 52,
    "br": 53,
    "te": 54,
    "ga": 55,
    "cs": 56,
    "si": 64,
}


class Parameter(NamedTuple):
    """An instrument channel and the measure it maps to."""

    parameterid: int
    family: str
    measure: str
    file_label: str
    method_name: str | None = None
    method_rank: int = 1

    @property
    def column(self) -> str:
        """The parameter's column name in a pivoted table, such as `so4` or `oc_trans`."""
        return (
            f"{self.measure}_{self.method_name}" if self.method_name else self.measure
        )


@dataclass(frozen=True)
class Catalog:
    """The configured parameters. They are inlined as literals in query plans, which allows predicate pushdown."""

    parameters: tuple[Parameter, ...]

    @property
    def ids(self) -> list[int]:
        return [parameter.parameterid for parameter in self.parameters]

    @property
    def labels(self) -> dict[str, str]:
        """The file label of each measure in the catalog, in column order."""
        label_by_measure = {
            parameter.measure: parameter.file_label for parameter in self.parameters
        }
        return {
            measure: label_by_measure[measure]
            for measure in MEASURES
            if measure in label_by_measure
        }

    @property
    def measures(self) -> list[str]:
        return list(self.labels)

    def methods(self, measure: str) -> list[Parameter]:
        """Return the parameters for a measure, highest-priority method first."""
        return sorted(
            self.only(measure).parameters, key=lambda parameter: parameter.method_rank
        )

    def only(self, *measures: str) -> "Catalog":
        """Return the catalog filtered to the given measures."""
        return Catalog(
            tuple(
                parameter
                for parameter in self.parameters
                if parameter.measure in measures
            )
        )

    def family(self, name: str) -> "Catalog":
        """Return the catalog filtered to one species family."""
        if name not in FAMILY_LABELS:
            raise ValueError(
                f"unknown family {name!r}; choose from {', '.join(FAMILY_LABELS)}"
            )
        return Catalog(
            tuple(
                parameter for parameter in self.parameters if parameter.family == name
            )
        )


def standard_catalog() -> Catalog:
    """Build the network's default catalog of 47 parameters, for datasets without a catalog table."""
    parameters = []
    for family, labels in FAMILY_LABELS.items():
        for measure, label in labels.items():
            if measure in CARBON_PARAMETER_IDS:
                methods = enumerate(
                    zip(CARBON_PARAMETER_IDS[measure], CARBON_METHODS), start=1
                )
                parameters += [
                    Parameter(param_id, family, measure, label, name, rank)
                    for rank, (param_id, name) in methods
                ]
            else:
                parameters.append(
                    Parameter(PARAMETER_IDS[measure], family, measure, label)
                )
    return Catalog(tuple(sorted(parameters)))
