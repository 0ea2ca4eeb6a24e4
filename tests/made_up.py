"""Small test tables. All stations, names and values are synthetic, and invalid records are intentional."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from aerosol_qc.sources.hour_files import expected_header
from aerosol_qc.sources.tables import SCHEMAS
from aerosol_qc.species import IONS, MEASURES, METALS, standard_catalog

CATALOG = standard_catalog()
PARAMETER = {
    parameter.column: parameter.parameterid for parameter in CATALOG.parameters
}
ARROW_TYPES = {
    "timestamp_ntz": pa.timestamp("us"),
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
}
NAN, INF = float("nan"), float("inf")

# New York skips this hour for daylight saving time, but it is a valid station timestamp.
DST_GAP_HOUR = datetime(2019, 3, 10, 2)


def hour(offset: float) -> datetime:
    return DST_GAP_HOUR + timedelta(hours=float(offset))


def write_rows(path: Path, table: str, rows: list) -> None:
    """Write rows to Parquet using the named table's schema. Rows are tuples, or dicts that may omit columns."""
    schema = pa.schema(
        [
            (name, ARROW_TYPES[dtype])
            for name, dtype in map(str.split, SCHEMAS[table].split(", "))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **tables: list) -> str:
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def make_reading(
    offset: float, station, parameter: str, value, qccode=0, delay_days: float = 0
) -> tuple:
    code = str(station) if isinstance(station, int) else station
    return (
        hour(offset),
        code,
        PARAMETER.get(parameter),
        value,
        qccode,
        hour(offset + 24 * delay_days),
    )


def line(station: int, offset: int, **measures) -> dict:
    """Build a station file row, defaulting unspecified measures to the missing-value sentinel."""
    base_row = {
        "time_text": f"{hour(offset):%Y-%m-%d:%H}",
        "stationcode": station,
        "longitude": 100.5,
        "latitude": -999.0,
    }
    return base_row | dict.fromkeys(MEASURES, -999.0) | measures


def generate_series_rows(
    station: int, offsets, seed: int, gaps: float = 0.0
) -> list[dict]:
    """Generate hourly rows of species proportional to PM2.5, with noise, rare spikes and a `gaps` fraction missing."""
    rng, rows = np.random.default_rng(seed), []
    ratios = dict.fromkeys(IONS, 0.02) | dict.fromkeys(METALS, 0.6)
    ratios |= {
        "pm10": 2.1,
        "so4": 0.15,
        "no3": 0.2,
        "nh4": 0.115,
        "oc": 0.2,
        "ec": 0.05,
        "ca": 15,
        "si": 20,
        "fe": 25,
    }
    for offset in offsets:
        pm25 = rng.lognormal(3.4, 0.6)
        values = {
            name: pm25 * ratio * rng.lognormal(0, 0.3) for name, ratio in ratios.items()
        } | {"pm25": pm25}
        spiked = {
            name: value * (9 if rng.random() < 0.015 else 1)
            for name, value in values.items()
        }
        rows.append(
            line(
                station,
                offset,
                **{n: round(v, 2) for n, v in spiked.items() if rng.random() >= gaps},
            )
        )
    return rows


def edge_case_series() -> list[dict]:
    constants = {name: 2.5 for name in MEASURES} | {"pm10": 40.0, "pm25": 20.0}
    rows = [
        *generate_series_rows(11, range(-260, 120), seed=1, gaps=0.02),
        *[line(11, offset, **constants) for offset in range(120, 200)],
        *generate_series_rows(
            110,
            [*range(-2900, -2840), *range(-30, 30), *range(1400, 1430)],
            seed=2,
            gaps=0.03,
        ),
        *generate_series_rows(2**40, range(50), seed=3),
        *generate_series_rows(12, range(9), seed=4),
        *generate_series_rows(13, range(2), seed=5),
        *generate_series_rows(14, [0], seed=6),
        *[line(15, offset, **constants) for offset in range(45)],
        *[
            line(
                16,
                offset,
                **constants | {"oc": 1.0 + offset % 3, "nh4": 1.0 + offset % 2},
            )
            for offset in range(48)
        ],
        line(17, 0),
        line(17, 1, pm10=0.0, pm25=-3.0, so4=NAN, no3=INF, nh4=None),
        line(17, 2, pm25=10.0, ca=6000.0, si=5000.0) | {"longitude": NAN},
        line(17, 3, pm25=11.0, ca=6000.0, si=5000.0, oc=9.0),
        line(17, 4, pm10=100.0, pm25=15.0, nh4=3.0),
    ]
    invalid_timestamps = [
        "2019-03-10:24",
        "2019-02-30:01",
        "2019-03-10:05 ",
        "2019-03-10:05\n",
        "2019-3-10:05",
        "２019-03-10:05",
        "",
    ]
    return (
        rows
        + rows[:40] * 2
        + [line(18, 0, pm25=5.0) | {"time_text": text} for text in invalid_timestamps]
    )


def edge_case_readings() -> list[tuple]:
    rng = np.random.default_rng(7)
    valid_readings = [
        make_reading(
            offset,
            station,
            parameter,
            round(rng.lognormal(2.5, 0.8), 1),
            0,
            rng.choice([0, 0, 2, 45]),
        )
        for offset in range(-6, 30)
        for station in (11, 110)
        for parameter in (
            "pm25",
            "so4",
            "no3",
            "nh4",
            "ti",
            "tl",
            "oc_refl",
            "ec_raw",
            "oc_trans",
        )
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    edge_cases = [
        *[
            make_reading(40, 11, "so4", value)
            for value in (3.0, 5.0, 5.0, -1.0, NAN, INF, None, -999.0)
        ],
        *[make_reading(40, 11, "so4", 9.0, qccode) for qccode in (1, 9, None)],
        *[
            make_reading(offset, 11, "so4", 70.0)
            for offset in (40.5, 40 + 1 / 3600, 40 + 1e-3 / 3600)
        ],
        *[
            make_reading(40, code, "so4", 80.0)
            for code in (None, "", "11 ", " 11", "011", "11.0", "１１", "bench", "99")
        ],
        make_reading(40, 11, "no such parameter", 1.0),
        (hour(40), "11", 700, 1.0, 0, hour(40)),
        make_reading(41, "98", "so4", None),
        make_reading(41, 11, "pm10", 0.0),
        make_reading(42, 11, "oc_trans", 0.0),
        make_reading(42, 11, "oc_refl", 6.0),
        make_reading(43, 11, "oc_trans", 4.0, delay_days=60),
        make_reading(43, 11, "oc_raw", 9.0),
        make_reading(43, 110, "oc_refl", 6.0),
        make_reading(44, 11, "pm25", 5.0, delay_days=1),
    ]
    return valid_readings + edge_cases


def edge_case_hour_files() -> list[tuple]:
    header = ",".join(expected_header(CATALOG))
    all_values = ",".join(str(number) for number in range(1, 44))
    short_header = "stationcode,PM25,TI,Ti"
    return [
        ("a/obs_com_2019031002.txt", f"{header}\n11,{all_values}\n110,{all_values}\n"),
        ("a/stale/obs_com_2019031002.txt", f"{short_header}\n11,7,7,7\n12,8,8,8"),
        (
            "a/obs_com_2019031003.txt",
            "PM25,stationcode,PM25,OC_trans\r\n1.5,110,2.5,9\r\n\r\n3.5,0110,4\r\n4,11\r\n",
        ),
        (
            "a/obs_com_2019031004.txt",
            f"{short_header}\n{short_header}\n11,-999.00,12.,5e-03,99\n12,nan,inf,--\n13,1d, 2,1e999\n14,-1,,0",
        ),
        (
            "a/obs_com_2019031005.txt",
            f"{short_header}\n 11,1\n1.0,1\n{'1' * 19},1\n１１,1\n,1\n19,-999",
        ),
        ("obs_com_2019040100.txt", f"{short_header}\n11,6"),
        ("b/obs_com_2019031006.txt", None),
        ("b/obs_com_2019031007.txt", ""),
        ("b/obs_com_2019031008.txt", header),
        ("b/obs_com_2019031009.txt", "PM25\n11\n"),
        ("b/obs_com_2019031010.txt", f"\n{short_header}\n11,1"),
        ("c/obs_com_2019031024.txt", f"{short_header}\n11,1"),
        ("c/obs_com_2019023001.txt", f"{short_header}\n11,1"),
        ("c/obs_com_2019031011.txt.bak", f"{short_header}\n11,1"),
        ("c/xobs_com_2019031012.txt", f"{short_header}\n11,1"),
        ("d/obs_com_2019031013.txt", "PM25,TI,stationcode\n1,2\n3\n4,5,\n6,7,11\r"),
    ]


def edge_case_tables() -> dict[str, list]:
    return {
        "station_series": edge_case_series(),
        "readings": edge_case_readings(),
        "hour_files": edge_case_hour_files(),
        "station_list": [
            (11, 100.0005, 30.0015),
            (11, 100.2, 29.9985),
            (110, None, 31.0),
            (110, None, 31.0),
            (12, None, None),
        ],
        "species_catalog": list(CATALOG.parameters),
        "parameter_names": [
            (PARAMETER["so4"], "硫酸盐, inlet"),
            (PARAMETER["no3"], None),
            (700, "flow"),
        ],
        "qc_codes": [(0, "accepted"), (1, "service"), (2, "unused")],
        "site_register": [
            ("11", "A1", 'Mill, "old"'),
            ("11", "A1", "Bridge"),
            ("110", "A1", "Bridge"),
            ("", "B2", "Roof\nnorth"),
            ("12", "B2", "Roof\nnorth"),
            (None, "C3", "公园"),
            ("13", None, "Park"),
            ("110", "D4", None),
        ],
        "site_sheet": [
            ("A1", "Bridge"),
            ("A1", "Bridge"),
            ("A1", 'Mill, "old"'),
            ("a1", "Bridge"),
            ("A1", " Bridge\\ "),
            ("B2", "Roof\nnorth"),
            ("C3", "公园"),
            (None, "Park"),
            ("D4", None),
            ("", ""),
        ],
    }
