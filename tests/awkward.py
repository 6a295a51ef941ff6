"""Synthetic test data for a small station network, with ties, boundary values and bad records."""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from skyledger.schemas import MEASURES, OBSERVATION_FIELDS, PREPARED_FIELDS
from tests import build

# Covers co-located, polar and isolated sites, both sides of the antimeridian, and invalid coordinates.
SITES = {
    "0": (14.2, -146.8, "Hub"),
    "1": (14.2, -146.8, "Hub"),
    "10": (14.2, -146.8, "hub"),
    "9": (14.2, -146.8, "Hub "),
    "01": (14.2, -146.8, ' "Old" Pier, Upper'),
    "1 ": (14.3, -146.9, "district"),
    "": (14.45, -146.95, ""),
    "é": (14.6, -147.0, "Two\nlines\r\nand\ra back\\slash"),
    "\U0001f327": (-17.0, 179.95, "\U0001f327"),
    "～": (-17.0, -179.95, "～"),
    "east": (-17.1, 180.0, "#1"),
    "west": (-17.1, -180.0, "null"),
    "pole": (90.0, 12.0, "Cap"),
    "pole2": (90.0, -100.0, "Cap"),
    "near_pole": (89.9, 170.0, "Cap"),
    "off_pole": (89.7, -10.0, None),
    "alone": (-60.0, 20.0, "Rock"),
    "swapped": (-146.8, 14.2, "Rock"),
    "nowhere": (None, 3.0, "Rock"),
    "nan": (math.nan, math.inf, "Rock"),
}
UNMATCHED_IDS = [None, "unlisted", "1.0"]
BAD_DATES = [
    *[
        None,
        "",
        "2016-01-05",
        "3/4",
        "2/30/2016",
        "25/3/2016",
        "4/??/2016",
        "1/5/2016 0:00",
    ],
    *[
        "1/5/2016/x",
        "1/5/0000",
        "1/5/16",
        " 1/5/2016",
        "1/5/2016\n",
        "+1/5/2016",
        "١/5/2016",
    ],
    *[
        "0/5/2016",
        "1/0/2016",
        "001/5/2016",
        "1//2016",
        "999999999/1/999999999",
        "1/1/9999999999",
    ],
]
EXTREME_DATES = ["1/1/0001", "10/10/1582", "2/29/2000", "12/31/9999"]


def write(folder: Path) -> str:
    """Write all five tables to a data folder and return its path."""
    return build.write_data_folder(
        folder,
        observations=observations(),
        locations=locations(),
        observation_feed=feed(),
        upload_lines=upload_lines(),
        partner_lines=partner_lines(),
    )


def locations() -> list[dict]:
    rng = random.Random(1)
    superseded = [
        {
            "location_id": rng.choice([*SITES, None]),
            "city_name": rng.choice(["A", "Hub", None]),
        }
        for _ in range(40)
    ]
    current = [
        {
            "location_id": location_id,
            "latitude": latitude,
            "longitude": longitude,
            "elevation": (
                None if location_id == "9" else rng.choice([0, 0, -20, 200, 2000])
            ),
            "utc_offset_seconds": rng.choice([None, -36_000, 43_200]),
            "city_name": name,
        }
        for location_id, (latitude, longitude, name) in SITES.items()
    ]
    return _number_and_shuffle(
        [*superseded, *current, {"location_id": "silent", "city_name": "Quiet"}], rng
    )


def observations() -> list[dict]:
    rng = random.Random(2)
    rows = []
    for location_id in [*SITES, *UNMATCHED_IDS]:
        has_long_history = location_id in ("0", "alone")
        start, n_days = (
            (date(2013, 1, 1), 1700) if has_long_history else (date(2015, 11, 20), 130)
        )
        values = _random_reading(rng)
        for offset in range(n_days):
            values = values if rng.random() < 0.6 else _random_reading(rng)
            row = {
                "location_id": location_id,
                "date": _random_date_string(start + timedelta(offset), rng),
            }
            rows += [row | values] * rng.choice([0] + [1] * 40 + [2])
            if rng.random() < 0.03:
                rows.append(row | _random_reading(rng))
    rows += [
        {"location_id": f"far{day}", "date": day, **_random_reading(rng)}
        for day in EXTREME_DATES
    ]
    rows += [
        {"location_id": "0", "date": "1/1/2016", **_random_reading(rng)}
        for _ in range(3000)
    ]
    return _number_and_shuffle(rows, rng)


def feed() -> list[dict]:
    rng = random.Random(3)
    messages = []
    for message_id in rng.sample(range(-500, 5000), 1500):
        day = date(2015, 12, 15) + timedelta(rng.randrange(40))
        delay = timedelta(hours=12 * rng.randrange(30))
        delay += timedelta(microseconds=rng.choice([0, 0, 1, -1]))
        kinds = ["report"] * 6 + ["correction"] * 3 + ["retraction", "other", None]
        values = _random_reading(rng) | (
            {"precipitation_hours": 0.0} if rng.random() < 0.8 else {}
        )
        message = {
            "message_id": message_id,
            "sent_at": datetime(day.year, day.month, day.day, tzinfo=UTC) + delay,
            "kind": rng.choice(kinds),
            "location_id": rng.choice([*SITES, *UNMATCHED_IDS] + ["0", "1", ""] * 12),
            "date": _random_date_string(day, rng),
        }
        messages += [message | values] * rng.choice([1, 1, 1, 2, 3])
    rng.shuffle(messages)
    return messages


def upload_lines() -> list[dict]:
    rng = random.Random(4)
    header = ",".join(OBSERVATION_FIELDS)

    def generate_line() -> str:
        day = (
            _random_date_string(date(2016, 3, 1) + timedelta(rng.randrange(60)), rng)
            or ""
        )
        fields = [rng.choice([*SITES, "unlisted"]), day.strip("\n")]
        fields += [
            _random_numeric_string(rng)
            for _ in range(rng.choice([17] * 8 + [0, 16, 18, 25]))
        ]
        text = rng.choice([",".join(fields)] * 20 + ["", header])
        return text + rng.choice(["", "", "\r", "\r\r"])

    files = [[header] + [generate_line() for _ in range(80)] for _ in range(5)]
    duplicate = files[0]
    files += [
        [header],
        [header],
        duplicate,
        duplicate[:40],
        duplicate[:1] + duplicate[:0:-1],
        duplicate[1:],
    ]
    rows_with_gaps = [
        {"file_id": 0, "line_no": 3 * n + 1, "line": text}
        for n, text in enumerate(duplicate)
    ]
    return [row | {"file_name": "daily.csv"} for row in _lines(files) + rows_with_gaps]


def partner_lines() -> list[dict]:
    rng = random.Random(5)
    header = ",".join(PREPARED_FIELDS)
    long_name = '"' + 'a,""' * 5000 + '"'
    names = ["Elm", "Elm ", "district", "district9", '"Elm, Upper"', '"The ""Pier"""']
    names += ["", '""', '""""']

    def generate_line() -> str:
        period_values = ["2016"] * 8 + ['"7"', "007", "", "-1", "1234567890"]
        period = [rng.choice(period_values), rng.choice(period_values)]
        numbers = [
            _random_numeric_string(rng) for _ in range(rng.choice([7] * 8 + [6, 8]))
        ]
        numbers = [
            f'"{number}"' if rng.random() < 0.05 else number for number in numbers
        ]
        text = ",".join([rng.choice(names), *period, *numbers])
        return rng.choice(
            [text] * 20 + ["", header, '"district",year,"month"', text + ",\r"]
        )

    files = [[header] + [generate_line() for _ in range(80)] for _ in range(3)]
    files += [
        [header],
        ["", "1"],
        ['a,"b,c",,d', "1,2.5,,x", "-3,4,,,5"],
        [generate_line(), generate_line()],
    ]
    files.append(
        [header, f"{long_name},2016,1,1,2,3,4,5,6,7", 'Elm,2016,1,"1,2",3,4,5,6,7,8']
    )
    return [row | {"file_name": "office.csv"} for row in _lines(files)]


def _random_reading(rng: random.Random) -> dict:
    mean = rng.choice(
        [-1.005, 9.9999996, 27.0, 30.0, 33.0, 33.000001, rng.uniform(20, 40)]
    )
    values = {
        "temperature_2m_mean": mean,
        "temperature_2m_min": rng.choice(
            [mean - 4] * 9 + [mean, mean + 1, -90.0, -91.0]
        ),
        "temperature_2m_max": rng.choice([mean + rng.randrange(5)] * 30 + [60.0, 61.0]),
        "precipitation_hours": rng.choice(
            [0.0, 0.0, -0.0, 0.1, 0.005, 12.0, 24.0, 25.0, -1.0]
        ),
        "precipitation_sum": rng.choice(
            [0.0] * 20 + [0.99, 1.0, rng.uniform(0, 150)] * 4 + [-1.0]
        ),
        "evapotranspiration": rng.choice([round(rng.uniform(0, 12), 1)] * 30 + [-1.0]),
        "shortwave_radiation": rng.choice([15.0, 5.0, -1.0, rng.uniform(0, 30)]),
        "sunshine_duration": rng.choice([0.0, 43_200.0, rng.uniform(0, 50_000)]),
        "daylight_duration": 43_200.0,
        "wind_speed_max": rng.choice([30.0, 29.999999, rng.uniform(0, 60)]),
        "wind_direction": rng.choice([None, -1, 0, 22, 23, 180, 337, 338, 360, 361]),
        "remark": rng.choice([None] * 20 + ['a "note", on\ntwo lines', ""]),
    }
    if rng.random() < 0.01:
        values["temperature_2m_mean"] = round(mean * 1.8 + 32, 1)
    for name in [
        *MEASURES,
        "precipitation_sum",
        "temperature_2m_min",
        "daylight_duration",
    ]:
        if rng.random() < 0.02:
            values[name] = rng.choice([None, math.nan, math.inf, -math.inf])
    return values


def _random_date_string(day: date, rng: random.Random) -> str | None:
    if rng.random() < 0.02:
        return rng.choice(BAD_DATES)
    return rng.choice([build.written(day), day.strftime("%m/%d/%Y")])


def _random_numeric_string(rng: random.Random) -> str:
    if rng.random() < 0.02:
        return rng.choice(["n/a", "1e3", ".5", "5.", "+1", " 1", "NaN", "1d", "-", "٣"])
    return rng.choice(["", "-0", "007", "12", f"{rng.uniform(-5, 40):.2f}"])


def _lines(files: list[list[str]]) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, lines in enumerate(files, 1)
        for line_no, line in enumerate(lines, 1)
    ]


def _number_and_shuffle(rows: list[dict], rng: random.Random) -> list[dict]:
    """Assign widely spaced `row_no` values starting below zero, then shuffle the rows."""
    numbered = [row | {"row_no": (n - 30) * 10**12} for n, row in enumerate(rows)]
    rng.shuffle(numbered)
    return numbered
