"""Synthetic input tables with a high density of edge cases.

Values are sampled from short lists so that ties, duplicates, nulls, exact boundaries, midnights, a
daylight-saving gap and one skewed key all occur within a few thousand rows.
"""

import random
from datetime import timedelta
from pathlib import Path

from farelake.schemas import TRIP_COLUMNS, VERSION_COLUMNS
from tests.builders import ZONES, at, trip_filename, make_trip, write_tables

_ZONES = [
    *ZONES,
    (7, "South", "harbour ", "Outer"),
    (8, "Unknown", 'Étang, "Old"', "Outer"),
    (9, "North", "Never used", "Outer"),
    (-3, "", "", ""),
    (2**40, "North", "\U0001f695 Rank", "Core"),
]
_ZONE_IDS = [1] * 9 + [2] * 4 + [3, 3, 4, 5, 6, 7, 8, -3, 2**40, 999]
_MONTHS = ["2024-08", "2024-10", "2024-11", "2024-12", "2024-12", "2025-01", "2025-03"]
_DAYS = [
    "1969-12-31",
    "2024-03-10",
    "2024-08-31",
    "2024-09-01",
    "2024-10-02",
    "2024-10-03",
    *["2024-10-31"] * 4,
    "2024-11-01",
    "2024-11-03",
    "2024-12-01",
    *["2024-12-02"] * 6,
    "2024-12-31",
    "2025-01-01",
    "2031-03-01",
]
_HOURS = [8] * 8 + [0, 2, 6, 7, 9, 10, 16, 18, 19, 23]
_FLAGS = ["Y"] * 8 + ["N"] * 3 + ["y", "Y ", ""]

# Deliberately malformed lines of the zone CSV.
_CSV_LINES = [
    "1,Header,Looks,Valid",
    '1,North,"Harbour",Core',
    '"2","South","Market",',
    "0002,Repeated,Id,Core",
    '3,South,"Airfield ""East""",""',
    "6,,,",
    '8,Unknown,"Étang, ""Old""",Other',
    '10,"""","""""",","',
    "999,New,Zone,Core",
    '11,"Unclosed,Quote,Core',
    '12,Stray"Quote,Name,Core',
    '13,"Text"after,Name,Core',
    " 14,Padded,Id,Core",
    "１５,Wide,Digits,Core",
    "1234567890123456789,Long,Id,Core",
    "16,Too,Few",
    "17,Too,Many,Fields,Here",
    '18,Long,"' + 'x""' * 5000 + '",Core',
    "",
    None,
]


def _random_trip(rng: random.Random, month: str) -> dict:
    time_of_day = f"{rng.choice(_HOURS):02d}:{rng.choice(['00:00', '00:00', '05:00', '30:00', '59:59.999999'])}"
    row = make_trip(
        month,
        f"{rng.choice(_DAYS)} {time_of_day}",
        rng.choice([0, 0.75, -1, 300, 300, 599.999999, 600, 2400, rng.randrange(4000)]),
        etag=f'"{month}-a"',
        published_at=at("2024-10-01") + timedelta(days=7 * (int(month[-2:]) % 3)),
        hvfhs_license_num=rng.choice(
            ["HV0003"] * 6 + ["HV0004", "HV0005", "hv0003", ""]
        ),
        pulocationid=rng.choice(_ZONE_IDS),
        dolocationid=rng.choice(_ZONE_IDS),
        trip_miles=rng.choice([2.0, 2.0, 0.5, 8.0, 0.0, -1.0, 0.015625]),
        trip_time=rng.choice(
            [0, -5, 600, 600, 90_000, rng.randrange(5000), rng.randrange(5000)]
        ),
        base_passenger_fare=rng.choice(
            [10.0, 0.0, -4.0, 400.0, *(rng.randrange(160) / 4 for _ in range(6))]
        ),
        driver_pay=rng.randrange(-8, 80) / 4,
        shared_request_flag=rng.choice(_FLAGS),
        shared_match_flag=rng.choice(_FLAGS),
        wav_request_flag=rng.choice(["Y", "N", "N", "N"]),
    )
    pickup_time = row["pickup_datetime"]
    row["on_scene_datetime"] = pickup_time - timedelta(
        seconds=rng.choice([0, 60, 300, -1])
    )
    row["dropoff_datetime"] = pickup_time + timedelta(
        seconds=rng.choice([0, -60, 300, 1800, 3600, 57_600, 3e5])
    )
    return {
        name: None if name in TRIP_COLUMNS and rng.random() < 0.02 else row[name]
        for name in row
    }


def _republish(
    rng: random.Random,
    trips: list[dict],
    month: str,
    etag_suffix: str,
    published_at: str,
) -> list[dict]:
    rows = [
        row
        for row in trips
        if row["filename"] == trip_filename(month) and rng.random() < 0.9
    ]
    rows = [
        (
            row | {"base_passenger_fare": rng.choice([None, 77.25])}
            if rng.random() < 0.1
            else row
        )
        for row in rows
    ]
    rows += [*rows[:20], *(_random_trip(rng, month) for _ in range(50))]
    return [
        row | {"etag": f'"{month}-{etag_suffix}"', "published_at": at(published_at)}
        for row in rows
    ]


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    trips = [_random_trip(rng, rng.choice(_MONTHS)) for _ in range(12_000)]
    for duplicate in rng.sample(trips, 300):
        version_source = rng.choice([duplicate, rng.choice(trips)])
        trips.append(
            duplicate | {name: version_source[name] for name in VERSION_COLUMNS}
        )
    # Give an originally published file a second ETag that collides with another file's.
    trips.append(
        make_trip("2024-11", etag='"2024-12-a"', published_at=at("2024-10-01"))
    )
    republished = [
        *_republish(rng, trips, "2024-08", "older", "2024-09-01"),
        *_republish(rng, trips, "2024-09", "only", "2024-11-01"),
        *_republish(rng, trips, "2024-12", "b", "2024-12-01"),
        *_republish(rng, trips, "2024-12", "c", "2024-12-01"),
        *_republish(rng, trips, "2025-03", "b", "2024-11-01"),
    ]
    etags_by_file: dict[str, list[str]] = {
        "taxi_zone_lookup.csv": ['"z"'],
        "notes.parquet": ['"n"'],
    }
    for filename, etag in sorted(
        {(row["filename"], row["etag"]) for row in trips + republished}
    ):
        etags_by_file.setdefault(filename, ['"unreadable"']).extend([etag] * 3)
    polls = [
        (
            at("2024-11-02") + timedelta(hours=5 * poll_index),
            filename,
            rng.choice(etags),
        )
        for poll_index in range(60)
        for filename, etags in etags_by_file.items()
        if rng.random() < 0.85
    ]
    requests = [
        (
            3 * request_index,
            rng.choice([None, *map(at, _DAYS), at("2024-10-15 23:59:59.999999")]),
            rng.choice(["1", "2", "2", "3", "4", "4", "5", " 2", "04", "", None]),
            rng.choice([*_ZONE_IDS, 9, None]),
            rng.choice([*_MONTHS, "2024-09", "2024-9", None]),
        )
        for request_index in range(400)
    ]
    return write_tables(
        output_dir,
        trips=trips,
        republished_trips=republished,
        zones=_ZONES,
        zone_csv_lines=rng.sample(
            list(enumerate(_CSV_LINES, start=5)), len(_CSV_LINES)
        ),
        bucket_listings=rng.sample(polls, len(polls)),
        file_tracking=[
            (trip_filename("2024-06"), '"gone"', at("2024-07-01")),
            (trip_filename("2024-10"), '"2024-10-a"', at("2024-10-08")),
            (trip_filename("2024-11"), '"unknown"', at("2099-01-01")),
            (trip_filename("2024-12"), '"2024-12-b"', at("2024-12-01")),
        ],
        view_requests=requests,
    )
