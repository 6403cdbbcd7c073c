"""Small input tables covering edge cases. All data is synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wattloom.schema import INPUT_SCHEMAS

BUSY, HUGE_ID, UNREGISTERED = 1, 2**62 + 1, 99

BUILDINGS = [
    (BUSY, 0, "Office", 1000, 2000, 3),
    (2, 0, "office ", 3000, None, None),
    (3, 0, "never reports", 5000, 1990, 1),
    (4, 10, "nan", 3000, 2020, None),
    (5, 10, None, None, 1950, 2),
    (6, 2, 'Hall "B", it\'s\nnew \\ ${x}', 0, None, 4),
    (7, 7, "no weather", 99999, 1900, 9),
    (8, 2, "", 7001, 1960, None),
    (9, 0, "only between hours", 1500, 1970, 5),
    (HUGE_ID, 2**40, "Café 温室 😀", 12000, 1999, None),
]
METERS = {
    BUSY: (0, 1, 3),
    2: (0,),
    4: (0, 3),
    5: (1,),
    6: (0, 1),
    7: (0,),
    8: (3,),
    HUGE_ID: (0, 3),
    UNREGISTERED: (1,),
}

# These ranges cover a DST gap in the test session time zone, the cutoff and a year boundary.
TRAINING_TIMESTAMPS = [
    start + timedelta(hours=hour)
    for start, length in [
        (datetime(2016, 10, 15, 20), 9),
        (datetime(2016, 10, 29, 18), 44),
    ]
    for hour in range(length)
]
FORECAST_TIMESTAMPS = [
    datetime(2016, 12, 31, 18) + timedelta(hours=hour) for hour in range(14)
]

_READING_HEADER = "building_id,meter,timestamp,meter_reading"
_SAMPLE_TIMESTAMP = "2016-10-16 00:30:00"

# Intentionally malformed CSV files.
RAW_CSV_FILES = {
    "reading_lines": {
        "only_header.csv": [_READING_HEADER],
        "broken_header.csv": ['"building_id,meter', f"1,0,{_SAMPLE_TIMESTAMP},1"],
        "whole.csv": [
            "a,b,c,d",
            "1,+2,-3,",
            "999999999999999999,9999999999999999999,4,5",
        ],
        "mixed.csv": [
            _READING_HEADER,
            *(
                f"1,0,{_SAMPLE_TIMESTAMP},{text}"
                for text in ("7", "+7.", "-0.5", ".5", "1e3", "", '"NA"')
            ),
            *(
                f"1,0,{_SAMPLE_TIMESTAMP},{text}"
                for text in ("inf", "1e999", " 1", "1d", "0x1p3", ".", "1\n")
            ),
            *(
                f"1,0,{_SAMPLE_TIMESTAMP},{text}"
                for text in ('"1,5"', '"1', '1"', '"1"x', "1,", "#" * 50_000)
            ),
            f'1,0,{_SAMPLE_TIMESTAMP},"' + '""' * 20_000 + '"',
            "," * 20_000,
            *(
                f"{key},0,{_SAMPLE_TIMESTAMP},1"
                for key in ("3.0", "003", "3.00", "-3", "٣", "NA", str(2**63))
            ),
            f"{2**63 - 1},{2**31 - 1},{_SAMPLE_TIMESTAMP},1",
            f"1,{2**31},{_SAMPLE_TIMESTAMP},1",
            *(
                f"1,0,2016-{t},1"
                for t in ("02-29T01:02:03.123456", "02-30 00:00:00", "01-01")
            ),
            *(
                f"1,0,2016-01-01 {t},1"
                for t in ("24:00:00", "00:00:60", "00:00:00.", "00:00:00Z")
            ),
            '"1","0","1582-10-10 00:00:00","2"',
            '"1","0","1582-10-10 00:00:00","2"',
            "",
            _READING_HEADER,
        ],
    },
    "weather_lines": {
        "reordered.csv": [
            'wind_speed,"timestamp",note,site_id,wind_speed',
            f'1.5,{_SAMPLE_TIMESTAMP},"a, ""b""",4.0,junk',
            f"calm,{_SAMPLE_TIMESTAMP},x,4,1",
            f"NaN,{_SAMPLE_TIMESTAMP},,4",
        ],
        "no_site.csv": ["timestamp,air_temperature", f"{_SAMPLE_TIMESTAMP},3"],
        "no_header.csv": [None, "site_id,timestamp", f"1,{_SAMPLE_TIMESTAMP}"],
    },
    "building_lines": {
        "first.csv": [
            "site_id,building_id,primary_use,square_feet,year_built,floor_count",
            '0,1,"Annex ""B"", east",100,1987.0,2',
            "0,2, Office,NA,1990,",
            '0,3,"",,,',
            "0,NA,Office,1,1,1",
            "0,4,Office,1.5,1,1",
        ],
        "second.csv": [
            "",
            ",1,null,,,",
            "1,2,Office,5,,3",
            ",2,,,,",
            '0,5,Off"ice,1,1,1',
        ],
    },
}


def generate_tables(seed=0):
    """Generate rows in random order for every input table, keyed by table name."""
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    tables = {
        "buildings": BUILDINGS,
        "weather": _generate_weather(rng, TRAINING_TIMESTAMPS),
        "weather_scoring": _generate_weather(rng, FORECAST_TIMESTAMPS),
        "readings": readings,
        "requests": _generate_requests(rng),
        "reading_updates": _generate_updates(rng, readings),
    }
    for name, files in RAW_CSV_FILES.items():
        tables[name] = [
            (file_name, line_number, line)
            for file_name, lines in files.items()
            for line_number, line in enumerate(lines, start=1)
            if line is not None
        ]
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write(folder, tables):
    """Write each input table to one Parquet file. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        write_parquet(folder / f"{name}.parquet", name, tables.get(name, []))


def write_parquet(path, table_name, rows):
    schema = INPUT_SCHEMAS[table_name]
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def _generate_weather(rng, timestamps):
    def random_measurement(site, index):
        is_missing = rng.random() < 0.3 or (site, index) == (10, 1)
        return None if is_missing else float(rng.randrange(0, 361, 15))

    # Site 2 also reports on the half hour, and site 13 has no buildings.
    keys = [
        (site, ts)
        for site in (0, 2, 10, 13, 2**40)
        for ts in timestamps
        if rng.random() < 0.85
    ]
    keys += [(2, ts + timedelta(minutes=30)) for ts in timestamps[::3]]
    rows = [
        (site, ts, *(random_measurement(site, index) for index in range(7)))
        for site, ts in keys
    ]
    return rows + rng.sample(rows, 9)


def _generate_readings(rng):
    def random_reading():
        edge_value = rng.choice([None, None, None, 0.0, -0.5, -1.0, -999.0])
        return edge_value if rng.random() < 0.3 else rng.randrange(4000) / 4

    rows = []
    for building, meters in METERS.items():
        for ts in (ts for ts in TRAINING_TIMESTAMPS if rng.random() < 0.8):
            rows += [
                (building, m, ts, random_reading())
                for m in meters
                if rng.random() < 0.85
            ]
    for _ in range(400):
        unaligned_ts = rng.choice(TRAINING_TIMESTAMPS) + timedelta(
            microseconds=rng.randrange(3_600_000_000)
        )
        rows.append((BUSY, 0, unaligned_ts, random_reading()))
    rows += [
        (9, 0, ts + timedelta(minutes=30), random_reading())
        for ts in TRAINING_TIMESTAMPS[3::4]
    ]
    rows += [
        (6, 0, ts + timedelta(minutes=30), random_reading())
        for ts in TRAINING_TIMESTAMPS[::6]
    ]
    rows += [(2, 1, ts, None) for ts in TRAINING_TIMESTAMPS[::5]]
    rows += [
        (5, 0, ts + timedelta(minutes=m), 7.5)
        for ts in TRAINING_TIMESTAMPS[:45]
        for m in (0, 20, 40)
    ]
    rows += [(8, 0, ts, random_reading()) for ts in TRAINING_TIMESTAMPS[-5:]]
    conflicts = [(*row[:3], random_reading()) for row in rng.sample(rows, 40)]
    hot_key_conflicts = [(4, 0, TRAINING_TIMESTAMPS[20], float(i)) for i in range(70)]
    return (
        rows
        + conflicts
        + hot_key_conflicts
        + rng.sample(rows, 40)
        + [(2, 0, TRAINING_TIMESTAMPS[12], None)] * 150
    )


def _generate_requests(rng):
    keys = [
        (building, meter, ts)
        for building, meters in {**METERS, 3: (0,), 98: (0,)}.items()
        for meter in meters
        for ts in FORECAST_TIMESTAMPS
        if rng.random() < 0.7
    ]
    keys += [
        (BUSY, 0, FORECAST_TIMESTAMPS[0] + timedelta(seconds=470.5 * step))
        for step in range(100)
    ]
    keys += [(2, 3, ts + timedelta(minutes=1)) for ts in FORECAST_TIMESTAMPS[:3]]
    keys += rng.sample(keys, 10)
    return [(2**33 + 3 * i, *key) for i, key in enumerate(keys)]


def _generate_updates(rng, readings):
    keys = [row[:3] for row in rng.sample(readings, 60) if row[0] in (BUSY, 2, 4)]
    keys += [(2, 0, ts) for ts in TRAINING_TIMESTAMPS[::2]] + [
        (3, 0, TRAINING_TIMESTAMPS[7]),
        (4, 1, TRAINING_TIMESTAMPS[9]),
        (97, 0, TRAINING_TIMESTAMPS[0]),
    ]
    rows = [
        (
            update_id,
            *key,
            rng.choice([None, 1.0, 2.5, 300.0]),
            rng.choice(FORECAST_TIMESTAMPS[:3]),
        )
        for update_id, key in enumerate(keys + rng.choices(keys, k=50))
    ]
    return rows + rng.sample(rows, 15)
