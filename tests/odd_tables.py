"""Small input tables covering the edge cases most likely to cause failures.

All names, texts and malformed lines are synthetic test data.
"""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tallyfit.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}
INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
NAN, INF = math.nan, math.inf

random_choice = random.Random(7).choice
gauss = random.Random(8).gauss


def ids(n):
    """Return distinct, unsorted int64 IDs, including the min, the max and adjacent values that collide as doubles."""
    return [
        2**63 - 1,
        2**62 + 1,
        2**62,
        -(2**63),
        0,
        *(i * 37 % 1009 - 500 or 600 for i in range(n)),
    ][:n]


def random_timestamp():
    """Return a timestamp at or one microsecond before midnight, from a range spanning several weeks."""
    return datetime(2024, 12, 29) + timedelta(
        days=random_choice(range(16)), microseconds=random_choice([0, -1])
    )


TAG_FIELDS = [
    None,
    "",
    " ; ;",
    "rock; pop; indie",
    "rock;pop;indie; rock",
    "Rock; pop; indie; jazz;",
    "jazz; swing; bebop",
    "swing; bebop;\tjazz; jazz\u00a0",
    "～; \U0001f3b8; it's; rock",
    "; ".join(f"tag {i}" for i in range(12)),
]


def artist():
    return (
        random_choice(["", "A", "a", "a ", *(f"id{i}" for i in range(26))]),
        random_choice([None, "", "Alba", 'The "B", too', "Ünï"]),
        random_choice([None, "", " ", "Alba", " alba ", "ALBA\t", "Ünï", "ünï"]),
        random_choice([None, "", " ", "Norland", "norland", "Southia"]),
        random_choice([None, "Norland; Southia"]),
        random_choice(TAG_FIELDS),
        random_choice(TAG_FIELDS),
        random_choice([None, -3, 0, 1, 40, 40, 900, INT_MAX]),
        random_choice([None, INT_MIN, -1, 0, 7, 7, 500, 12_000, INT_MAX]),
        random_choice([None, "TRUE", "true", "FALSE"]),
    )


TEXTS = [
    None,
    "",
    " \t\r\n",
    "👍 … !!",
    "Quiet room, quiet SEA view!",
    "quiet room quiet sea view",
    "Rude staff; no refund. No Wi-Fi, refunds\tnever\r\ncame",
    "Café breakfast, cafe\u0301 breakfast, CAFÉ",
    "airport\u00a0shuttle airport shuttle 24/7 ½ ٣",
    "id word review_id w_id null",
    "朝食 тихо ａ \U0001d41a",
    "noisy",
    "form\x0cfeed next\x85line \u2028 dirty",
    " ".join(f"w{i % 130}" for i in range(400)),
]


def review():
    hotel_ids = [None, 7, 7, 7, 8, 9, -1]
    ratings = [None, None, 0, 1, 2, 3, 4, 5, 10]
    return (
        random_choice(hotel_ids),
        random_choice(TEXTS),
        random_choice(ratings),
        random_choice([None, random_timestamp()]),
    )


def random_insurance_values():
    age = random_choice(range(18, 66))
    bmi = gauss(30, 5)
    children = random_choice(range(4))
    smoker = random_choice([0, 0, 1])
    values = [
        age,
        random_choice([0, 1]),
        bmi,
        children,
        smoker,
        250 * age + 24_000 * smoker + gauss(0, 3000),
    ]
    if random_choice(range(8)) == 0:
        values[random_choice(range(6))] = random_choice([None, NAN, INF, -INF])
    return values


def random_applicant(applicant_id):
    return (
        applicant_id,
        random_choice(["", "a", "a", str(applicant_id)]),
        random_choice([None, *[random_timestamp()] * 5]),
        *random_insurance_values(),
    )


def generate_points(width, weights, n):
    rows = []
    for _ in range(n):
        features = [
            random_choice(range(100)) / 100 - (0.5 if width > 3 else 0)
            for _ in range(width)
        ]
        rows.append((features, sum(x * w for x, w in zip(features, weights))))
    invalid_features = [
        [value] + [0.5] * (width - 1) for value in (None, NAN, INF, -INF)
    ]
    rows += [
        (features, 1.0)
        for features in (None, [], [0.5], [0.5] * (width + 1), *invalid_features)
    ]
    rows += [([0.5] * width, label) for label in (None, NAN, INF)] + rows[:2]
    return [(point_id, *row) for point_id, row in zip(ids(len(rows)), reversed(rows))]


def files(header, records):
    """Return line rows for four files: one with a header, one headerless with special characters in its name, two tiny."""
    contents = {
        "a.csv": [header, *records],
        "b c/ü%2F+\t.csv": records[::-1],
        "": [header],
        "_d": ["", records[0]],
    }
    lines = [
        (line_number, name, line)
        for name, lines in contents.items()
        for line_number, line in enumerate(lines)
    ]
    lines_with_ids = zip(sorted(ids(len(lines))), sorted(lines))
    return [(line_id, name, line) for line_id, (_, name, line) in lines_with_ids][::-1]


RAW_COUNTS = [
    "7",
    "",
    "\\N",
    "48.0",
    "-0.9",
    "+66",
    "12k",
    "1e4",
    " 5",
    "5 ",
    "2147483647",
    "2147483648",
    "9" * 19,
    "٣",
]
ARTIST_LINES = [
    *(
        f"id{i},Alba,alba,Norland,,,rock; pop;; ,{count},{count},FALSE"
        for i, count in enumerate(RAW_COUNTS)
    ),
    'q,"The ""B"", too","",Norland,"\\N",,"a; b",1,2,TRUE',
    'q,stray"quote,,,,,,1,2,TRUE',
    '"q,lost quote,,,,,,1,2,TRUE',
    ",no mbid,,,,,,1,2,TRUE",
    "\\N,no mbid,,,,,,1,2,TRUE",
    "\ufeffq, padded ,back\\slash,,,,, 1,2147483647,TRUE,extra",
    "q,cut",
    "",
    "",
]
REVIEW_LINES = [
    '"Good room, ""good"" view",5',
    '"Good room, ""good"" view",5',
    " good  bed ,4",
    "ALL CAPS,003",
    "ÉÉ,1",
    'back\\slash,"2"',
    ",3",
    '"",""',
    ",",
    "",
    "no rating,",
    "wordy,five",
    "half,4.5",
    "huge,1234567890",
    "next line,5\x85",
    '"lost quote,5',
    'stray"quote,5',
    '"a"b,5',
    "a,b,5",
    "Review,Rating",
    '"' + '朝食 "" long ' * 3000 + '",2',
    *["é" * 150 + ",1"] * 4,
]
INSURANCE_LINES = [
    *(",".join(map(str, random_insurance_values())) for _ in range(30)),
    " 31, +1, 2.459E1 ,3,-0,.5e4",
    "31,1,24.,3,0,1e400",
    "31,1,24,3,0,1d",
    "31,1,24,3,0,0x10",
    "31,1,24,3,0,\t5",
    "31,1,,3,yes,NaN",
    "31,1,24,5,3,0,6022",
    "47,",
    " ",
    "",
]

SPARSE_POINTS = [
    ([0, 7, 49_999], [1.0, 0.0, -2.0], 3.0),
    ([0, 7, 49_999], [1.0, 0.0, -2.0], 3.0),
    ([7], [2.5], -1.0),
    ([], [], 0.5),
    ([0], [1.0], None),
    ([0], [1.0], NAN),
    *(
        (indices, [1.0, 2.0], 1.0)
        for indices in (None, [1], [3, 3], [4, 2], [-1, 2], [2, 50_000], [None, 2])
    ),
    *(([1, 2], values, 1.0) for values in (None, [1.0, None], [NAN, 1.0], [1.0, INF])),
]


def with_duplicates(rows):
    return rows + rows[::5] + [rows[1]] * 9


ROWS = {
    "artists": with_duplicates([artist() for _ in range(70)]),
    "artist_updates": with_duplicates(
        [
            (i, random_choice([-1, 0, 3, INT_MAX]), random_timestamp(), *artist())
            for i in ids(45)
        ]
    ),
    "pokes": with_duplicates(
        [
            (
                random_choice([None, 0, INT_MIN]),
                random_choice([None, "", " ", "\\N", 'a,"b"\n', "雨"]),
            )
            for _ in range(20)
        ]
    ),
    "reviews": [(i, *review()) for i in ids(60)] + [(10**6, 99, "?!", None, None)],
    "review_feed": with_duplicates(
        [
            (i, random_choice(ids(70)[::4]), *review(), random_timestamp())
            for i in ids(45)
        ]
    ),
    "documents": [
        (i, random_choice(TEXTS), random_choice([None, "", "en", "EN"]))
        for i in ids(30)
    ],
    "insurance": [(i, *random_insurance_values()) for i in ids(63)],
    "applicants": with_duplicates([random_applicant(i) for i in ids(40)]),
    "labelled_points": generate_points(3, (1.5, 0.3, -0.7), 40),
    "wide_points": generate_points(48, [i / 10 - 2 for i in range(48)], 30),
    "sparse_points": [(i, *point) for i, point in enumerate(SPARSE_POINTS)],
    "artist_lines": files(
        ",".join(column.split()[0] for column in SCHEMAS["artists"].split(", ")),
        ARTIST_LINES,
    ),
    "review_lines": files("Review,Rating", REVIEW_LINES),
    "insurance_lines": files("age,sex,bmi,children,smoker,charges", INSURANCE_LINES),
}


def write(folder, rows_by_table):
    """Write every input table to ``folder`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(", "))
        )
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(records, schema), table_path(folder, name))
    return folder
