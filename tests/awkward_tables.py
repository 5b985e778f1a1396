"""Small test tables of edge cases. All data is synthetic, including the malformed lines."""

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

REVIEW_LINES = [
    "p1,u1,5,100",
    "p1,u1,5,100",
    "p1,u1,2,100",
    "p2,u1, 1 ,1720000000,a, comment",
    "p3,guest,+4.0e+00,",
    "p3,guest,-.5,12x",
    "p4,guest,3.,1234567890123456789",
    "p4,u2,4,999999999999999999",
    ",,3",
    '"p5", u2 ,2.5,-5',
    "p😀,u3,1,0",
    "p\uffee,u3,1",
    "\ufeffp1,u3,4",
    "",
    " ",
    ",,",
    "p1,u1",
    "p1,u1,",
    "p1;u1;4",
    "product,user,rating",
    *(
        f"p9,u9,{invalid}"
        for invalid in ["NaN", "Infinity", "1e999", "4d", "0x1p2", '"4"', "\t4", "4 4"]
    ),
    *(
        f"p9,u9,{invalid}"
        for invalid in [".", "e5", "1e", "--1", "\u0664", "4\u2028", "1_0"]
    ),
]

TEXT_LINES = [
    "\ufeffto be",
    "to be or not to be",
    "to be or not to be",
    " a  b  ",
    "",
    "",
    "  ",
    "a😀 \uffee 😀",
    "tab\tinside no\u00a0break\u00a0",
    "é e\u0301 Be be.",
    '"quoted", back\\slash %s \x00',
    "next\u0085line\u2028separator",
    "be " * 300 + "x" * 2000,
]

LABELED_LINES = [
    *["1.5,-2,1"] * 5,
    " 1.25 , -2e0 ,1,,",
    "0,0,0",
    "0.5,0.25,+0",
    "9,9,002",
    "9,8,2",
    "3,3,-1",
    "3,3,2147483647",
    "",
    ",,,",
    "x1,x2,label",
    *["1,2", "1,2,3,0", ",2,0", "NaN,2,0", "1e999,2,0", "1d,2,0"],
    *(
        f"1,2,{invalid}"
        for invalid in ["2.0", " 1", "1 ", "none", "2147483648", "1e0", "+"]
    ),
]

POINT_LINES = [
    *(f"{i % 7} {i % 3}.5 -{i} 1e-3 {i}" for i in range(30)),
    *["1 2 3 4 5"] * 5,
    "1 2 3 4 5   ",
    "1 2 3 4 ?",
    *["", "  ", " 1 2 3 4", "1  2 3 4", "1\t2\t3\t4\t5", "1 2 3 4", "1 2 3 4 5 6"],
    *["1,5 2 3 4 5", "NaN 2 3 4 5", "1 -Infinity 3 4 5", "1 2 3f 4 5", "1 2 3 4\t 5"],
]

CORPUS = [
    ("one two\nthree\n", "en", "web"),
    ("one\r\n\r\ntwo\r", "en", "web"),
    ("\n", "en", "Web"),
    ("\n\r", None, None),
    ("   ", "de", "blank"),
    ("", "de", "nothing"),
    (None, "fr", "nothing"),
    (" ".join(f"w{i % 25}" for i in range(60)) + " 😀\n\n", None, None),
]

_VECTOR_TYPE = pa.list_(pa.float64())
_TIMESTAMP_TYPE = pa.timestamp("us")
_LINES_SCHEMA = {"line_id": pa.int64(), "file_name": pa.string(), "line": pa.string()}
_TABLE_SCHEMAS = {
    "product_reviews": {
        "review_id": pa.int64(),
        "product_id": pa.string(),
        "user_id": pa.string(),
        "rating": pa.float64(),
        "reviewed_at": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
    },
    "review_lines": _LINES_SCHEMA,
    "text_lines": _LINES_SCHEMA,
    "labeled_lines": _LINES_SCHEMA,
    "point_lines": _LINES_SCHEMA,
    "labeled_points": {
        "point_id": pa.int64(),
        "features": _VECTOR_TYPE,
        "cluster_no": pa.int32(),
    },
    "feature_points": {
        "point_id": pa.int64(),
        "source_id": pa.string(),
        "observed_at": _TIMESTAMP_TYPE,
        "features": _VECTOR_TYPE,
    },
    "wide_points": {"point_id": pa.int64(), "features": _VECTOR_TYPE},
    "center_sets": {
        "set_name": pa.string(),
        "cluster_no": pa.int32(),
        "center": _VECTOR_TYPE,
    },
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    },
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}

# Edge cases: pre-epoch, New York's daylight saving gap, a month boundary, and null.
_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 58, 500000),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 9, 12),
    datetime(2024, 3, 31, 23, 59, 59, 999999),
    datetime(2024, 4, 1),
    None,
]


def write(output_dir: Path, with_rows: bool = True) -> str:
    for name, rows in _generate_tables(random.Random(7)).items():
        records = (
            [dict(zip(_TABLE_SCHEMAS[name], row)) for row in rows] if with_rows else []
        )
        table = pa.Table.from_pylist(records, pa.schema(_TABLE_SCHEMAS[name]))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_tables(rng: random.Random) -> dict[str, list[tuple]]:
    labels = [-2147483648, -1, 0, 0, 0, 7, None]
    labeled_points = [
        (i, v, labels[i % 7])
        for i, v in enumerate(_generate_vectors(rng, 6, 250_000), -5)
    ]
    sources = ["busy", "busy", "busy", "Busy", "", None]
    feature_points = [
        (i, rng.choice(sources), rng.choice(_TIMESTAMPS), vector)
        for i, vector in enumerate(_generate_vectors(rng, 8))
    ]
    return {
        "product_reviews": _reviews(rng),
        "review_lines": _lines(REVIEW_LINES),
        "text_lines": [*_lines(TEXT_LINES), (1000, "a file without words", " ")],
        "labeled_lines": _lines(LABELED_LINES),
        "point_lines": _lines(POINT_LINES),
        "labeled_points": [
            *labeled_points,
            (2**62, [250_000.0, 9, 9, 9, 9, 9], 2147483647),
        ],
        "feature_points": [
            *feature_points,
            (-1, "single", None, [1.0] * 8),
            *((i, "stuck", None, [0.5] * 8) for i in range(100, 104)),
        ],
        "wide_points": list(enumerate(_generate_vectors(rng, 28))),
        "center_sets": _generate_center_sets(rng),
        "documents": [(i, *document) for i, document in enumerate(CORPUS)],
        "embeddings": [
            (i, v, labels[i % 7]) for i, v in enumerate(_generate_vectors(rng, 64), -5)
        ],
    }


def _lines(lines: list[str]) -> list[tuple]:
    return [(3 * i, f"day {i % 5}.txt", line) for i, line in enumerate(lines)]


def _reviews(rng: random.Random) -> list[tuple]:
    products = [
        *["p1"] * 8,
        *(f"p{i}" for i in range(2, 16)),
        "",
        "P1",
        "p😀",
        "p\uffee",
        None,
    ]
    users = [*["guest"] * 6, *(f"u{i}" for i in range(12)), "", "u1 ", None]
    ratings = [0.0, 1.0, 2.5, 4.0, 4.0, 5.0, 5.0, 5.0, None, nan, inf, -inf]
    rows = []
    for review_id in range(150):
        reviewed_at = rng.choice(_TIMESTAMPS)
        delay = timedelta(hours=24, microseconds=rng.choice([-1, 0, 1]))
        review_fields = rng.choice(products), rng.choice(users), rng.choice(ratings)
        rows.append(
            (
                review_id,
                *review_fields,
                reviewed_at,
                (reviewed_at or _TIMESTAMPS[0]) + delay,
            )
        )
    return rows + rows[::10]


def _generate_vectors(
    rng: random.Random, dimension: int, offset: float = 0
) -> list[list | None]:
    def generate_point(cluster: int) -> list[float]:
        other_coords = [
            rng.gauss(3 * cluster * (i % 2), 1) for i in range(1, dimension)
        ]
        return [offset + rng.random(), *other_coords]

    valid = [generate_point(i % 3) for i in range(60)]
    invalid = [None, [], valid[0][1:], [*valid[0], 1.0]]
    invalid += [[*valid[0][1:], value] for value in (None, nan, inf, -inf)]
    return invalid[:3] + [valid[0]] * 2 + valid + invalid[3:] + valid[:4]


def _generate_center_sets(rng: random.Random) -> list[tuple]:
    valid = _generate_vectors(rng, 8)[5:65]
    center_sets = {
        "coarse": valid[:3],
        "previous": valid[3:8],
        "current": [
            valid[8],
            valid[9],
            [300.0] * 8,
            valid[9],
            [nan] * 8,
            valid[10],
            [1.0],
        ],
        "fine": valid[11:18],
        "lonely": valid[:1],
        "unusable": [[]],
    }
    return [
        (name, 2 * i, center)
        for name in center_sets
        for i, center in enumerate(center_sets[name])
    ]
