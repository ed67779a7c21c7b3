"""Small synthetic input tables covering the edge cases that their schemas allow.

Values are sampled from short lists of edge cases, so ties, boundary values and collisions are common.
The data is heavily skewed toward one ID, one geohash cell and one group of duplicate rows.
"""

import hashlib
import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tagloom.functions.device_ids import ID_COLUMNS
from tagloom.sources import schemas
from tagloom.sources.spec import TableSpec
from tests.support import bisect_geohash, write

SPECS = {
    "ad_log": schemas.LOG,
    "log_lines": schemas.LOG_LINES,
    "business_area": schemas.AREA_LIBRARY,
    "area_updates": schemas.AREA_UPDATES,
    "geocoder_replies": schemas.GEOCODER_REPLIES,
    "profile_history": schemas.TEXT_PROFILES,
    "audience_rules": schemas.AUDIENCE_RULES,
    "id_denylist": schemas.ID_DENYLIST,
    "graph_vertices": TableSpec("id string, nickname string, age int"),
    "graph_edges": TableSpec("src string, dst string, relationship string"),
}

BLANKS = [None, "", " ", "\t\n", "　", "\x1c"]
EDGE_CASE_TEXTS = [
    " ",
    " ",
    " padded ",
    "é",
    "é",
    "😀",
    "￮",
    "a:b",
    "it's",
    "back\\slash",
    "null",
    "~",
]
KEYWORDS = [
    "fashion",
    "Fashion",
    "cars",
    "pets",
    "16:9",
    "music",
    "😀",
    "￮",
    " cars",
    "",
    "　",
]
AREAS = [
    None,
    "",
    ",",
    " ,　",
    "D1",
    "G20,Quay",
    "Quay,Quay, Quay",
    "Park,Quay",
    ",Park",
    "😀,￮,Park",
    "Gate",
]
PRICES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -1500.0,
    -0.5,
    0.0,
    999.99,
    1000.0,
    2500.0,
    7300.0,
    1e15,
]
PLACEHOLDER_MAC = "02:00:00:00:00:00"

_WIDTH, _HEIGHT = 360 / 2**20, 180 / 2**20
POINTS = [
    *(
        (east * _WIDTH, north * _HEIGHT)
        for east in (-2, -1, 0, 1)
        for north in (-1, 0, 1)
    ),
    *(
        (longitude, 10 + north * _HEIGHT)
        for longitude in (-180.0, 180.0)
        for north in (0, 1)
    ),
    (180.0, 90.0),
    (-180.0, 90.0),
    (-180.0, -90.0),
    (-5e-324, -5e-324),
    (116.4, 39.9),
    (116.5, 39.9),
    *((100 + i / 7, 30.0) for i in range(40)),
]
INVALID_POINTS = [
    (None, 1.0),
    (1.0, None),
    (math.nan, 0.0),
    (180.0001, 0.0),
    (39.9, 116.4),
    (math.inf, 0.0),
]
GEOHASHES = sorted({bisect_geohash(*point) for point in POINTS})


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp near midnight or a DST transition, on or just off a quarter-hour boundary."""
    start = datetime(2025, 3, rng.choice([3, 4, 9, 9, 10, 14, 16]), rng.choice([0, 2]))
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 1_500_000]))
    return start + timedelta(minutes=15 * rng.randint(-2, 4)) + jitter


def _ids(rng: random.Random) -> dict:
    device = rng.randrange(60)
    imei = f"imei{device}"
    ids = {name: rng.choice(BLANKS) for name in rng.sample(ID_COLUMNS, 4)}
    if rng.random() < 0.3:
        return ids | {
            "mac": PLACEHOLDER_MAC,
            "idfa": rng.choice([None, f"idfa{rng.randrange(30)}"]),
        }
    chain_index = rng.randrange(25)
    return ids | rng.choice(
        [
            {},
            {"imei": imei},
            {"imei": imei, "mac": f"mac{device // 2}"},
            {"imei": imei, "openudid": imei},
            {"imeimd5": hashlib.md5(imei.encode()).hexdigest().upper()},
            {
                "macsha1": hashlib.sha1(imei.encode()).hexdigest(),
                "idfa": f"IMEI{device}",
            },
            {"idfasha1": imei},
            {
                "openudid": rng.choice(EDGE_CASE_TEXTS),
                "idfa": rng.choice([None, *EDGE_CASE_TEXTS[4:7]]),
            },
            {"openudid": f"idfa{29 + chain_index}", "idfa": f"idfa{30 + chain_index}"},
        ]
    )


def _random_log_row(rng: random.Random, log_id: int) -> dict:
    event_time = _random_timestamp(rng)
    delay = rng.choice([0, 1, 1, 1, -30, 3600, 3600.001, 90_000])
    longitude, latitude = (
        (0.0, 0.0) if rng.random() < 0.3 else rng.choice(POINTS + INVALID_POINTS)
    )
    return {
        "log_id": log_id,
        "ts": None if rng.random() < 0.05 else event_time,
        "received_at": event_time + timedelta(seconds=delay),
        "region": rng.choice(["North", "North", "north", "South, East", "", None]),
        "city": rng.choice(["Alton", "Alton", "Alton ", "é", "", None]),
        "longitude": longitude,
        "latitude": latitude,
        "adspacetype": rng.choice([1, 1, 2, -3, None]),
        "channelid": rng.choice(["c1", "c1", "c:2", *BLANKS[:3]]),
        "keywords": rng.choice(
            [None, *[",".join(rng.choices(KEYWORDS, k=rng.randrange(8)))] * 6]
        ),
        "sex": rng.choice(["F", "F", "M", "f", "", None]),
        "age": rng.choice(["18", "20", "20", "23", "25-34", " ", None]),
        **_ids(rng),
        "adplatformproviderid": rng.choice([99999, 100000, 100000, 100001, None]),
        "adorderid": rng.choice([0, 20000, 20001, 20001, 20002, -1, None]),
        "adcreativeid": rng.choice([0, 200000, 200001, 200001, None]),
        "requestmode": rng.choice([0, 1, 1, 2, 2, 2, 3, 3, None]),
        "processnode": rng.choice([0, 1, 2, 3, 4, None]),
        **{
            flag: rng.choice([1] * 9 + [0, 2, None])
            for flag in ("iseffective", "isbilling", "isbid", "iswin")
        },
        "winprice": rng.choice(PRICES),
        "adpayment": rng.choice(PRICES),
    }


def _random_log_rows(rng: random.Random) -> list[dict]:
    rows = [
        _random_log_row(rng, log_id) for log_id in rng.sample(range(-50, 5000), 1500)
    ]
    hot_key_duplicates = [
        rows[0] | {"log_id": 6000, "imei": "imei1", "requestmode": 2, "iseffective": 1}
    ] * 400
    rows += rng.choices(rows, k=100) + hot_key_duplicates
    rng.shuffle(rows)
    return rows


def _random_payload(rng: random.Random) -> str | None:
    """Return a raw JSON log line from the collector; about a third are deliberately corrupted."""
    row = {
        name: (
            value.isoformat(timespec="milliseconds")
            if isinstance(value, datetime)
            else value
        )
        for name, value in _random_log_row(rng, rng.randrange(4950, 5100)).items()
        if not (isinstance(value, float) and not math.isfinite(value))
    }
    if rng.random() < 0.65:
        return json.dumps(
            row
            | rng.choice(
                [{}, {"sdk": {"log_id": "x"}}, {"winprice": 3}, {"LOG_ID": "x"}]
            )
        )
    schema_violations = [
        {"log_id": None},
        {"received_at": None},
        {"log_id": "7"},
        {"log_id": 2**63},
        {"iswin": 2**31},
        {"iswin": 1.0},
        {"iswin": True},
        {"age": 20},
        {"city": ["a"]},
        {"winprice": "1.5"},
        {"winprice": {}},
        {"ts": 5},
        {"ts": "2025-02-30T10:00:00.000"},
        {"ts": "2025-03-17T24:00:00.000"},
        {"ts": "2025-03-17 08:15:00.250"},
    ]
    text = json.dumps(row)
    malformed_payloads = [
        None,
        "",
        "null",
        "restarted",
        text[:-9],
        text + text,
        text + " x",
        f"[{text}]",
    ]
    return rng.choice(
        [
            *(json.dumps(row | violation) for violation in schema_violations),
            *malformed_payloads,
        ]
    )


def _random_geocoder_response(rng: random.Random) -> str | None:
    """Return a geocoder response body; some are deliberately corrupted."""
    elements = [
        *({"name": name} for name in ("Quay", " Park", 'é"😀', "", None, 5)),
        [],
        "x",
    ]
    areas = rng.choices(elements, k=rng.randrange(4))
    regeocode_variants = [
        *[
            {
                "addressComponent": {"businessAreas": areas},
                "businessAreas": [{"name": "Beside"}],
            }
        ]
        * 3,
        {"businessAreas": areas},
        {"addressComponent": {"businessAreas": "none"}, "businessAreas": areas},
        {"addressComponent": [], "businessAreas": areas},
        {"addressComponent": {}},
        {"addressComponent": [], "businessAreas": {"name": "Quay"}},
        [],
        None,
    ]
    text = json.dumps(
        {"regeocode": rng.choice(regeocode_variants)}, indent=rng.choice([None, 2])
    )
    return rng.choice(
        [text] * 12 + [None, "", "<html>", text[:-2], text + "}", f"[{text}]"]
    )


def _random_profile(rng: random.Random, profile_id: int) -> dict:
    id_values = [
        *BLANKS,
        PLACEHOLDER_MAC,
        *(
            f"{prefix}{rng.randrange(90)}"
            for prefix in ("imei", "old", "old", "mac") * 3
        ),
    ]
    tag_entries = [
        "KWfashion:3",
        "KWfashion:0.25",
        "GDF:40",
        "AG20:2",
        "KW16:9:7",
        "GDnull:1",
        "A:1",
        " KWcars :007.50",
        "KW😀:1",
        "KWpets:0",
        "KWcars:0.1",
        ":1",
        " :1",
        "KWx",
        "12",
        "KWx:",
        "KWx:1.",
        "KWx:-1",
        "KWx:1e3",
        "KWx:١",
        "KWx:1\n",
        "",
    ]
    ids = [
        rng.choice(
            [
                None,
                *[
                    {
                        "id_type": rng.choice(["imei", "mac", None]),
                        "id_value": rng.choice(id_values),
                    }
                ]
                * 5,
            ]
        )
        for _ in range(rng.randrange(3))
    ]
    return {
        "profile_id": profile_id,
        "profile_date": date(2025, 3, 17)
        - timedelta(days=rng.choice([-2, 0, 1, 14, 15, 40, 70])),
        "main_id": rng.choice(id_values[1:]),
        "ids": rng.choice([None, ids, ids]),
        "tags": rng.choice(
            [None, *[",".join(rng.choices(tag_entries, k=rng.randrange(12)))] * 8]
        ),
    }


def _random_segment_rules(rng: random.Random) -> list[dict]:
    tags = [
        ("KW", "KWfashion"),
        ("KW", "KWcars"),
        ("GD", "GDF"),
        ("AG", "AG20"),
        ("A", "AG20"),
        ("A", "AD1"),
    ]
    tag_entries = [
        {"kind": kind, "tag": tag}
        for kind, tag in tags * 3 + [("KW", None), (None, "GDF"), ("", "")]
    ] + [None]

    def sample_tags() -> list | None:
        return rng.choice(
            [None, [], rng.choices(tag_entries, k=1), rng.choices(tag_entries, k=3)]
        )

    return [
        {
            "segment_id": segment_id,
            "adorderid": rng.choice([None, 0, 20001, 20002, 7]),
            "min_weight": rng.choice([None, -1, 0, 1, 2, 5]),
            "all_tags": sample_tags(),
            "any_tags": sample_tags(),
        }
        for segment_id in range(-2, 18)
    ]


def _shuffle_with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rng.sample(rows + rows[:10], len(rows) + 10)


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    geohash_keys = [*GEOHASHES, "S0000000", "s000", "", "aaaaaaaa"]
    vertices = [*(f"v{i}" for i in range(80)), "", *EDGE_CASE_TEXTS]
    endpoints = [*vertices, None, "stranger", "V1"]
    updates = [
        {
            "update_id": update_id,
            "updated_at": _random_timestamp(rng),
            "geohash": rng.choice([None, *geohash_keys]),
            "area": rng.choice(AREAS),
        }
        for update_id in range(120)
    ]
    statuses = [200] * 9 + [299, 199, 300, 503, None]
    responses = [
        {
            "reply_id": reply_id,
            "geohash": rng.choice(geohash_keys),
            "fetched_at": _random_timestamp(rng),
        }
        | {"http_status": rng.choice(statuses), "body": _random_geocoder_response(rng)}
        for reply_id in range(180)
    ]
    return {
        "ad_log": _random_log_rows(rng),
        "log_lines": [
            {
                "line_id": line_id,
                "source_file": rng.choice(["a", "A", "b/c", ""]),
                "payload": _random_payload(rng),
            }
            for line_id in rng.sample(range(1000), 300)
        ],
        "business_area": [
            {"geohash": key, "area": rng.choice(AREAS)}
            for key in geohash_keys
            if rng.random() < 0.7
        ],
        "area_updates": _shuffle_with_duplicates(rng, updates),
        "geocoder_replies": _shuffle_with_duplicates(rng, responses),
        "profile_history": [
            _random_profile(rng, profile_id) for profile_id in range(120)
        ],
        "audience_rules": _random_segment_rules(rng),
        "id_denylist": [
            {"id_value": value}
            for value in (
                PLACEHOLDER_MAC,
                PLACEHOLDER_MAC,
                None,
                "",
                "imei7",
                "mac9",
                "😀",
            )
        ],
        "graph_vertices": [
            {"id": vertex_id, "nickname": rng.choice(BLANKS), "age": None}
            for vertex_id in vertices
        ],
        "graph_edges": [
            {"src": rng.choice(endpoints), "dst": rng.choice(endpoints)}
            for _ in range(70)
        ],
    }


def write_tables(data_dir: Path, rows: dict[str, list[dict]]) -> Path:
    """Write all input tables to a directory as Parquet; tables missing from ``rows`` are written empty."""
    for name, spec in SPECS.items():
        write(data_dir / f"{name}.parquet", spec, rows.get(name, []))
    return data_dir
