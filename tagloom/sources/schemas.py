"""Schemas and constraints of the jobs' input tables."""

from tagloom.functions.device_ids import ID_COLUMNS
from tagloom.sources.spec import TableSpec

LOG = TableSpec(
    f"""
    log_id bigint NOT NULL, ts timestamp_ntz, received_at timestamp_ntz NOT NULL,
    region string, city string, longitude double, latitude double,
    adspacetype bigint, channelid string, keywords string, sex string, age string,
    {", ".join(f"{name} string" for name in ID_COLUMNS)},
    adplatformproviderid bigint, adorderid bigint, adcreativeid bigint,
    requestmode int, processnode int, iseffective int, isbilling int, isbid int, iswin int,
    winprice double, adpayment double
""",
    verified=False,
)

LOG_LINES = TableSpec(
    "line_id bigint NOT NULL, source_file string NOT NULL, payload string",
    key=("line_id",),
)

AREA_LIBRARY = TableSpec("geohash string NOT NULL, area string", key=("geohash",))

AREA_UPDATES = TableSpec(
    "update_id bigint NOT NULL, updated_at timestamp_ntz NOT NULL, geohash string, area string"
)

GEOCODER_REPLIES = TableSpec("""
    reply_id bigint NOT NULL, geohash string NOT NULL, fetched_at timestamp_ntz NOT NULL,
    http_status int, body string
""")

TEXT_PROFILES = TableSpec(
    """
    profile_id bigint NOT NULL, profile_date date NOT NULL, main_id string NOT NULL,
    ids array<struct<id_type: string, id_value: string>>, tags string
    """,
    key=("profile_id",),
)

# Each identity has one row for its main ID, one per ID and one per tag. ``item`` is "main", "id" or "tag".
MERGED_PROFILES = TableSpec(
    """
    identity_id string NOT NULL, profile_date date NOT NULL, id_type string, id_value string,
    tag string, weight double, item string NOT NULL
    """,
    key=("identity_id", "item", "id_type", "id_value", "tag"),
    partition_by=("item",),
    verified=False,
)

SEGMENT_MEMBERS = TableSpec(
    "segment_id bigint, identity_id string", key=("segment_id", "identity_id")
)

IDENTITIES = TableSpec(
    "id_value string, identity_id string", key=("id_value",), verified=False
)

TAG_WEIGHTS = TableSpec("identity_id string, kind string, tag string, weight bigint")

AUDIENCE_RULES = TableSpec(
    """
    segment_id bigint NOT NULL, segment_name string, adorderid bigint, min_weight int,
    all_tags array<struct<kind: string, tag: string>>, any_tags array<struct<kind: string, tag: string>>
    """,
    key=("segment_id",),
)

ID_DENYLIST = TableSpec("id_value string, reason string")
