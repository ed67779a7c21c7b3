"""Shared SQL fragments and CTEs for the DuckDB queries, written for clarity rather than speed."""

import re

IDS = "imei, imeimd5, imeisha1, mac, macmd5, macsha1, openudid, openudidmd5, openudidsha1, idfa, idfamd5, idfasha1"

_WHITE_SPACE = r"\x09-\x0D\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}"
_GEOHASH_ALPHABET = "'0123456789bcdefghjkmnpqrstuvwxyz'"
_BILLABLE = "adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1"

PAID_WIN = f"{_BILLABLE} AND iswin = 1 AND adorderid > 20000 AND adcreativeid > 200000"
MEASURES = f"""
    count(*) FILTER (requestmode = 1 AND processnode >= 1) AS orginal_req_cnt,
    count(*) FILTER (requestmode = 1 AND processnode >= 2) AS valid_req_cnt,
    count(*) FILTER (requestmode = 1 AND processnode = 3) AS ad_req_cnt,
    count(*) FILTER ({_BILLABLE} AND isbid = 1 AND adorderid != 0) AS join_rtx_cnt,
    count(*) FILTER ({_BILLABLE} AND iswin = 1) AS success_rtx_cnt,
    count(*) FILTER (requestmode = 2 AND iseffective = 1) AS ad_show_cnt,
    count(*) FILTER (requestmode = 3 AND iseffective = 1) AS ad_click_cnt,
    count(*) FILTER (requestmode = 2 AND iseffective = 1 AND isbilling = 1) AS media_show_cnt,
    count(*) FILTER (requestmode = 3 AND iseffective = 1 AND isbilling = 1) AS media_click_cnt,
    sum(if({PAID_WIN}, if(isfinite(winprice), floor(winprice / 1000), NULL), 0))::BIGINT AS dsp_pay_money,
    sum(if({PAID_WIN}, if(isfinite(adpayment), floor(adpayment / 1000), NULL), 0))::BIGINT AS dsp_cost_money"""
RATES = """
    success_rtx_cnt / nullif(join_rtx_cnt, 0) AS success_rtx_rate,
    media_click_cnt / nullif(ad_click_cnt, 0) AS ad_click_rate"""


def non_blank_sql(expr: str) -> str:
    return f"regexp_matches({expr}, '[^{_WHITE_SPACE}]')"


def items(expr: str) -> str:
    return f"list_filter(string_split(coalesce({expr}, ''), ','), lambda item: {non_blank_sql('item')})"


def components(memberships_sql: str) -> str:
    """Build a connected-components subquery that maps (grp, node) rows to (node, component).

    Nodes sharing a ``grp`` are connected. Labels propagate by pointer jumping: each iteration sends the
    label of each neighbour's label to both a node and its current label, which halves path lengths.
    """
    return f"""(
        WITH RECURSIVE memberships(grp, node) AS ({memberships_sql}),
        links AS MATERIALIZED (
            SELECT DISTINCT a.node AS here, b.node AS there FROM memberships a JOIN memberships b USING (grp)),
        smallest(node, component) USING KEY (node) AS (
            SELECT here, min(there) FROM links GROUP BY here
            UNION ALL
            SELECT node, min(offer) FROM (
                SELECT unnest([own.node, own.component]) AS node, beyond.component AS offer
                FROM links JOIN recurring.smallest own ON own.node = here
                JOIN recurring.smallest other ON other.node = there
                JOIN recurring.smallest beyond ON beyond.node = other.component
                WHERE offer < own.component
            ) JOIN recurring.smallest USING (node) WHERE offer < component GROUP BY node)
        SELECT * FROM smallest)"""


def decayed_weights_sql(run_date: str) -> str:
    return f"""(
        SELECT profile_id, main_id, tag, greatest(DATE '{run_date}' - profile_date, 0)::INT AS age_days,
               stored * pow(0.95::DOUBLE, age_days) AS weight
        FROM profile_tags WHERE weight >= 0.1)"""


def rule_match_sql(tags_col: str, text_only: bool = False) -> str:
    """Build a predicate that ``tags_col`` has all of an audience rule's required tags and an optional one, if any."""
    tag_expr = "entry.tag" if text_only else "entry.kind || chr(0) || entry.tag"
    has_tag = f"lambda entry: coalesce(list_contains({tags_col}, {tag_expr}), false)"
    return f"""(
        coalesce(len(list_filter(all_tags, {has_tag})) = len(all_tags), true)
        AND coalesce(len(any_tags) = 0 OR len(list_filter(any_tags, {has_tag})) > 0, true))"""


def _cell_index_sql(coordinate: str, bound: int) -> str:
    """Build SQL for the index of the last of 2^20 equal intervals that starts at or before the coordinate."""
    cell_size = f"({2 * bound}::DOUBLE / 1048576)"
    estimate = f"least(floor(({coordinate} + {bound}) / {cell_size}), 1048575)"
    return f"try_cast({estimate} - if({coordinate} < {estimate} * {cell_size} - {bound}, 1, 0) AS BIGINT)"


def _decode_axis_sql(bit_offset: int) -> str:
    bit = f"(2 * n + {bit_offset})"
    digit = f"(strpos({_GEOHASH_ALPHABET}, geohash[{bit} // 5 + 1]) - 1)"
    return f"list_sum([(({digit} >> (4 - {bit} % 5)) & 1) << (19 - n) FOR n IN range(20)])::BIGINT"


GRID_COORDINATES = f"{_decode_axis_sql(0)} AS x, {_decode_axis_sql(1)} AS y"

_LOG_TYPES = {
    "BIGINT": "log_id, adspacetype, adplatformproviderid, adorderid, adcreativeid",
    "INT": "requestmode, processnode, iseffective, isbilling, isbid, iswin",
    "DOUBLE": "longitude, latitude, winprice, adpayment",
    "TIMESTAMP": "ts, received_at",
    "VARCHAR": f"region, city, channelid, keywords, sex, age, {IDS}",
}
_LOG_COLUMNS = {
    name: sql_type
    for sql_type, names in _LOG_TYPES.items()
    for name in names.split(", ")
}


def _json_field_sql(name: str, sql_type: str) -> str:
    value = f"try_cast(doc ->> '$.{name}' AS {sql_type})"
    integer_types = "'BIGINT', 'UBIGINT'"
    json_types = {"VARCHAR": "'VARCHAR'", "DOUBLE": f"{integer_types}, 'DOUBLE'"}.get(
        sql_type, integer_types
    )
    is_valid = f"json_type(doc, '$.{name}') IN ({json_types})"
    if sql_type == "TIMESTAMP":
        is_valid = f"strftime({value}, '%Y-%m-%dT%H:%M:%S.%g') = (doc ->> '$.{name}')"
    return f"if({is_valid}, {value}, NULL) AS {name}"


# In dependency order: each CTE may reference those defined before it.
_SHARED_CTES = {
    "typed_lines": f"""
        SELECT line_id, source_file, {", ".join(_json_field_sql(*column) for column in _LOG_COLUMNS.items())},
               log_id IS NOT NULL AND received_at IS NOT NULL AND
               {" AND ".join(f"({name} IS NULL) = ((doc ->> '$.{name}') IS NULL)" for name in _LOG_COLUMNS)} AS accepted
        FROM (SELECT *, if(json_valid(payload), payload, NULL) AS doc FROM log_lines)""",
    "loaded_lines": """
        SELECT * EXCLUDE (accepted) FROM typed_lines WHERE accepted
        QUALIFY line_id = max(line_id) OVER (PARTITION BY log_id)""",
    "source_log": "SELECT * FROM ad_log",
    "log_rows": f"""
        SELECT *, row_number() OVER () AS row_key,
               if(longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90,
                  array_to_string([{_GEOHASH_ALPHABET}[((code >> (35 - 5 * n)) & 31) + 1] FOR n IN range(8)], ''),
                  NULL) AS geohash,
               list_filter([{IDS}], lambda id: {non_blank_sql("id")})[1] AS main_id
        FROM (SELECT *, list_sum([(((x >> n) & 1) * 2 + ((y >> n) & 1)) << (2 * n) FOR n IN range(20)])::BIGINT AS code
              FROM (SELECT *, {_cell_index_sql("longitude", 180)} AS x, {_cell_index_sql("latitude", 90)} AS y
                    FROM source_log))""",
    "pending": """
        SELECT r.geohash, if(b.geohash IS NULL, 'absent', 'null_area') AS reason,
               arg_min(longitude, log_id) AS longitude, arg_min(latitude, log_id) AS latitude, count(*) AS row_count
        FROM log_rows r LEFT JOIN business_area b ON b.geohash = r.geohash
        WHERE r.geohash IS NOT NULL AND area IS NULL GROUP BY ALL""",
    "read_replies": """
        SELECT reply_id, geohash, fetched_at,
               CASE WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'failed'
                    WHEN json_type(address) = 'OBJECT' OR json_type(beside) = 'ARRAY' THEN 'parsed'
                    ELSE 'unreadable' END AS outcome,
               CASE outcome WHEN 'failed' THEN '' WHEN 'parsed' THEN coalesce(array_to_string(
                   [(name ->> '$')
                    FOR name IN json_extract(if(json_type(inside) = 'ARRAY', inside, beside), '$[*].name')
                    IF json_type(name) = 'VARCHAR'], ','), '') END AS area
        FROM (SELECT DISTINCT *, json_extract(if(json_valid(body), body, NULL), '$.regeocode') AS answer,
                     json_extract(answer, '$.addressComponent') AS address,
                     json_extract(address, '$.businessAreas') AS inside,
                     json_extract(answer, '$.businessAreas') AS beside
              FROM geocoder_replies)""",
    "best_replies": """
        SELECT * FROM read_replies QUALIFY row_number() OVER (
            PARTITION BY geohash ORDER BY outcome = 'parsed' DESC, fetched_at DESC, reply_id DESC) = 1""",
    "library": "SELECT * FROM business_area",
    "located_rows": f"""
        SELECT r.*, area, {items("area")} AS names, b.geohash IS NOT NULL AS in_library
        FROM log_rows r LEFT JOIN library b ON b.geohash = r.geohash""",
    "row_ids": f"""
        SELECT * FROM (
            SELECT row_key, log_id, unnest(string_split('{IDS}', ', ')) AS id_type,
                   unnest(range(1, 13))::INT AS priority, unnest([{IDS}]) AS id_value
            FROM log_rows)
        WHERE {non_blank_sql("id_value")}""",
    "row_tags": f"""
        SELECT DISTINCT row_key, log_id, main_id, kind, kind || item AS tag FROM (
            SELECT row_key, log_id, main_id, unnest(['AD', 'CH', 'PN', 'CN', 'GD', 'AG']) AS kind,
                   unnest([adspacetype::VARCHAR, channelid, region, city, sex, age]) AS item FROM located_rows
            UNION ALL SELECT row_key, log_id, main_id, 'KW', unnest(string_split(keywords, ',')) FROM located_rows
            UNION ALL SELECT row_key, log_id, main_id, 'A', unnest(names) FROM located_rows)
        WHERE {non_blank_sql("item")}""",
    "identities": f"""
        SELECT node AS id_value, component AS identity_id FROM {components("SELECT row_key, id_value FROM row_ids")}""",
    "population": "SELECT count(DISTINCT identity_id) AS people FROM identities",
    "unique_rows": """
        SELECT r.*, identity_id FROM located_rows r LEFT JOIN identities ON id_value = main_id
        QUALIFY row_number() OVER (PARTITION BY log_id) = 1""",
    "described": """
        SELECT identity_id, first(id_value ORDER BY priority, id_value) AS main_id,
               first(id_type ORDER BY priority) AS id_type, count(DISTINCT id_value) AS id_count,
               count(DISTINCT row_key) AS row_count
        FROM row_ids JOIN identities USING (id_value) GROUP BY identity_id""",
    "hubs": """
        SELECT a.id_value, count(DISTINCT b.id_value) - 1 AS partner_count, count(DISTINCT row_key) AS row_count,
               EXISTS (SELECT 1 FROM id_denylist d WHERE d.id_value = a.id_value) AS denied
        FROM row_ids a JOIN row_ids b USING (row_key) GROUP BY a.id_value HAVING partner_count > 20""",
    "tag_weights": """
        SELECT identity_id, kind, tag, count(*) AS weight
        FROM row_tags JOIN identities ON id_value = main_id GROUP BY ALL""",
    "rule_tags": """
        SELECT DISTINCT segment_id, coalesce(min_weight, 1) AS least_weight, entry.kind, entry.tag
        FROM (SELECT *, unnest(list_concat(all_tags, any_tags)) AS entry FROM audience_rules)""",
    "members": f"""
        SELECT segment_id, identity_id, coalesce(score, 0)::BIGINT AS score
        FROM audience_rules CROSS JOIN (SELECT DISTINCT identity_id FROM identities) LEFT JOIN (
            SELECT segment_id, identity_id, list(kind || chr(0) || tag) AS held, sum(weight) AS score
            FROM tag_weights JOIN rule_tags USING (kind, tag)
            WHERE weight >= least_weight GROUP BY ALL) USING (segment_id, identity_id)
        WHERE {rule_match_sql("held")}""",
    "profile_tags": rf"""
        SELECT profile_id, profile_date, main_id, regexp_replace(entry, ':[^:]*$', '') AS tag,
               sum(regexp_extract(entry, '[^:]*$')::DOUBLE) AS stored
        FROM (SELECT *, unnest(string_split(tags, ',')) AS entry FROM profile_history)
        WHERE regexp_matches(entry, ':[0-9]+(\.[0-9]+)?$') AND {non_blank_sql("tag")} GROUP BY ALL""",
    "profile_ids": f"""
        SELECT * FROM (
            SELECT profile_id, main_id AS id_value FROM profile_history
            UNION SELECT profile_id, unnest(ids).id_value FROM profile_history)
        WHERE {non_blank_sql("id_value")}""",
    "merged_identities": "SELECT node AS id_value, component AS identity_id FROM "
    + components(
        """
        SELECT 'row' || row_key, id_value FROM row_ids
        UNION ALL SELECT 'profile' || profile_id, id_value FROM profile_ids"""
    ),
    "profile_owners": """
        SELECT DISTINCT profile_id, identity_id FROM profile_ids JOIN merged_identities USING (id_value)""",
    "merged_weights": f"""
        SELECT identity_id, tag, sum(weight) AS weight FROM (
            SELECT identity_id, tag, 1::DOUBLE AS weight FROM row_tags JOIN merged_identities ON id_value = main_id
            UNION ALL
            SELECT identity_id, tag, weight FROM {decayed_weights_sql("2025-03-17")} JOIN profile_owners USING (profile_id))
        GROUP BY ALL""",
    "merged_typed_ids": f"""
        SELECT identity_id, id_type, id_value, list_position(string_split('{IDS}', ', '), id_type) AS priority
        FROM (SELECT id_type, id_value FROM row_ids UNION SELECT unnest(ids, recursive := true) FROM profile_history)
        JOIN merged_identities USING (id_value) WHERE priority IS NOT NULL""",
    "merged_members": f"""
        SELECT segment_id, identity_id, coalesce(score, 0) AS score
        FROM audience_rules CROSS JOIN (SELECT DISTINCT identity_id FROM merged_weights) LEFT JOIN (
            SELECT segment_id, identity_id, list(tag) AS held, sum(weight) AS score
            FROM merged_weights JOIN (SELECT DISTINCT * EXCLUDE (kind) FROM rule_tags) USING (tag)
            WHERE weight >= least_weight GROUP BY ALL) USING (segment_id, identity_id)
        WHERE {rule_match_sql("held", text_only=True)}""",
}


def build_query(query: str, **extra_ctes: str) -> str:
    """Prepend the CTEs that the query depends on. Keyword arguments add CTEs or override shared ones."""
    ctes, combined_sql = [], query
    for name, cte_sql in reversed((_SHARED_CTES | extra_ctes).items()):
        if re.search(rf"(FROM|JOIN)\s+{name}\b", combined_sql):
            ctes.insert(0, f"{name} AS MATERIALIZED ({cte_sql})")
            combined_sql += f" {cte_sql}"
    return f"WITH {', '.join(ctes)} {query}" if ctes else query
