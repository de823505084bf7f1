"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is one query over views named after the input tables
(``deal_staging``, ``landing_rows``, ``access_grants``); tests run it on DuckDB and
compare with the Spark query. The label rules, parsers and hashes are spelled out
again here in plain SQL, independently of the Spark code.
"""

from __future__ import annotations

# ---------------------------------------------------------------------------
# Rule fragments
# ---------------------------------------------------------------------------


def norm(x: str) -> str:
    return f"upper(trim({x}, ' '))"


def blank(x: str) -> str:
    return f"(trim(coalesce({x}, ''), ' ') = '')"


def dflt(x: str) -> str:
    return f"CASE WHEN {blank(x)} THEN 'NOT SPECIFIED' ELSE {norm(x)} END"


def missing_class(x: str, tokens) -> str:
    toks = ", ".join(f"'{t}'" for t in tokens)
    return (
        f"CASE WHEN {blank(x)} THEN 'NOT APPLICABLE' WHEN {norm(x)} IN ({toks}) "
        f"THEN 'DATA NOT CAPTURED' ELSE {norm(x)} END"
    )


def rooms(x: str) -> str:
    return missing_class(x, ["NA"])


def parking(x: str) -> str:
    return missing_class(x, ["NA", "N/A"])


def ts(x: str) -> str:
    shape = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}"
    return f"CASE WHEN regexp_full_match({x}, '{shape}') THEN TRY_CAST({x} AS TIMESTAMP) END"


def num(x: str, p: int = 38, s: int = 0) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST({x} AS DECIMAL({p},{s})) END"


def enc(x: str) -> str:
    return f"coalesce(CAST(length({x}) AS VARCHAR) || ':' || {x}, '-')"


def digest(parts) -> str:
    return "md5(" + " || ".join(enc(p) for p in parts) + ")"


def key(parts) -> str:
    return f"('0x' || substr({digest(parts)}, 1, 15))::BIGINT"


FINGERPRINT_PARTS = [
    "trim(transaction_number, ' ')",
    "instance_date",
    *[norm(c) for c in ("group_en", "procedure_en", "is_offplan_en", "is_free_hold_en", "usage_en", "area_en")],
    "trans_value",
    "procedure_area",
    "actual_area",
    norm("rooms_en"),
    norm("parking"),
    "total_buyer",
    "total_seller",
    *[norm(c) for c in ("prop_type_en", "prop_sb_type_en", "project_en")],
]
FINGERPRINT = digest(FINGERPRINT_PARTS)

LINE_ITEMS_COLUMNS_SQL = f"""
    trim(transaction_number, ' ') AS TRANSACTION_NUMBER,
    {ts('instance_date')} AS TRANSACTION_DATE,
    {num('trans_value')} AS TRANSACTION_VALUE_AED,
    {num('procedure_area')} AS PROCEDURE_AREA_SQM,
    {num('actual_area')} AS ACTUAL_AREA_SQM,
    {num('total_buyer')} AS TOTAL_BUYERS,
    {num('total_seller')} AS TOTAL_SELLERS,
    {parking('parking')} AS PARKING,
    {norm('area_en')} AS AREA_NAME,
    {norm('prop_type_en')} AS PROPERTY_TYPE,
    {dflt('prop_sb_type_en')} AS PROPERTY_SUBTYPE,
    {norm('group_en')} AS TRANSACTION_GROUP,
    {norm('procedure_en')} AS PROCEDURE_NAME,
    {norm('is_offplan_en')} AS IS_OFFPLAN,
    {norm('is_free_hold_en')} AS IS_FREEHOLD,
    {norm('usage_en')} AS USAGE_TYPE,
    {rooms('rooms_en')} AS ROOM_TYPE,
    {dflt('project_en')} AS PROJECT_NAME,
    {FINGERPRINT} AS SOURCE_ROW_HASH"""

DIMS = {
    "dim_area": ("AREA_ID", ["AREA_NAME"]),
    "dim_property_type": ("PROPERTY_TYPE_ID", ["PROPERTY_TYPE", "PROPERTY_SUBTYPE"]),
    "dim_transaction_type": (
        "TRANSACTION_TYPE_ID",
        ["TRANSACTION_GROUP", "PROCEDURE_NAME", "IS_OFFPLAN", "IS_FREEHOLD", "USAGE_TYPE"],
    ),
    "dim_rooms": ("ROOM_ID", ["ROOM_TYPE"]),
    "dim_project": ("PROJECT_ID", ["PROJECT_NAME"]),
}
DIM_SHORT = {
    "dim_area": "area",
    "dim_property_type": "property_type",
    "dim_transaction_type": "transaction_type",
    "dim_rooms": "rooms",
    "dim_project": "project",
}
FACT_COLUMN_LIST = """FACT_ID, TRANSACTION_NUMBER, TRANSACTION_DATE, TRANSACTION_VALUE_AED, PROCEDURE_AREA_SQM,
    ACTUAL_AREA_SQM, TOTAL_BUYERS, TOTAL_SELLERS, PARKING, AREA_ID, PROPERTY_TYPE_ID, TRANSACTION_TYPE_ID,
    ROOM_ID, PROJECT_ID, SOURCE_ROW_HASH"""

BATCH_START = "DATE '2025-01-01'"
INITIAL_ROWS = f"(SELECT * FROM deal_staging WHERE export_date < {BATCH_START})"
BATCH_ROWS = f"(SELECT * FROM deal_staging WHERE export_date >= {BATCH_START})"


def items_cte(source: str = "deal_staging", name: str = "items") -> str:
    return f"{name} AS (SELECT {LINE_ITEMS_COLUMNS_SQL} FROM {source})"


def dim_select(dim: str, items: str = "items") -> str:
    k, attrs = DIMS[dim]
    cols = ", ".join(attrs)
    return f"SELECT {key(attrs)} AS {k}, {cols} FROM (SELECT DISTINCT {cols} FROM {items})"


def star_ctes(source: str = "deal_staging", id_start: str = "0") -> str:
    """CTEs ``items``, the five ``dim_*``, ``uniq`` and ``fact`` built from ``source``."""
    dims = ",\n".join(f"{d} AS ({dim_select(d)})" for d in DIMS)
    joins = []
    for d, (k, attrs) in DIMS.items():
        on = " AND ".join(f"u.{a} = {d}.{a}" for a in attrs)
        joins.append(f"LEFT JOIN {d} ON {on}")
    return f"""{items_cte(source)},
{dims},
uniq AS (SELECT * FROM items QUALIFY row_number() OVER (PARTITION BY SOURCE_ROW_HASH ORDER BY TRANSACTION_NUMBER) = 1),
fact AS (
  SELECT {id_start} + row_number() OVER (ORDER BY u.SOURCE_ROW_HASH) AS FACT_ID,
    u.TRANSACTION_NUMBER, u.TRANSACTION_DATE, u.TRANSACTION_VALUE_AED, u.PROCEDURE_AREA_SQM,
    u.ACTUAL_AREA_SQM, u.TOTAL_BUYERS, u.TOTAL_SELLERS, u.PARKING,
    dim_area.AREA_ID, dim_property_type.PROPERTY_TYPE_ID, dim_transaction_type.TRANSACTION_TYPE_ID,
    dim_rooms.ROOM_ID, dim_project.PROJECT_ID, u.SOURCE_ROW_HASH
  FROM uniq u {' '.join(joins)}
)"""


VIEW_CTE = """view AS (
  SELECT f.TRANSACTION_NUMBER, f.TRANSACTION_DATE, f.TRANSACTION_VALUE_AED, f.ACTUAL_AREA_SQM, f.PARKING,
    a.AREA_NAME, p.PROPERTY_TYPE, p.PROPERTY_SUBTYPE, t.TRANSACTION_GROUP, t.PROCEDURE_NAME, t.IS_OFFPLAN,
    t.IS_FREEHOLD, t.USAGE_TYPE, r.ROOM_TYPE, j.PROJECT_NAME, f.SOURCE_ROW_HASH
  FROM fact f
  LEFT JOIN dim_area a ON f.AREA_ID = a.AREA_ID
  LEFT JOIN dim_property_type p ON f.PROPERTY_TYPE_ID = p.PROPERTY_TYPE_ID
  LEFT JOIN dim_transaction_type t ON f.TRANSACTION_TYPE_ID = t.TRANSACTION_TYPE_ID
  LEFT JOIN dim_rooms r ON f.ROOM_ID = r.ROOM_ID
  LEFT JOIN dim_project j ON f.PROJECT_ID = j.PROJECT_ID
)"""

PRICE = (
    "CAST(sum(CASE WHEN TRANSACTION_VALUE_AED > 0 AND ACTUAL_AREA_SQM > 0 THEN TRANSACTION_VALUE_AED END) AS DOUBLE)"
    " / (CAST(sum(CASE WHEN TRANSACTION_VALUE_AED > 0 AND ACTUAL_AREA_SQM > 0 THEN ACTUAL_AREA_SQM END) AS DOUBLE)"
    " * 10.7639104)"
)
TOTAL = "CAST(sum(TRANSACTION_VALUE_AED) AS DECIMAL(38,0))"


def member_text(attrs) -> str:
    return " || '|' || ".join(f"coalesce({a}, '∅')" for a in attrs)


def stacked_counts(columns, value_expr, value_name) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, {c} AS raw_value, {value_expr(c)} AS {value_name}, count(*) AS rows "
        f"FROM deal_staging GROUP BY {c}"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


# ---------------------------------------------------------------------------
# Cleaning rules
# ---------------------------------------------------------------------------

NORMALIZED_LABELS_SQL = stacked_counts(
    ["group_en", "procedure_en", "is_offplan_en", "is_free_hold_en", "usage_en", "area_en", "prop_type_en"],
    norm,
    "normalized",
)
DEFAULTED_LABELS_SQL = stacked_counts(["prop_sb_type_en", "project_en"], dflt, "label")
ROOM_LABELS_SQL = f"SELECT rooms_en, {rooms('rooms_en')} AS ROOM_TYPE, count(*) AS rows FROM deal_staging GROUP BY rooms_en"
PARKING_LABELS_SQL = f"SELECT parking, {parking('parking')} AS PARKING, count(*) AS rows FROM deal_staging GROUP BY parking"
CLEAN_NUMBERS_SQL = (
    "SELECT transaction_number, trim(transaction_number, ' ') AS TRANSACTION_NUMBER, count(*) AS rows "
    "FROM deal_staging GROUP BY transaction_number"
)
PARSED_DATES_SQL = (
    f"SELECT instance_date, {ts('instance_date')} AS TRANSACTION_DATE, count(*) AS rows "
    "FROM deal_staging GROUP BY instance_date"
)
PARSED_MEASURES_SQL = stacked_counts(
    ["trans_value", "procedure_area", "actual_area", "total_buyer", "total_seller"], num, "value"
)
DIMENSION_KEYS_SQL = "WITH " + items_cte() + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{DIM_SHORT[d]}' AS dimension, {member_text(attrs)} AS member, {key(attrs)} AS key "
    f"FROM (SELECT DISTINCT {', '.join(attrs)} FROM items)"
    for d, (_, attrs) in DIMS.items()
)
FINGERPRINT_COUNTS_SQL = f"SELECT {FINGERPRINT} AS SOURCE_ROW_HASH, count(*) AS staging_rows FROM deal_staging GROUP BY 1"
LINE_ITEMS_SQL = f"SELECT {LINE_ITEMS_COLUMNS_SQL} FROM deal_staging"
BLANK_PROJECT_ROWS_SQL = f"SELECT * FROM deal_staging WHERE {blank('project_en')}"
DEDUPLICATED_ITEMS_SQL = f"""WITH {items_cte()}
SELECT TRANSACTION_NUMBER, TRANSACTION_DATE, TRANSACTION_VALUE_AED, AREA_NAME, PROJECT_NAME, ROOM_TYPE, PARKING, SOURCE_ROW_HASH
FROM items QUALIFY row_number() OVER (PARTITION BY SOURCE_ROW_HASH ORDER BY TRANSACTION_NUMBER) = 1"""
AREA_LOOKUP_SQL = f"""WITH {items_cte()}, dim_area AS ({dim_select('dim_area')})
SELECT i.AREA_NAME, count(*) AS rows, bool_or(d.AREA_ID IS NOT NULL) AS matched
FROM items i LEFT JOIN dim_area d ON i.AREA_NAME = d.AREA_NAME GROUP BY i.AREA_NAME"""
COMPOSITE_LOOKUP_SQL = f"""WITH {items_cte()}, dim_property_type AS ({dim_select('dim_property_type')}),
dim_transaction_type AS ({dim_select('dim_transaction_type')})
SELECT 'property_type' AS lookup, count(*) AS rows, count(d.PROPERTY_TYPE_ID) AS matched_rows,
  count(*) - count(d.PROPERTY_TYPE_ID) AS unmatched_rows
FROM items i LEFT JOIN dim_property_type d ON i.PROPERTY_TYPE = d.PROPERTY_TYPE AND i.PROPERTY_SUBTYPE = d.PROPERTY_SUBTYPE
UNION ALL
SELECT 'transaction_type', count(*), count(d.TRANSACTION_TYPE_ID), count(*) - count(d.TRANSACTION_TYPE_ID)
FROM items i LEFT JOIN dim_transaction_type d ON i.TRANSACTION_GROUP = d.TRANSACTION_GROUP
  AND i.PROCEDURE_NAME = d.PROCEDURE_NAME AND i.IS_OFFPLAN = d.IS_OFFPLAN AND i.IS_FREEHOLD = d.IS_FREEHOLD
  AND i.USAGE_TYPE = d.USAGE_TYPE"""
NEW_FINGERPRINTS_SQL = f"""WITH {items_cte(INITIAL_ROWS, 'stored')}, {items_cte(BATCH_ROWS, 'batch')}
SELECT TRANSACTION_NUMBER, TRANSACTION_DATE, TRANSACTION_VALUE_AED, AREA_NAME, PROJECT_NAME, SOURCE_ROW_HASH
FROM batch WHERE SOURCE_ROW_HASH NOT IN (SELECT SOURCE_ROW_HASH FROM stored)
QUALIFY row_number() OVER (PARTITION BY SOURCE_ROW_HASH ORDER BY TRANSACTION_NUMBER) = 1"""
NEW_FACT_IDS_SQL = f"""WITH {items_cte(INITIAL_ROWS, 'stored')}, {items_cte(BATCH_ROWS, 'batch')},
fresh AS (SELECT DISTINCT SOURCE_ROW_HASH FROM batch WHERE SOURCE_ROW_HASH NOT IN (SELECT SOURCE_ROW_HASH FROM stored))
SELECT SOURCE_ROW_HASH, (SELECT count(DISTINCT SOURCE_ROW_HASH) FROM stored) + row_number() OVER (ORDER BY SOURCE_ROW_HASH) AS FACT_ID
FROM fresh"""

# ---------------------------------------------------------------------------
# Star build, refresh and gate
# ---------------------------------------------------------------------------


def _dim_sql(d: str) -> str:
    return f"WITH {items_cte()} {dim_select(d)}"


DIM_AREA_SQL = _dim_sql("dim_area")
DIM_PROPERTY_TYPE_SQL = _dim_sql("dim_property_type")
DIM_TRANSACTION_TYPE_SQL = _dim_sql("dim_transaction_type")
DIM_ROOMS_SQL = _dim_sql("dim_rooms")
DIM_PROJECT_SQL = _dim_sql("dim_project")
FACT_SQL = f"WITH {star_ctes()} SELECT {FACT_COLUMN_LIST} FROM fact"
MONTH_SLICE_SQL = (
    f"WITH {star_ctes()} SELECT {FACT_COLUMN_LIST} FROM fact "
    "WHERE TRANSACTION_DATE >= TIMESTAMP '2024-08-01 00:00:00' AND TRANSACTION_DATE < TIMESTAMP '2024-09-01 00:00:00'"
)
STAR_COUNTS_BODY = """
SELECT 'DIM_AREA' AS table_name, (SELECT count(*) FROM dim_area) AS row_count
UNION ALL SELECT 'DIM_PROPERTY_TYPE', (SELECT count(*) FROM dim_property_type)
UNION ALL SELECT 'DIM_TRANSACTION_TYPE', (SELECT count(*) FROM dim_transaction_type)
UNION ALL SELECT 'DIM_ROOMS', (SELECT count(*) FROM dim_rooms)
UNION ALL SELECT 'DIM_PROJECT', (SELECT count(*) FROM dim_project)
UNION ALL SELECT 'FACT_TRANSACTIONS', (SELECT count(*) FROM fact)"""
STAR_ROW_COUNTS_SQL = f"WITH {star_ctes()} {STAR_COUNTS_BODY}"


# Stored columns that are neither keys and counters (bigint) nor text.
COLUMN_TYPES = {
    "TRANSACTION_DATE": "timestamp_ntz",
    "export_date": "date",
    **dict.fromkeys(
        ["TRANSACTION_VALUE_AED", "PROCEDURE_AREA_SQM", "ACTUAL_AREA_SQM", "TOTAL_BUYERS", "TOTAL_SELLERS"], "decimal(38,0)"
    ),
}
STAGING_COLUMNS = """transaction_number instance_date group_en procedure_en is_offplan_en is_free_hold_en usage_en area_en
    prop_type_en prop_sb_type_en trans_value procedure_area actual_area rooms_en parking nearest_metro_en nearest_mall_en
    nearest_landmark_en total_buyer total_seller master_project_en project_en export_date source_file""".split()


def _dictionary() -> str:
    tables = {("RAW", "TRANSACTIONS_STAGING", "deal_staging"): STAGING_COLUMNS}
    tables |= {("DW", d.upper(), d): [k, *attrs] for d, (k, attrs) in DIMS.items()}
    tables["DW", "FACT_TRANSACTIONS", "fact"] = FACT_COLUMN_LIST.replace(",", " ").split()
    rows = [
        f"SELECT '{space}' AS namespace, '{name}' AS table_name, '{c.upper()}' AS column_name, "
        f"'{COLUMN_TYPES.get(c) or ('bigint' if c.endswith('_ID') else 'string')}' AS data_type, "
        f"count(*) AS row_count, count(*) - count({c}) AS null_count FROM {source}"
        for (space, name, source), columns in tables.items()
        for c in columns
    ]
    return f"WITH {star_ctes()}\n" + "\nUNION ALL ".join(rows)


DATA_DICTIONARY_SQL = _dictionary()


def _refresh_inserts() -> str:
    """Members and fingerprints of the batch absent from the initial build, per table."""
    stored = items_cte(INITIAL_ROWS, "stored")
    batch = items_cte(BATCH_ROWS, "batch")
    parts = []
    for d, (k, attrs) in DIMS.items():
        cols = ", ".join(attrs)
        parts.append(
            f"SELECT '{d.upper()}' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT {key(attrs)} FROM batch "
            f"EXCEPT SELECT DISTINCT {key(attrs)} FROM stored)) AS rows_inserted"
        )
    parts.append(
        "SELECT 'FACT_TRANSACTIONS', (SELECT count(*) FROM (SELECT DISTINCT SOURCE_ROW_HASH FROM batch "
        "EXCEPT SELECT DISTINCT SOURCE_ROW_HASH FROM stored))"
    )
    return f"WITH {stored}, {batch}\n" + "\nUNION ALL ".join(parts)


REFRESH_INSERTS_SQL = _refresh_inserts()

GATE_REPORT_SQL = f"""WITH {star_ctes()},
keys AS (
  SELECT (SELECT count(*) FROM (SELECT AREA_ID FROM dim_area GROUP BY 1 HAVING count(*) > 1))
       + (SELECT count(*) FROM (SELECT PROPERTY_TYPE_ID FROM dim_property_type GROUP BY 1 HAVING count(*) > 1))
       + (SELECT count(*) FROM (SELECT TRANSACTION_TYPE_ID FROM dim_transaction_type GROUP BY 1 HAVING count(*) > 1))
       + (SELECT count(*) FROM (SELECT ROOM_ID FROM dim_rooms GROUP BY 1 HAVING count(*) > 1))
       + (SELECT count(*) FROM (SELECT PROJECT_ID FROM dim_project GROUP BY 1 HAVING count(*) > 1)) AS n),
f AS (SELECT count(*) FILTER (WHERE AREA_ID IS NULL) + count(*) FILTER (WHERE PROPERTY_TYPE_ID IS NULL)
        + count(*) FILTER (WHERE TRANSACTION_TYPE_ID IS NULL) + count(*) FILTER (WHERE ROOM_ID IS NULL)
        + count(*) FILTER (WHERE PROJECT_ID IS NULL) AS nulls,
        count(*) AS fact_rows, CAST(avg(TRANSACTION_VALUE_AED) AS DOUBLE) AS avg_value FROM fact),
fp AS (SELECT count(*) AS n FROM (SELECT SOURCE_ROW_HASH FROM fact GROUP BY 1 HAVING count(*) > 1))
SELECT 'dimension_key_repeats' AS "check", CAST(n AS DOUBLE) AS observed, n = 0 AS passed FROM keys
UNION ALL SELECT 'null_foreign_keys', CAST(nulls AS DOUBLE), nulls = 0 FROM f
UNION ALL SELECT 'fingerprint_repeats', CAST(n AS DOUBLE), n = 0 FROM fp
UNION ALL SELECT 'fact_rows', CAST(fact_rows AS DOUBLE), fact_rows > 0 FROM f
UNION ALL SELECT 'average_value', avg_value, coalesce(avg_value > 0, false) FROM f"""

RECOVERED_REFRESH_SQL = f"""WITH star_counts AS (WITH {star_ctes()} {STAR_COUNTS_BODY}),
inserts AS ({REFRESH_INSERTS_SQL})
SELECT s.table_name, CASE WHEN s.table_name = 'FACT_TRANSACTIONS' THEN i.rows_inserted ELSE 0 END AS rows_inserted,
  s.row_count
FROM star_counts s JOIN inserts i USING (table_name)"""


def _merged_members(d: str) -> str:
    k, attrs = DIMS[d]
    cols = ", ".join(attrs)
    return f"""WITH {items_cte(INITIAL_ROWS, 'stored')}, {items_cte(BATCH_ROWS, 'batch')},
stored_dim AS ({dim_select(d, 'stored')}), batch_dim AS ({dim_select(d, 'batch')})
SELECT {k}, {cols} FROM batch_dim WHERE {k} NOT IN (SELECT {k} FROM stored_dim)"""


MERGED_AREAS_SQL = _merged_members("dim_area")
MERGED_PROPERTY_TYPES_SQL = _merged_members("dim_property_type")
MERGED_TRANSACTION_TYPES_SQL = _merged_members("dim_transaction_type")
MERGED_ROOMS_SQL = _merged_members("dim_rooms")
MERGED_PROJECTS_SQL = _merged_members("dim_project")

MERGED_FACT_ROWS_SQL = f"""WITH {items_cte(INITIAL_ROWS, 'stored')},
{star_ctes('deal_staging', id_start="(SELECT count(DISTINCT SOURCE_ROW_HASH) FROM stored)")}
SELECT {FACT_COLUMN_LIST} FROM (
  SELECT * EXCLUDE (FACT_ID), (SELECT count(DISTINCT SOURCE_ROW_HASH) FROM stored)
    + row_number() OVER (ORDER BY SOURCE_ROW_HASH) AS FACT_ID
  FROM fact WHERE SOURCE_ROW_HASH NOT IN (SELECT SOURCE_ROW_HASH FROM stored))"""


def _replay() -> str:
    firsts = []
    for d, (k, attrs) in DIMS.items():
        cols = ", ".join(attrs)
        firsts.append(
            f"{DIM_SHORT[d]}_first AS (SELECT f, count(*) AS n FROM (SELECT {cols}, min(export_date) AS f FROM items "
            f"GROUP BY {cols}) GROUP BY f)"
        )
    firsts.append(
        "fact_first AS (SELECT f, count(*) AS n FROM (SELECT SOURCE_ROW_HASH, min(export_date) AS f FROM items "
        "GROUP BY 1) GROUP BY f)"
    )
    names = [DIM_SHORT[d] for d in DIMS] + ["fact"]
    cols = ", ".join(f"coalesce({n}_first.n, 0) AS {n}_inserted" for n in names)
    joins = " ".join(f"LEFT JOIN {n}_first ON {n}_first.f = days.export_date" for n in names)
    return f"""WITH items AS (SELECT {LINE_ITEMS_COLUMNS_SQL}, export_date FROM deal_staging),
{', '.join(firsts)},
days AS (SELECT DISTINCT export_date FROM deal_staging),
counts AS (SELECT days.export_date, {cols} FROM days {joins})
SELECT export_date, area_inserted, property_type_inserted, transaction_type_inserted, rooms_inserted,
  project_inserted, fact_inserted, CAST(sum(fact_inserted) OVER (ORDER BY export_date) AS BIGINT) AS fact_rows
FROM counts"""


REPLAY_SQL = _replay()

DIMENSION_KEY_REPEATS_SQL = f"""WITH {star_ctes()}
SELECT count(*) AS repeated_keys FROM (
  SELECT 'a', AREA_ID FROM dim_area GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'p', PROPERTY_TYPE_ID FROM dim_property_type GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 't', TRANSACTION_TYPE_ID FROM dim_transaction_type GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'r', ROOM_ID FROM dim_rooms GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'j', PROJECT_ID FROM dim_project GROUP BY 2 HAVING count(*) > 1)"""
ORPHAN_KEYS_SQL = f"""WITH {star_ctes()}
SELECT count(*) FILTER (WHERE AREA_ID IS NULL) + count(*) FILTER (WHERE PROPERTY_TYPE_ID IS NULL)
  + count(*) FILTER (WHERE TRANSACTION_TYPE_ID IS NULL) + count(*) FILTER (WHERE ROOM_ID IS NULL)
  + count(*) FILTER (WHERE PROJECT_ID IS NULL) AS null_key_cells,
  count(*) FILTER (WHERE AREA_ID IS NULL) AS area_null,
  count(*) FILTER (WHERE PROPERTY_TYPE_ID IS NULL) AS property_type_null,
  count(*) FILTER (WHERE TRANSACTION_TYPE_ID IS NULL) AS transaction_type_null,
  count(*) FILTER (WHERE ROOM_ID IS NULL) AS room_null,
  count(*) FILTER (WHERE PROJECT_ID IS NULL) AS project_null
FROM fact"""
FINGERPRINT_REPEATS_SQL = f"""WITH {star_ctes()}
SELECT count(*) AS repeated_fingerprints FROM (SELECT SOURCE_ROW_HASH FROM fact GROUP BY 1 HAVING count(*) > 1)"""
BUSINESS_SANITY_SQL = f"""WITH {star_ctes()}
SELECT count(*) AS fact_rows, CAST(avg(TRANSACTION_VALUE_AED) AS DOUBLE) AS average_value,
  CAST(round(CAST(avg(TRANSACTION_VALUE_AED) AS DOUBLE)) AS BIGINT) AS rounded_average FROM fact"""
ROW_COUNT_RECONCILIATION_SQL = f"""SELECT count(*) AS staging_rows, count(DISTINCT {FINGERPRINT}) AS fact_rows,
  count(*) - count(DISTINCT {FINGERPRINT}) AS gap FROM deal_staging"""
DUPLICATE_LABELS_SQL = f"""WITH {star_ctes()}
""" + "\nUNION ALL\n".join(
    f"SELECT '{DIM_SHORT[d]}' AS dimension, {member_text(attrs)} AS member, count(*) AS rows FROM {d} "
    f"GROUP BY {', '.join(attrs)} HAVING count(*) > 1"
    for d, (_, attrs) in DIMS.items()
)
DANGLING_KEYS_SQL = f"""WITH {star_ctes()}
SELECT 'AREA_ID' AS key_column, count(*) FILTER (WHERE AREA_ID IS NOT NULL AND AREA_ID NOT IN (SELECT AREA_ID FROM dim_area)) AS dangling FROM fact
UNION ALL SELECT 'PROPERTY_TYPE_ID', count(*) FILTER (WHERE PROPERTY_TYPE_ID IS NOT NULL AND PROPERTY_TYPE_ID NOT IN (SELECT PROPERTY_TYPE_ID FROM dim_property_type)) FROM fact
UNION ALL SELECT 'TRANSACTION_TYPE_ID', count(*) FILTER (WHERE TRANSACTION_TYPE_ID IS NOT NULL AND TRANSACTION_TYPE_ID NOT IN (SELECT TRANSACTION_TYPE_ID FROM dim_transaction_type)) FROM fact
UNION ALL SELECT 'ROOM_ID', count(*) FILTER (WHERE ROOM_ID IS NOT NULL AND ROOM_ID NOT IN (SELECT ROOM_ID FROM dim_rooms)) FROM fact
UNION ALL SELECT 'PROJECT_ID', count(*) FILTER (WHERE PROJECT_ID IS NOT NULL AND PROJECT_ID NOT IN (SELECT PROJECT_ID FROM dim_project)) FROM fact"""
DISTINCT_MEMBERS_SQL = f"""WITH {star_ctes()}
SELECT 'area' AS dimension, count(*) AS members FROM dim_area
UNION ALL SELECT 'property_type', count(*) FROM dim_property_type
UNION ALL SELECT 'transaction_type', count(*) FROM dim_transaction_type
UNION ALL SELECT 'rooms', count(*) FROM dim_rooms
UNION ALL SELECT 'project', count(*) FROM dim_project"""

STAGING_COLUMNS = [
    "transaction_number", "instance_date", "group_en", "procedure_en", "is_offplan_en", "is_free_hold_en",
    "usage_en", "area_en", "prop_type_en", "prop_sb_type_en", "trans_value", "procedure_area", "actual_area",
    "rooms_en", "parking", "nearest_metro_en", "nearest_mall_en", "nearest_landmark_en", "total_buyer",
    "total_seller", "master_project_en", "project_en", "export_date", "source_file",
]
FINGERPRINT_CONFLICTS_SQL = f"""WITH fp AS (SELECT *, {FINGERPRINT} AS h FROM deal_staging),
conf AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS g FROM (SELECT h FROM fp GROUP BY h "
    f"HAVING count(DISTINCT coalesce(CAST({c} AS VARCHAR), chr(0))) > 1) "
    for c in STAGING_COLUMNS
) + """)
SELECT column_name, g AS groups FROM conf WHERE g > 0"""

# ---------------------------------------------------------------------------
# Profiling
# ---------------------------------------------------------------------------

ROW_COUNT_SQL = "SELECT count(*) AS rows FROM deal_staging"
NULL_RATE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS total_rows, count({c}) AS populated, "
    f"round(100 - count({c}) / count(*) * 100, 2) AS null_pct FROM deal_staging"
    for c in ("nearest_metro_en", "nearest_mall_en", "nearest_landmark_en", "master_project_en")
)
BLANK_COUNTS_SQL = (
    f"SELECT count(*) FILTER (WHERE {blank('prop_sb_type_en')}) AS blank_subtype, "
    f"count(*) FILTER (WHERE {blank('project_en')}) AS blank_project FROM deal_staging"
)
NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count FROM deal_staging"
    for c in ("group_en", "procedure_en", "is_offplan_en", "is_free_hold_en", "usage_en", "area_en")
)
ROOMS_CROSSTAB_SQL = f"""SELECT CASE WHEN {blank('rooms_en')} THEN 'True Blank' WHEN rooms_en = 'NA' THEN 'Literal NA'
  ELSE 'Populated' END AS rooms_pattern, count(*) AS total,
  count(*) FILTER (WHERE prop_type_en = 'Land') AS land_rows, count(*) FILTER (WHERE prop_type_en = 'Unit') AS unit_rows
FROM deal_staging GROUP BY 1 ORDER BY total DESC"""
REPEATED_NUMBERS_SQL = (
    "SELECT count(*) AS repeated_numbers FROM (SELECT transaction_number FROM deal_staging GROUP BY 1 HAVING count(*) > 1)"
)
SURPLUS_ROWS_SQL = (
    "SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows FROM "
    "(SELECT transaction_number, count(*) AS n FROM deal_staging GROUP BY 1)"
)
AREA_VARIANTS_SQL = (
    f"SELECT {norm('area_en')} AS AREA_NAME, count(DISTINCT area_en) AS spellings FROM deal_staging "
    "GROUP BY 1 HAVING count(DISTINCT area_en) > 1"
)
PROJECT_VARIANTS_SQL = (
    f"SELECT {dflt('project_en')} AS PROJECT_NAME, count(DISTINCT project_en) AS spellings FROM deal_staging "
    "GROUP BY 1 HAVING count(DISTINCT project_en) > 1"
)
NULL_SUMMARY_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, "
    f"round(100.0 * (count(*) - count({c})) / count(*), 2) AS null_pct FROM deal_staging"
    for c in STAGING_COLUMNS
) + ") WHERE null_count > 0\nUNION ALL\nSELECT 'TOTAL', (" + " + ".join(
    f"(SELECT count(*) - count({c}) FROM deal_staging)" for c in STAGING_COLUMNS
) + "), NULL"
LABEL_VARIANTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {norm(c)} AS normalized, count(DISTINCT {c}) AS spellings, count(*) AS rows "
    f"FROM deal_staging WHERE {c} IS NOT NULL GROUP BY 2 HAVING count(DISTINCT {c}) > 1"
    for c in (
        "group_en", "procedure_en", "is_offplan_en", "is_free_hold_en", "usage_en", "area_en", "prop_type_en",
        "prop_sb_type_en", "rooms_en", "parking", "project_en",
    )
)
STAGING_PROFILE_SQL = f"""WITH c AS (SELECT count(*) AS total_rows, count(nearest_metro_en) AS populated_metro,
  count(nearest_mall_en) AS populated_mall, count(nearest_landmark_en) AS populated_landmark,
  count(master_project_en) AS populated_master_project,
  count(*) FILTER (WHERE {blank('prop_sb_type_en')}) AS blank_subtype,
  count(*) FILTER (WHERE {blank('project_en')}) AS blank_project,
  count(*) FILTER (WHERE {blank('rooms_en')}) AS rooms_true_blank,
  count(*) FILTER (WHERE rooms_en = 'NA') AS rooms_literal_na FROM deal_staging),
g AS (SELECT transaction_number, count(*) AS n FROM deal_staging GROUP BY 1),
k AS (SELECT count(*) FILTER (WHERE n > 1) AS repeated_numbers, sum(n - 1) AS surplus_rows FROM g),
v AS (SELECT (SELECT count(*) FROM ({AREA_VARIANTS_SQL})) AS area_variants,
             (SELECT count(*) FROM ({PROJECT_VARIANTS_SQL})) AS project_variants)
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  SELECT * FROM c, k, v) UNPIVOT (value FOR metric IN (total_rows, populated_metro, populated_mall,
  populated_landmark, populated_master_project, blank_subtype, blank_project, rooms_true_blank, rooms_literal_na,
  repeated_numbers, surplus_rows, area_variants, project_variants))"""
CORRECTED_RECORDS_SQL = f"""SELECT trim(transaction_number, ' ') AS transaction_number, instance_date,
  count(DISTINCT {FINGERPRINT}) AS versions, count(DISTINCT export_date) AS batches
FROM deal_staging GROUP BY 1, 2 HAVING count(DISTINCT {FINGERPRINT}) > 1"""
LATE_ARRIVALS_SQL = f"""WITH p AS (SELECT export_date, {ts('instance_date')} AS t, {FINGERPRINT} AS h FROM deal_staging),
d AS (SELECT export_date, count(*) AS rows,
  count(*) FILTER (WHERE t IS NOT NULL AND t < CAST(export_date AS TIMESTAMP) - INTERVAL 30 DAY) AS late_rows,
  count(*) FILTER (WHERE t IS NULL) AS unparsed_dates FROM p GROUP BY 1),
f AS (SELECT first_day, count(*) AS n FROM (SELECT h, min(export_date) AS first_day FROM p GROUP BY h) GROUP BY 1)
SELECT d.export_date, rows, late_rows, unparsed_dates, coalesce(n, 0) AS new_fingerprints
FROM d LEFT JOIN f ON f.first_day = d.export_date"""

# ---------------------------------------------------------------------------
# Reporting measures
# ---------------------------------------------------------------------------

STAR_VIEW_SQL = f"""WITH {star_ctes()}, {VIEW_CTE}
SELECT * EXCLUDE (SOURCE_ROW_HASH) FROM view"""
AREA_KPIS_SQL = f"""WITH {star_ctes()}, {VIEW_CTE}
SELECT AREA_NAME, {TOTAL} AS total_value, count(*) AS line_items, count(DISTINCT TRANSACTION_NUMBER) AS transactions,
  {PRICE} AS price_per_sqft FROM view GROUP BY AREA_NAME"""
VALUE_BY_PROPERTY_TYPE_SQL = f"""WITH {star_ctes()}, {VIEW_CTE}
SELECT PROPERTY_TYPE, PROPERTY_SUBTYPE, {TOTAL} AS total_value, count(*) AS line_items FROM view GROUP BY 1, 2"""
PRICE_BY_ROOMS_SQL = f"""WITH {star_ctes()}, {VIEW_CTE}
SELECT ROOM_TYPE, {PRICE} AS price_per_sqft,
  count(*) FILTER (WHERE TRANSACTION_VALUE_AED > 0 AND ACTUAL_AREA_SQM > 0) AS eligible_rows FROM view GROUP BY 1"""
COUNTS_BY_GROUP_YEAR_SQL = f"""WITH {star_ctes()}, {VIEW_CTE}
SELECT TRANSACTION_GROUP, CAST(year(TRANSACTION_DATE) AS INTEGER) AS year, count(*) AS line_items,
  count(DISTINCT TRANSACTION_NUMBER) AS transactions FROM view GROUP BY 1, 2"""
SLICED_KPIS_SQL = f"""WITH {star_ctes()}, {VIEW_CTE}
SELECT IS_OFFPLAN, CAST(year(TRANSACTION_DATE) AS INTEGER) AS year, {TOTAL} AS total_value, {PRICE} AS price_per_sqft,
  count(*) AS line_items, count(DISTINCT TRANSACTION_NUMBER) AS transactions
FROM view WHERE USAGE_TYPE = 'RESIDENTIAL' AND IS_OFFPLAN IN ('OFF-PLAN', 'READY')
  AND year(TRANSACTION_DATE) IN (2023, 2024, 2025) GROUP BY 1, 2"""
DRILL_THROUGH_SQL = f"""WITH {star_ctes()}, {VIEW_CTE}
SELECT TRANSACTION_NUMBER, TRANSACTION_DATE, TRANSACTION_VALUE_AED, ACTUAL_AREA_SQM, PARKING, AREA_NAME,
  PROPERTY_TYPE, PROPERTY_SUBTYPE, ROOM_TYPE, PROJECT_NAME FROM view
WHERE AREA_NAME IS NOT DISTINCT FROM 'HARBOR QUARTER' AND TRANSACTION_DATE >= TIMESTAMP '2024-03-01'
  AND TRANSACTION_DATE < TIMESTAMP '2024-04-01'"""
GRANTS_CTE = f"grants AS (SELECT DISTINCT principal, {norm('area_en')} AS AREA_NAME FROM access_grants WHERE area_en IS NOT NULL)"
SECURED_ROWS_SQL = f"""WITH {star_ctes()}, {VIEW_CTE}, {GRANTS_CTE}
SELECT g.principal, v.TRANSACTION_NUMBER, v.TRANSACTION_DATE, v.TRANSACTION_VALUE_AED, v.AREA_NAME, v.SOURCE_ROW_HASH
FROM view v JOIN grants g ON v.AREA_NAME = g.AREA_NAME"""
SECURED_KPIS_SQL = f"""WITH {star_ctes()}, {VIEW_CTE}, {GRANTS_CTE},
vis AS (SELECT g.principal, v.* FROM view v JOIN grants g ON v.AREA_NAME = g.AREA_NAME),
agg AS (SELECT principal, count(DISTINCT AREA_NAME) AS areas, count(*) AS line_items,
  count(DISTINCT TRANSACTION_NUMBER) AS transactions, {TOTAL} AS total_value FROM vis GROUP BY 1)
SELECT p.principal, coalesce(areas, 0) AS areas, coalesce(line_items, 0) AS line_items,
  coalesce(transactions, 0) AS transactions, total_value
FROM (SELECT DISTINCT principal FROM access_grants) p LEFT JOIN agg USING (principal)"""


def _proper(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE list_aggregate(list_transform(string_split({x}, ' '), "
        f"lambda w: upper(w[1]) || lower(w[2:])), 'string_agg', ' ') END"
    )


DISPLAY_LABELS_SQL = f"""WITH {star_ctes()}
SELECT DISTINCT 'area' AS dimension, AREA_NAME AS label, {_proper('AREA_NAME')} AS display FROM dim_area
UNION ALL SELECT DISTINCT 'project', PROJECT_NAME, {_proper('PROJECT_NAME')} FROM dim_project"""
MONTHLY_AREA_TREND_SQL = f"""WITH {star_ctes()}, {VIEW_CTE}
SELECT AREA_NAME, CAST(date_trunc('month', TRANSACTION_DATE) AS DATE) AS month, count(*) AS line_items,
  count(DISTINCT TRANSACTION_NUMBER) AS transactions, {TOTAL} AS total_value
FROM view WHERE TRANSACTION_DATE IS NOT NULL GROUP BY 1, 2"""
TOP_PROJECTS_SQL = f"""WITH {star_ctes()}, {VIEW_CTE},
p AS (SELECT PROJECT_NAME, {TOTAL} AS total_value, count(*) AS line_items FROM view
      WHERE PROJECT_NAME IS NOT NULL AND PROJECT_NAME <> 'NOT SPECIFIED' GROUP BY 1 HAVING sum(TRANSACTION_VALUE_AED) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, PROJECT_NAME) AS INTEGER) AS rank, PROJECT_NAME, total_value, line_items
FROM p ORDER BY total_value DESC, PROJECT_NAME LIMIT 10"""
MULTI_LINE_SQL = f"""WITH {star_ctes()}
SELECT TRANSACTION_NUMBER, count(*) AS line_items, {TOTAL} AS total_value, count(DISTINCT AREA_ID) AS areas
FROM fact WHERE TRANSACTION_NUMBER IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

# ---------------------------------------------------------------------------
# Landing table
# ---------------------------------------------------------------------------

LATEST_LANDING_SQL = """SELECT transaction_number, instance_date, area_en, trans_value, rooms_en, parking FROM landing_rows
ORDER BY instance_date DESC NULLS FIRST, transaction_number NULLS FIRST, area_en NULLS FIRST,
  trans_value NULLS FIRST, rooms_en NULLS FIRST, parking NULLS FIRST LIMIT 5"""
LANDING_COLUMNS = STAGING_COLUMNS[:22] + ["loaded_at"]
LANDING_NULL_SUMMARY_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, "
    f"round(100.0 * (count(*) - count({c})) / count(*), 2) AS null_pct FROM landing_rows"
    for c in LANDING_COLUMNS
) + ") WHERE null_count > 0\nUNION ALL\nSELECT 'TOTAL', (" + " + ".join(
    f"(SELECT count(*) - count({c}) FROM landing_rows)" for c in LANDING_COLUMNS
) + "), NULL"
LANDING_REPEATS_SQL = f"""SELECT transaction_number, instance_date, trans_value, count(*) AS copies,
  min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM landing_rows GROUP BY {', '.join(STAGING_COLUMNS[:22])} HAVING count(*) > 1"""

# Price bands: lower edges in AED per square foot, the last band open-ended.
BAND_EDGES_SQL = "[0.0, 500.0, 1000.0, 1500.0, 2000.0, 3000.0]"
PRICE_BANDS_SQL = f"""WITH {star_ctes()}, {VIEW_CTE},
priced AS (
  SELECT AREA_NAME, CAST(TRANSACTION_VALUE_AED AS DOUBLE) / (CAST(ACTUAL_AREA_SQM AS DOUBLE) * 10.7639104) AS price
  FROM view WHERE TRANSACTION_VALUE_AED > 0 AND ACTUAL_AREA_SQM > 0
),
banded AS (
  SELECT AREA_NAME, list_max(list_filter({BAND_EDGES_SQL}, lambda e: e <= price)) AS band_from FROM priced
)
SELECT AREA_NAME, band_from, list_min(list_filter({BAND_EDGES_SQL}, lambda e: e > band_from)) AS band_to,
  count(*) AS line_items, count(*) / sum(count(*)) OVER (PARTITION BY AREA_NAME) AS share
FROM banded GROUP BY AREA_NAME, band_from"""

LOAD_HISTORY_SQL = f"""WITH per_day AS (
  SELECT transaction_number, instance_date, CAST(loaded_at AS DATE) AS load_date,
    min(CAST(loaded_at AS DATE)) OVER (PARTITION BY {', '.join(STAGING_COLUMNS[:22])}) AS first_day
  FROM landing_rows
)
SELECT load_date, count(*) AS rows_appended, count(DISTINCT transaction_number) AS transactions,
  count(*) FILTER (WHERE load_date > first_day) AS repeated_rows,
  min(instance_date) AS first_instance, max(instance_date) AS last_instance
FROM per_day GROUP BY load_date"""

# ---------------------------------------------------------------------------
# History
# ---------------------------------------------------------------------------

TRACKED_METRO_SQL = f"""WITH all_rows AS (
  SELECT {FINGERPRINT} AS h, {norm('nearest_metro_en')} AS metro, export_date < {BATCH_START} AS early FROM deal_staging),
per_row AS (SELECT h, bool_or(early) AS stored_before, min(metro) AS metro FROM all_rows GROUP BY h)
SELECT stored_before, CASE WHEN NOT stored_before THEN metro END AS NEAREST_METRO, count(*) AS line_items FROM per_row GROUP BY 1, 2"""

RESTATED_MONTHS_SQL = f"""WITH {items_cte("deal_staging")}, dated AS (
  SELECT {FINGERPRINT} AS h, min(export_date) AS known FROM deal_staging GROUP BY 1),
known AS (
  SELECT DISTINCT i.SOURCE_ROW_HASH, i.TRANSACTION_NUMBER, i.TRANSACTION_VALUE_AED,
    CAST(date_trunc('month', i.TRANSACTION_DATE) AS DATE) AS tm, CAST(date_trunc('month', d.known) AS DATE) AS km
  FROM items i JOIN dated d ON d.h = i.SOURCE_ROW_HASH WHERE i.TRANSACTION_DATE IS NOT NULL),
pairs AS (SELECT tm, km, count(*) AS fresh FROM known GROUP BY 1, 2)
SELECT p.tm AS transaction_month, p.km AS known_month, any_value(p.fresh) AS new_line_items,
  count(*) FILTER (WHERE k.km <= p.km) AS line_items,
  count(DISTINCT k.TRANSACTION_NUMBER) FILTER (WHERE k.km <= p.km) AS transactions,
  CAST(sum(k.TRANSACTION_VALUE_AED) FILTER (WHERE k.km <= p.km) AS DECIMAL(38,0)) AS total_value,
  count(*) FILTER (WHERE k.km <= p.km) / count(*) AS completeness
FROM pairs p JOIN known k ON k.tm = p.tm GROUP BY p.tm, p.km"""

PERIOD_COMPARISON_SQL = f"""WITH {star_ctes()}, {VIEW_CTE},
dated AS (SELECT *, CAST(date_trunc('month', TRANSACTION_DATE) AS DATE) AS month FROM view WHERE TRANSACTION_DATE IS NOT NULL),
months AS (SELECT AREA_NAME, month, {TOTAL} AS total_value FROM dated GROUP BY ALL),
ranges AS (
  SELECT m.AREA_NAME, m.month,
    (SELECT {TOTAL} FROM dated d WHERE d.AREA_NAME IS NOT DISTINCT FROM m.AREA_NAME
       AND d.month BETWEEN date_trunc('year', m.month) AND m.month) AS value_ytd,
    (SELECT {TOTAL} FROM dated d WHERE d.AREA_NAME IS NOT DISTINCT FROM m.AREA_NAME
       AND d.month = m.month - INTERVAL 1 YEAR) AS value_year_ago,
    (SELECT {PRICE} FROM dated d WHERE d.AREA_NAME IS NOT DISTINCT FROM m.AREA_NAME
       AND d.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month) AS price_per_sqft_12m
  FROM months m)
SELECT m.AREA_NAME, m.month, total_value, value_ytd, value_year_ago,
  (CAST(total_value AS DOUBLE) - CAST(value_year_ago AS DOUBLE)) / nullif(CAST(value_year_ago AS DOUBLE), 0) AS yoy_growth, price_per_sqft_12m
FROM months m JOIN ranges r ON m.month = r.month AND m.AREA_NAME IS NOT DISTINCT FROM r.AREA_NAME"""

MISSING_AREAS_SQL = f"""WITH items AS (SELECT {LINE_ITEMS_COLUMNS_SQL}, export_date, source_file FROM deal_staging),
areas AS (
  SELECT PROJECT_NAME, count(DISTINCT AREA_NAME) AS n, min(AREA_NAME) AS area FROM items
  WHERE trim(coalesce(AREA_NAME, ''), ' ') <> '' AND PROJECT_NAME <> 'NOT SPECIFIED' GROUP BY 1),
firsts AS (
  SELECT * FROM items WHERE trim(coalesce(AREA_NAME, ''), ' ') = ''
  QUALIFY row_number() OVER (PARTITION BY SOURCE_ROW_HASH ORDER BY export_date, source_file) = 1)
SELECT f.TRANSACTION_NUMBER, f.TRANSACTION_DATE, f.PROJECT_NAME, f.AREA_NAME IS NULL AS fails_gate, f.export_date AS first_export,
  f.source_file, coalesce(a.n, 0) AS candidate_areas, CASE WHEN a.n = 1 THEN a.area END AS proposed_area
FROM firsts f LEFT JOIN areas a USING (PROJECT_NAME)"""
