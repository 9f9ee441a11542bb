"""DuckDB statements that state what each query returns, over the project tables registered as views
under their own names (reg_export, zone_fixes, mgmt_types, zone_names, fishery_plans).

They are written from the rules of each query, independently of the Spark plans, and serve as the
reference the tests compare the Spark results with.
"""

from __future__ import annotations

from tidemark.schema import DATE_COLUMNS, EXPORT_COLUMNS, HISTORY_COLUMNS, PART_COLUMNS, TEXT_COLUMNS

_Q = "'"
_WHOLE = r"'^\s*[+-]?[0-9]+(\.0+)?\s*$'"
_DAYS = "['MONDAY', 'TUESDAY', 'WEDNESDAY', 'THURSDAY', 'FRIDAY', 'SATURDAY', 'SUNDAY']"
_RECURRING = "('SEASONAL', 'WEEKLY RECURRING', 'MONTHLY RECURRING', 'DAILY')"


def _part_ok(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ('', 'NA') OR regexp_matches({c}, {_WHOLE}))"


def _nullify(expr: str) -> str:
    return f"CASE WHEN ({expr}) IN ('', 'NA') THEN NULL ELSE ({expr}) END"


def _clean_select(source: str) -> str:
    """Cleaned rows of export relation `source`."""
    cols = []
    for c in EXPORT_COLUMNS:
        raw = f"s.{c}"
        if c == "zone":
            cols.append(f"{_nullify('CASE WHEN f.regulation_id IS NOT NULL THEN f.zone ELSE s.zone END')} AS zone")
        elif c == "species_itis":
            cols.append(f"{_nullify(f'replace(replace(replace({raw}, {_Q}=\"{_Q}, {_Q}{_Q}), {_Q}\"{_Q}, {_Q}{_Q}), chr(9), {_Q}{_Q})')} AS species_itis")
        elif c == "fr_citation":
            cols.append(f"{_nullify(f'regexp_replace({raw}, {_Q} [AB]{_Q}, {_Q}{_Q})')} AS fr_citation")
        elif c in TEXT_COLUMNS:
            cols.append(f"{_nullify(raw)} AS {c}")
        elif c in DATE_COLUMNS:
            cols.append(f"CAST(try_strptime(regexp_extract({raw}, '^([0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}})', 1), "
                        f"'%m/%d/%Y') AS DATE) AS {c}")
        elif c in PART_COLUMNS:
            cols.append(f"CASE WHEN regexp_matches({raw}, {_WHOLE}) THEN "
                        f"CAST(regexp_extract({raw}, '^\\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS {c}")
        else:
            cols.append(f"{raw} AS {c}")
    valid = " AND ".join(_part_ok(f"s.{c}") for c in PART_COLUMNS)
    return f"""
SELECT {', '.join(cols)}
FROM {source} s
LEFT JOIN (
  SELECT regulation_id, zone FROM (
    SELECT regulation_id, zone,
           row_number() OVER (PARTITION BY regulation_id ORDER BY fixed_at DESC, zone DESC) AS rn
    FROM zone_fixes) WHERE rn = 1
) f ON s.regulation_id = f.regulation_id
WHERE {valid}
"""


def _current_select(source: str = "reg_export", where: str = "TRUE") -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in EXPORT_COLUMNS if c not in ("last_modified", "exported_at"))
    return f"""
SELECT {', '.join(EXPORT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY regulation_id
            ORDER BY last_modified DESC NULLS LAST, exported_at DESC NULLS LAST, {order}) AS rn
  FROM {source} WHERE regulation_id IS NOT NULL AND {where}
) WHERE rn = 1
"""


CLEAN_EXPORT_SQL = _clean_select("reg_export")
CURRENT_REGULATIONS_SQL = _current_select()
EXPORT_AS_OF_SQL = _current_select(where="exported_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00'")

_DERIVED = f"""
SELECT c.*,
  CASE WHEN contains(management_type, 'ADJUSTMENT') THEN 1
       WHEN management_category = 'TEMPORAL CONTROLS' AND month(ineffective_date) = 12
            AND day(ineffective_date) = 31 THEN 0
       WHEN management_type = 'REOPENING' AND ineffective_date IS NOT NULL THEN 1 ELSE 0 END AS adjustment,
  CASE WHEN management_type = 'REOPENING' THEN 'CLOSURE'
       ELSE regexp_replace(management_type, ' ADJUSTMENT', '') END AS management_type_use,
  CASE WHEN management_type = 'CLOSURE' THEN 'CLOSE' WHEN management_type = 'REOPENING' THEN 'OPEN'
       ELSE value END AS value_use,
  coalesce(management_status, 'ONCE') AS management_status_use,
  CASE WHEN coalesce(management_status, 'ONCE') = 'ONCE' THEN 'SIMPLE'
       WHEN management_status IN {_RECURRING} THEN 'RECURRING' ELSE 'COMPLEX' END AS status_type,
  CASE WHEN list_contains({_DAYS}, start_day_of_week) THEN start_day_of_week END AS start_weekday,
  CASE WHEN list_contains({_DAYS}, end_day_of_week) THEN end_day_of_week END AS end_weekday,
  start_time IS NOT DISTINCT FROM '11:59:00 PM' AS late,
  end_time IS NOT DISTINCT FROM '12:01:00 AM' AS early,
  CASE WHEN (management_status IS NULL OR management_status = 'ONCE') AND start_day IS NOT NULL
            AND start_month IS NOT NULL AND start_year IS NOT NULL
       THEN try(make_date(start_year, start_month, start_day)) ELSE effective_date END AS s0,
  CASE WHEN (management_status IS NULL OR management_status = 'ONCE') AND end_day IS NOT NULL
            AND end_month IS NOT NULL AND end_year IS NOT NULL
       THEN CASE WHEN try(make_date(end_year, end_month, end_day)) > ineffective_date THEN ineffective_date
                 ELSE try(make_date(end_year, end_month, end_day)) END
       ELSE ineffective_date END AS e0,
  CASE WHEN fr_citation IS NULL THEN NULL ELSE split_part(fr_citation, ' FR', 1) END AS vol_text,
  CASE WHEN contains(fr_citation, 'FR ') THEN regexp_extract(fr_citation, '(?s)^.*FR (.*)$', 1)
       ELSE fr_citation END AS page_text
FROM history_input c
"""

_NUMBER = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$'"

_DATED = f"""
SELECT d.*,
  CAST(CASE WHEN s0 < effective_date THEN effective_date ELSE s0 END + CASE WHEN late THEN 1 ELSE 0 END AS DATE)
    AS start_date,
  CAST(e0 - CASE WHEN early THEN 1 ELSE 0 END AS DATE) AS end_date,
  CASE WHEN regexp_matches(vol_text, {_NUMBER}) THEN CAST(trim(vol_text) AS DOUBLE) END AS vol,
  CASE WHEN regexp_matches(page_text, {_NUMBER}) THEN CAST(trim(page_text) AS DOUBLE) END AS page
FROM derived d
"""

_EXPANDED = f"""
SELECT x.*,
  CASE WHEN effective_date = ineffective_date THEN 1 ELSE 0 END AS reg_removed,
  CASE WHEN status_type = 'SIMPLE' AND value_use IS NULL THEN 1 ELSE 0 END AS general,
  CASE WHEN status_type = 'COMPLEX' THEN 1 ELSE 0 END AS complex,
  CAST(start_day + CASE WHEN late THEN 1 ELSE 0 END AS INTEGER) AS start_day_use,
  CASE WHEN start_time <> '11:59:00 PM' THEN start_time END AS start_time_use,
  CASE WHEN start_weekday IS NULL THEN NULL ELSE
    {_DAYS}[((list_position({_DAYS}, start_weekday) - 1 + CASE WHEN late THEN 1 ELSE 0 END) % 7 + 7) % 7 + 1]
  END AS start_day_of_week_use,
  CAST(CASE WHEN early AND end_date IS NOT NULL THEN day(end_date) ELSE end_day END AS INTEGER) AS end_day_use,
  CAST(CASE WHEN early AND end_date IS NOT NULL THEN month(end_date) ELSE end_month END AS INTEGER) AS end_month_use,
  CAST(CASE WHEN early AND end_month = 1 AND end_day = 1 THEN end_year - 1 ELSE end_year END AS INTEGER)
    AS end_year_use,
  CASE WHEN early AND management_status IN {_RECURRING} AND end_day = 1 THEN end_time
       WHEN end_time NOT IN ('12:01:00 AM', '11:59:00 PM') THEN end_time END AS end_time_use,
  CASE WHEN end_weekday IS NULL THEN NULL ELSE
    {_DAYS}[((list_position({_DAYS}, end_weekday) - 1 - CASE WHEN early AND end_day <> 1 THEN 1 ELSE 0 END) % 7 + 7)
            % 7 + 1]
  END AS end_day_of_week_use,
  unnest(CASE WHEN management_category IS NOT NULL AND management_category <> 'CATCH LIMITS' AND sector = 'ALL'
              THEN ['RECREATIONAL', 'COMMERCIAL']
              WHEN sector IS NULL THEN [NULL]
              ELSE regexp_split_to_array(sector, '[^\\p{{L}}\\p{{Nd}}.]+') END) AS sector_use
FROM dated x
"""

_SPECIES = """
SELECT e.*, e.common_name AS o_common_name, e.species_aggregate AS o_species_aggregate,
       e.species_group AS o_species_group, 'COMMON_NAME' AS spp_type, e.common_name AS spp_name
FROM expanded e WHERE e.common_name IS NOT NULL
UNION ALL
SELECT e.*, e.common_name, e.species_aggregate, e.species_group, 'SPECIES_AGGREGATE', e.species_aggregate
FROM expanded e WHERE e.species_aggregate IS NOT NULL
UNION ALL
SELECT e.*, e.common_name, e.species_aggregate, e.species_group, 'SPECIES_GROUP', e.species_group
FROM expanded e WHERE e.species_group IS NOT NULL
"""

_TYPE_LOOKUP = """
SELECT CASE WHEN management_type = 'NA' THEN NULL ELSE management_type END AS type_key,
       CASE WHEN detailed = 'NA' THEN NULL ELSE detailed END AS detailed
FROM mgmt_types
"""

_ZONE_LOOKUP = """
SELECT z AS zone_key, CASE WHEN n = '' THEN z ELSE n END AS zone_use FROM (
  SELECT CASE WHEN zone = 'NA' THEN NULL ELSE zone END AS z,
         CASE WHEN new_zone_name = 'NA' THEN NULL ELSE new_zone_name END AS n
  FROM zone_names)
"""

_HISTORY_COLUMN_EXPR = {"value": "value_use AS value", "start_day_of_week": "start_weekday AS start_day_of_week",
                        "end_day_of_week": "end_weekday AS end_day_of_week"}


def _history_select(history_input: str) -> str:
    """History rows from the cleaned rows of CTE body `history_input`."""
    cols = ", ".join(_HISTORY_COLUMN_EXPR.get(c, c) for c in HISTORY_COLUMNS)
    return f"""
WITH history_input AS ({history_input}),
derived AS ({_DERIVED}),
dated AS ({_DATED}),
expanded AS ({_EXPANDED}),
species AS ({_SPECIES}),
type_lookup AS ({_TYPE_LOOKUP}),
zone_lookup AS ({_ZONE_LOOKUP})
SELECT {cols}
FROM species s
LEFT JOIN type_lookup t ON s.management_type IS NOT DISTINCT FROM t.type_key
LEFT JOIN zone_lookup z ON s.zone IS NOT DISTINCT FROM z.zone_key
"""


BUILD_HISTORY_SQL = _history_select(CLEAN_EXPORT_SQL)
CURRENT_HISTORY_SQL = _history_select(_clean_select(f"({CURRENT_REGULATIONS_SQL})"))


def _over(body: str, relation: str, sql: str) -> str:
    return f"WITH {relation} AS ({body})\n{sql}"


def _on_clean(sql: str) -> str:
    return _over(CLEAN_EXPORT_SQL, "clean", sql)


def _on_current(sql: str) -> str:
    return _over(CURRENT_HISTORY_SQL, "h", sql)


def _on_built(sql: str) -> str:
    return _over(BUILD_HISTORY_SQL, "h", sql)


VALIDATE_EXPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT regulation_id, source_file, last_modified, '{c}' AS \"column\", {c} AS raw_value "
    f"FROM reg_export WHERE NOT {_part_ok(c)}"
    for c in PART_COLUMNS
)

_SHARES = """
SELECT fmp, sector_use, management_category, nrecs, tot, nrecs / tot AS perc,
  CASE WHEN r10 % 10 = 0 THEN CAST(r10 // 10 AS VARCHAR)
       ELSE CAST(r10 // 10 AS VARCHAR) || '.' || CAST(r10 % 10 AS VARCHAR) END || '%' AS labels
FROM (
  SELECT *, CASE WHEN 2 * rem > tot OR (2 * rem = tot AND q % 2 = 1) THEN q + 1 ELSE q END AS r10
  FROM (
    SELECT *, (1000 * nrecs) // tot AS q, (1000 * nrecs) % tot AS rem
    FROM (
      SELECT *, CAST(sum(nrecs) OVER (PARTITION BY fmp, sector_use) AS BIGINT) AS tot
      FROM (SELECT fmp, sector_use, management_category, count(DISTINCT {'id': regulation_id}) AS nrecs
            FROM h GROUP BY ALL))))
"""

CATEGORY_SHARES_SQL = _on_built(_SHARES)
CATEGORY_SHARES_FOR_PLAN_SQL = _on_built(
    f"SELECT * FROM ({_SHARES}) WHERE fmp = 'REEF FISH RESOURCES OF THE SOUTHERN SHELF'")
PIE_SLICES_SQL = _on_built(f"""
SELECT fmp, sector_use, management_category, nrecs, tot, perc, labels,
       (cum - nrecs) / tot AS y_min, (cum - nrecs / 2) / tot AS y_mid, cum / tot AS y_max
FROM (SELECT *, sum(nrecs) OVER (PARTITION BY fmp, sector_use ORDER BY management_category DESC NULLS FIRST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM ({_SHARES}))
""")

EXPAND_SECTORS_SQL = _on_clean("""
SELECT sector, management_category, unnest(
  CASE WHEN management_category IS NOT NULL AND management_category <> 'CATCH LIMITS' AND sector = 'ALL'
       THEN ['RECREATIONAL', 'COMMERCIAL'] WHEN sector IS NULL THEN [NULL]
       ELSE regexp_split_to_array(sector, '[^\\p{L}\\p{Nd}.]+') END) AS sector_use
FROM (SELECT DISTINCT sector, management_category FROM clean)
""")

UNPIVOT_SPECIES_SQL = _on_clean("""
SELECT regulation_id, source_file, last_modified, common_name AS o_common_name,
       species_aggregate AS o_species_aggregate, species_group AS o_species_group, spp_type, spp_name
FROM (
  SELECT *, 'COMMON_NAME' AS spp_type, common_name AS spp_name FROM clean WHERE common_name IS NOT NULL
  UNION ALL
  SELECT *, 'SPECIES_AGGREGATE', species_aggregate FROM clean WHERE species_aggregate IS NOT NULL
  UNION ALL
  SELECT *, 'SPECIES_GROUP', species_group FROM clean WHERE species_group IS NOT NULL)
""")

JOIN_TYPE_DETAIL_SQL = _on_clean(f"""
SELECT t.management_type, l.detailed
FROM (SELECT DISTINCT management_type FROM clean) t
LEFT JOIN ({_TYPE_LOOKUP}) l ON t.management_type IS NOT DISTINCT FROM l.type_key
""")

RESOLVE_ZONES_SQL = _on_clean(f"""
SELECT t.zone, l.zone_use
FROM (SELECT DISTINCT zone FROM clean) t
LEFT JOIN ({_ZONE_LOOKUP}) l ON t.zone IS NOT DISTINCT FROM l.zone_key
""")

SPLIT_CITATION_SQL = _on_clean(f"""
SELECT fr_citation,
  CASE WHEN regexp_matches(v, {_NUMBER}) THEN CAST(trim(v) AS DOUBLE) END AS vol,
  CASE WHEN regexp_matches(p, {_NUMBER}) THEN CAST(trim(p) AS DOUBLE) END AS page
FROM (SELECT fr_citation, split_part(fr_citation, ' FR', 1) AS v,
             CASE WHEN contains(fr_citation, 'FR ') THEN regexp_extract(fr_citation, '(?s)^.*FR (.*)$', 1)
                  ELSE fr_citation END AS p
      FROM (SELECT DISTINCT fr_citation FROM clean))
""")

CLASSIFY_RULES_SQL = _over(
    f"SELECT DISTINCT management_category, management_type, management_status, value, effective_date, "
    f"ineffective_date, NULL::VARCHAR AS start_day_of_week, NULL::VARCHAR AS end_day_of_week, "
    f"NULL::VARCHAR AS start_time, NULL::VARCHAR AS end_time, NULL::INT AS start_day, NULL::INT AS start_month, "
    f"NULL::INT AS start_year, NULL::INT AS end_day, NULL::INT AS end_month, NULL::INT AS end_year, "
    f"NULL::VARCHAR AS fr_citation FROM ({CLEAN_EXPORT_SQL})",
    "history_input",
    f"""
, derived AS ({_DERIVED})
SELECT management_category, management_type, management_status, value, effective_date, ineffective_date,
  adjustment, management_type_use, value_use, management_status_use, status_type,
  CASE WHEN effective_date = ineffective_date THEN 1 ELSE 0 END AS reg_removed,
  CASE WHEN status_type = 'SIMPLE' AND value_use IS NULL THEN 1 ELSE 0 END AS general,
  CASE WHEN status_type = 'COMPLEX' THEN 1 ELSE 0 END AS complex
FROM derived
""")

VERSION_COUNTS_SQL = """
SELECT regulation_id, count(DISTINCT last_modified) AS versions, count(*) AS deliveries,
       count(DISTINCT source_file) AS files, min(last_modified) AS first_saved, max(last_modified) AS last_saved
FROM reg_export WHERE regulation_id IS NOT NULL GROUP BY regulation_id
"""

MOST_EDITED_REGULATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY versions DESC, regulation_id) AS INTEGER) AS rank, regulation_id, versions
FROM (SELECT regulation_id, count(DISTINCT last_modified) AS versions FROM reg_export
      WHERE regulation_id IS NOT NULL GROUP BY regulation_id)
QUALIFY rank <= 100
"""

_ALL = ", ".join(EXPORT_COLUMNS)

DUPLICATE_ROWS_SQL = f"""
SELECT regulation_id, source_file, last_modified, count(*) AS copies
FROM reg_export GROUP BY {_ALL} HAVING count(*) > 1
"""

EXPORT_BATCH_SUMMARY_SQL = f"""
WITH f AS (SELECT source_file, max(exported_at) AS exported_at, count(*) AS rows,
                  count(*) FILTER (WHERE regulation_id IS NULL) AS null_ids FROM reg_export GROUP BY source_file),
d AS (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT {_ALL} FROM reg_export)
      GROUP BY source_file),
ids AS (SELECT DISTINCT source_file, exported_at, regulation_id FROM reg_export WHERE regulation_id IS NOT NULL),
firsts AS (SELECT regulation_id, min(exported_at) AS first_at FROM ids GROUP BY regulation_id),
n AS (SELECT i.source_file, count(*) AS distinct_ids,
             count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ids j WHERE j.regulation_id = i.regulation_id
                                                AND j.exported_at < i.exported_at)) AS new_ids
      FROM ids i GROUP BY i.source_file)
SELECT f.source_file, f.exported_at, f.rows, f.rows - d.distinct_rows AS repeated_rows, f.null_ids,
       coalesce(n.distinct_ids, 0) AS distinct_ids, coalesce(n.new_ids, 0) AS new_ids,
       coalesce(n.distinct_ids, 0) - coalesce(n.new_ids, 0) AS seen_ids
FROM f JOIN d USING (source_file) LEFT JOIN n USING (source_file)
"""

_FIELDS = ["value", "management_status", "ineffective_date", "zone", "end_day", "end_month", "end_year",
           "end_time", "notes"]

FIELD_CHANGES_SQL = "WITH v AS (SELECT *, row_number() OVER (PARTITION BY regulation_id ORDER BY last_modified, " \
    "exported_at NULLS FIRST, " + ", ".join(f"{c} NULLS FIRST" for c in _FIELDS) + \
    ") AS n FROM (SELECT DISTINCT regulation_id, last_modified, exported_at, " + ", ".join(_FIELDS) + \
    " FROM reg_export WHERE regulation_id IS NOT NULL AND last_modified IS NOT NULL))\n" + \
    "\nUNION ALL\n".join(
        f"SELECT b.regulation_id, b.last_modified, '{f}' AS \"column\", a.{f} AS old_value, b.{f} AS new_value "
        f"FROM v a JOIN v b ON a.regulation_id = b.regulation_id AND b.n = a.n + 1 "
        f"WHERE a.{f} IS DISTINCT FROM b.{f}"
        for f in _FIELDS)

EDIT_SESSIONS_SQL = """
SELECT regulation_id, min(last_modified) AS session_start, max(last_modified) AS session_end, count(*) AS saves
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(last_modified) - epoch_us(prev) > 604800000000
                         THEN 1 ELSE 0 END) OVER (PARTITION BY regulation_id ORDER BY last_modified) AS s
      FROM (SELECT regulation_id, last_modified,
                   lag(last_modified) OVER (PARTITION BY regulation_id ORDER BY last_modified) AS prev
            FROM (SELECT DISTINCT regulation_id, last_modified FROM reg_export
                  WHERE regulation_id IS NOT NULL AND last_modified IS NOT NULL)))
GROUP BY regulation_id, s
"""

HISTORY_DIFF_SQL = f"""
WITH cur AS ({CURRENT_REGULATIONS_SQL}), past AS ({EXPORT_AS_OF_SQL})
SELECT cur.fmp,
  count(*) FILTER (WHERE past.regulation_id IS NULL) AS added,
  count(*) FILTER (WHERE past.regulation_id IS NOT NULL AND cur.last_modified IS DISTINCT FROM past.last_modified)
    AS changed,
  count(*) FILTER (WHERE past.regulation_id IS NOT NULL AND cur.last_modified IS NOT DISTINCT FROM past.last_modified)
    AS unchanged
FROM cur LEFT JOIN past USING (regulation_id) GROUP BY cur.fmp
"""

ZONE_FIX_AUDIT_SQL = f"""
WITH cur AS ({CURRENT_REGULATIONS_SQL}),
fx AS (SELECT regulation_id, count(*) AS fixes,
              arg_max(zone, (fixed_at, zone)) AS applied_zone FROM zone_fixes GROUP BY regulation_id)
SELECT fx.regulation_id, fx.fixes, fx.applied_zone, cur.zone AS exported_zone,
       cur.regulation_id IS NOT NULL AS in_export,
       cur.regulation_id IS NOT NULL AND cur.zone IS DISTINCT FROM fx.applied_zone AS changed
FROM fx LEFT JOIN cur USING (regulation_id)
"""


def _unknown(column: str, table: str) -> str:
    return _on_clean(f"""
SELECT {column}, count(*) AS rows, count(DISTINCT regulation_id) AS regulations
FROM clean WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {table} WHERE {column} IS NOT NULL)
GROUP BY {column}
""")


UNKNOWN_TYPES_SQL = _unknown("management_type", "mgmt_types")
UNKNOWN_ZONES_SQL = _unknown("zone", "zone_names")
UNKNOWN_PLANS_SQL = _unknown("fmp", "fishery_plans")

FIELD_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) AS rows, count(*) - count({c}) AS nulls, "
    + (f"count(*) FILTER (WHERE {c} = '') AS blanks, count(*) FILTER (WHERE {c} = 'NA') AS na_texts, "
       if c not in ("regulation_id", "cluster", "last_modified", "exported_at") else "0 AS blanks, 0 AS na_texts, ")
    + f"count(DISTINCT {c}) AS distinct_values FROM reg_export"
    for c in EXPORT_COLUMNS
)

BAD_DATE_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {c} AS text, count(*) AS rows FROM reg_export "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ('', 'NA') AND try_strptime(regexp_extract({c}, "
    f"'^([0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}})', 1), '%m/%d/%Y') IS NULL GROUP BY {c}"
    for c in DATE_COLUMNS
)

END_BEFORE_START_SQL = _on_current("""
SELECT DISTINCT regulation_id, fmp, start_date, end_date FROM h
WHERE regulation_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL AND end_date < start_date
""")

SPECIES_CODE_CONFLICTS_SQL = _on_clean("""
SELECT species_itis, list_sort(list(DISTINCT common_name)) AS names, count(*) AS rows
FROM clean WHERE species_itis IS NOT NULL AND common_name IS NOT NULL
GROUP BY species_itis HAVING count(DISTINCT common_name) >= 2
""")

CATEGORY_TYPE_MISMATCH_SQL = _on_clean("""
SELECT management_type, management_category, count(*) AS rows, count(DISTINCT regulation_id) AS regulations
FROM clean c
WHERE management_category IS NOT NULL AND management_type IS NOT NULL
  AND EXISTS (SELECT 1 FROM mgmt_types m WHERE m.management_type = c.management_type)
  AND NOT EXISTS (SELECT 1 FROM mgmt_types m WHERE m.management_type = c.management_type
                  AND upper(m.management_category) = c.management_category)
GROUP BY management_type, management_category
""")

SECTOR_TOKEN_AUDIT_SQL = _on_clean("""
SELECT token, count(*) AS rows, count(DISTINCT regulation_id) AS regulations FROM (
  SELECT DISTINCT rid, regulation_id, token FROM (
    SELECT row_number() OVER () AS rid, regulation_id, unnest(
      CASE WHEN management_category IS NOT NULL AND management_category <> 'CATCH LIMITS' AND sector = 'ALL'
           THEN ['RECREATIONAL', 'COMMERCIAL']
           ELSE regexp_split_to_array(sector, '[^\\p{L}\\p{Nd}.]+') END) AS token
    FROM clean WHERE sector IS NOT NULL))
WHERE token NOT IN ('RECREATIONAL', 'COMMERCIAL', 'ALL')
GROUP BY token
""")

IMPOSSIBLE_PART_DATES_SQL = _on_clean("""
SELECT fmp, side, count(*) AS rows, count(DISTINCT regulation_id) AS regulations FROM (
  SELECT fmp, regulation_id, 'start' AS side FROM clean
  WHERE (management_status IS NULL OR management_status = 'ONCE') AND start_day IS NOT NULL
    AND start_month IS NOT NULL AND start_year IS NOT NULL AND try(make_date(start_year, start_month, start_day)) IS NULL
  UNION ALL
  SELECT fmp, regulation_id, 'end' FROM clean
  WHERE (management_status IS NULL OR management_status = 'ONCE') AND end_day IS NOT NULL
    AND end_month IS NOT NULL AND end_year IS NOT NULL AND try(make_date(end_year, end_month, end_day)) IS NULL)
GROUP BY fmp, side
""")

REGULATIONS_PER_YEAR_SQL = _on_current("""
SELECT fmp, year, new_regulations,
       CAST(sum(new_regulations) OVER (PARTITION BY fmp ORDER BY year) AS BIGINT) AS cumulative
FROM (SELECT fmp, CAST(year(effective_date) AS INTEGER) AS year, count(DISTINCT regulation_id) AS new_regulations
      FROM h WHERE effective_date IS NOT NULL GROUP BY ALL)
""")

TOP_SPECIES_PER_PLAN_SQL = _on_current("""
SELECT fmp, CAST(rank AS INTEGER) AS rank, spp_name, regulations FROM (
  SELECT *, row_number() OVER (PARTITION BY fmp ORDER BY regulations DESC, spp_name) AS rank
  FROM (SELECT fmp, spp_name, count(DISTINCT regulation_id) AS regulations FROM h
        WHERE spp_name IS NOT NULL GROUP BY ALL))
WHERE rank <= 5
""")

SPECIES_REGULATION_COUNTS_SQL = _on_current("""
SELECT spp_type, spp_name, count(DISTINCT regulation_id) AS regulations, count(DISTINCT fmp) AS plans
FROM h GROUP BY ALL
""")

ZONE_REGULATION_COUNTS_SQL = _on_current("""
SELECT zone_use, count(DISTINCT regulation_id) AS regulations, count(DISTINCT fmp) AS plans FROM h GROUP BY ALL
""")

SECTOR_PIVOT_SQL = _on_current("""
SELECT fmp,
  count(DISTINCT regulation_id) FILTER (WHERE sector_use = 'RECREATIONAL') AS recreational,
  count(DISTINCT regulation_id) FILTER (WHERE sector_use = 'COMMERCIAL') AS commercial,
  count(DISTINCT regulation_id) FILTER (WHERE sector_use = 'ALL') AS all_sectors,
  count(DISTINCT regulation_id) FILTER (WHERE sector_use NOT IN ('RECREATIONAL', 'COMMERCIAL', 'ALL'))
    AS other_sectors,
  count(DISTINCT regulation_id) FILTER (WHERE sector_use IS NULL) AS no_sector
FROM h GROUP BY fmp
""")

CATEGORY_ROLLUP_SQL = _on_current("""
SELECT 2 AS level, fmp, management_category, count(DISTINCT regulation_id) AS regulations FROM h GROUP BY ALL
UNION ALL
SELECT 1, fmp, NULL, count(DISTINCT regulation_id) FROM h GROUP BY fmp
UNION ALL
SELECT 0, NULL, NULL, count(DISTINCT regulation_id) FROM h
""")

TYPE_ADJUSTMENT_COUNTS_SQL = _on_current("""
SELECT *, CASE WHEN regulations > 0 THEN adjustments / regulations END AS adjustment_share FROM (
  SELECT fmp, management_type_use, count(DISTINCT regulation_id) AS regulations,
         count(DISTINCT regulation_id) FILTER (WHERE adjustment = 1) AS adjustments
  FROM h GROUP BY ALL)
""")

STATUS_MIX_SQL = _on_current("""
SELECT fmp, status_type, count(DISTINCT regulation_id) AS regulations,
  count(DISTINCT regulation_id) FILTER (WHERE general = 1) AS general_rules,
  count(DISTINCT regulation_id) FILTER (WHERE complex = 1) AS complex_rules,
  count(DISTINCT regulation_id) FILTER (WHERE reg_removed = 1) AS removed_rules
FROM h GROUP BY ALL
""")

CITATION_VOLUME_COUNTS_SQL = _on_current("""
SELECT vol, count(DISTINCT regulation_id) AS regulations, count(DISTINCT page) AS pages FROM h GROUP BY vol
""")

PLAN_DATE_RANGE_SQL = _on_current("""
SELECT fmp, min(start_date) AS first_start, max(end_date) AS last_end,
  count(DISTINCT regulation_id) FILTER (WHERE start_date IS NOT NULL AND end_date IS NULL) AS open_ended,
  count(DISTINCT regulation_id) FILTER (WHERE start_date IS NULL) AS undated
FROM h GROUP BY fmp
""")

REGULATIONS_REMOVED_BY_YEAR_SQL = _on_current("""
SELECT fmp, CAST(year(effective_date) AS INTEGER) AS year, count(DISTINCT regulation_id) AS regulations
FROM h WHERE reg_removed = 1 AND effective_date IS NOT NULL GROUP BY ALL
""")

WEEKDAY_RULE_COUNTS_SQL = _on_current("""
SELECT start_day_of_week_use, end_day_of_week_use, count(DISTINCT regulation_id) AS regulations
FROM h WHERE status_type = 'RECURRING' GROUP BY ALL
""")

CLUSTER_TIMELINE_SQL = _on_current("""
SELECT cluster, count(DISTINCT regulation_id) AS regulations, min(start_date) AS first_start,
  max(end_date) AS last_end,
  count(DISTINCT regulation_id) FILTER (WHERE start_date IS NOT NULL AND end_date IS NULL) AS open_ended,
  count(DISTINCT management_type_use) AS types
FROM h WHERE cluster IS NOT NULL GROUP BY cluster
""")

_DURATIONS = """
SELECT management_category, CAST(end_date - start_date + 1 AS INTEGER) AS days FROM (
  SELECT DISTINCT management_category, regulation_id, start_date, end_date FROM h
  WHERE regulation_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date)
"""

RULE_DURATION_STATS_SQL = _on_current(f"""
SELECT management_category, count(*) AS regulations, min(days) AS min_days, max(days) AS max_days,
       avg(days) AS avg_days
FROM ({_DURATIONS}) GROUP BY management_category
""")

RULES_IN_FORCE_ON_DATE_SQL = _on_current("""
SELECT fmp, management_category, count(DISTINCT regulation_id) AS in_force FROM h
WHERE start_date IS NOT NULL AND start_date <= DATE '2024-06-30' AND (end_date IS NULL OR end_date >= DATE '2024-06-30')
GROUP BY ALL
""")

IN_FORCE_REGISTER_SQL = _on_current("""
SELECT DISTINCT regulation_id, fmp, sector_use, spp_type, spp_name, management_type_use, value, zone_use,
       start_date, end_date FROM h
WHERE regulation_id IS NOT NULL AND start_date IS NOT NULL AND start_date <= DATE '2024-06-30'
  AND (end_date IS NULL OR end_date >= DATE '2024-06-30')
""")

IN_FORCE_BY_YEAR_SQL = _on_current("""
SELECT fmp, CAST(y AS INTEGER) AS year, count(DISTINCT regulation_id) AS in_force
FROM h JOIN range(1984, 2025) r(y)
  ON h.start_date IS NOT NULL AND h.start_date <= make_date(CAST(y AS INTEGER), 12, 31)
 AND (h.end_date IS NULL OR h.end_date >= make_date(CAST(y AS INTEGER), 1, 1))
GROUP BY ALL
""")

DAILY_IN_FORCE_COUNTS_SQL = _on_current("""
SELECT fmp, CAST(d AS DATE) AS day, count(DISTINCT regulation_id) AS in_force
FROM (SELECT DISTINCT fmp, regulation_id, start_date, end_date FROM h
      WHERE regulation_id IS NOT NULL AND start_date IS NOT NULL) s
JOIN range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) r(d)
  ON s.start_date <= CAST(d AS DATE) AND (s.end_date IS NULL OR s.end_date >= CAST(d AS DATE))
GROUP BY ALL
""")

_G5 = "fmp, sector_use, spp_type, spp_name, management_type_use"

OVERLAPPING_RULE_COUNTS_SQL = _on_current(f"""
, r AS (SELECT DISTINCT {_G5}, regulation_id, start_date, end_date FROM h
        WHERE fmp IS NOT NULL AND sector_use IS NOT NULL AND spp_type IS NOT NULL AND spp_name IS NOT NULL
          AND management_type_use IS NOT NULL AND regulation_id IS NOT NULL AND start_date IS NOT NULL)
SELECT a.fmp, a.sector_use, a.spp_type, a.spp_name, a.management_type_use, a.regulation_id,
       count(DISTINCT b.regulation_id) AS overlaps
FROM r a LEFT JOIN r b
  ON a.fmp = b.fmp AND a.sector_use = b.sector_use AND a.spp_type = b.spp_type AND a.spp_name = b.spp_name
 AND a.management_type_use = b.management_type_use AND a.regulation_id <> b.regulation_id
 AND a.start_date <= coalesce(b.end_date, DATE '9999-12-31') AND b.start_date <= coalesce(a.end_date, DATE '9999-12-31')
GROUP BY ALL
""")

RULE_SUCCESSION_SQL = _on_current("""
SELECT fmp, sector_use, spp_name, management_type_use, regulation_id, start_date,
  lead(regulation_id) OVER w AS next_regulation_id, lead(start_date) OVER w AS next_start_date
FROM (SELECT DISTINCT fmp, sector_use, spp_name, management_type_use, regulation_id, start_date FROM h
      WHERE fmp IS NOT NULL AND sector_use IS NOT NULL AND spp_name IS NOT NULL AND management_type_use IS NOT NULL
        AND regulation_id IS NOT NULL AND start_date IS NOT NULL)
WINDOW w AS (PARTITION BY fmp, sector_use, spp_name, management_type_use ORDER BY start_date, regulation_id)
""")

_START_KEYS = "management_status, effective_date, start_year, start_month, start_day, start_time, start_day_of_week"
_END_KEYS = "management_status, ineffective_date, end_year, end_month, end_day, end_time, end_day_of_week"
_NULL_COLUMNS = ", ".join(f"NULL::{t} AS {c}" for c, t in [
    ("regulation_id", "BIGINT"), ("fmp", "VARCHAR"), ("sector", "VARCHAR"), ("management_category", "VARCHAR"),
    ("management_type", "VARCHAR"), ("value", "VARCHAR"), ("fr_citation", "VARCHAR")])


def _validity_select(keys: str, others: str, columns: str) -> str:
    return f"""
WITH history_input AS (SELECT DISTINCT {keys}, {others}, {_NULL_COLUMNS} FROM ({CLEAN_EXPORT_SQL})),
derived AS ({_DERIVED}), dated AS ({_DATED}),
expanded AS (SELECT * FROM ({_EXPANDED}))
SELECT DISTINCT {columns} FROM expanded
"""


START_FIELDS_SQL = _validity_select(
    _START_KEYS,
    "NULL::DATE AS ineffective_date, NULL::INT AS end_year, NULL::INT AS end_month, NULL::INT AS end_day, "
    "NULL::VARCHAR AS end_time, NULL::VARCHAR AS end_day_of_week",
    f"{_START_KEYS}, start_weekday, start_date, start_day_use, start_time_use, start_day_of_week_use")

END_FIELDS_SQL = _validity_select(
    _END_KEYS,
    "NULL::DATE AS effective_date, NULL::INT AS start_year, NULL::INT AS start_month, NULL::INT AS start_day, "
    "NULL::VARCHAR AS start_time, NULL::VARCHAR AS start_day_of_week",
    f"{_END_KEYS}, end_weekday, end_date, end_day_use, end_month_use, end_year_use, end_time_use, "
    "end_day_of_week_use")

PLAN_CHARTS_SQL = _on_built(f"""
SELECT fmp, list({{'sector_use': sector_use, 'management_category': management_category, 'nrecs': nrecs,
                  'perc': perc, 'labels': labels, 'y_min': y_min, 'y_mid': y_mid, 'y_max': y_max}}
                 ORDER BY sector_use NULLS FIRST, management_category NULLS FIRST) AS slices
FROM (SELECT *, (cum - nrecs) / tot AS y_min, (cum - nrecs / 2) / tot AS y_mid, cum / tot AS y_max
      FROM (SELECT *, sum(nrecs) OVER (PARTITION BY fmp, sector_use ORDER BY management_category DESC NULLS FIRST
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
            FROM ({_SHARES})))
GROUP BY fmp
""")

UPSERT_HISTORY_SQL = CURRENT_HISTORY_SQL
REFRESH_LOOKUPS_SQL = CURRENT_HISTORY_SQL.replace("FROM mgmt_types", "FROM mgmt_types_new").replace(
    "FROM zone_names", "FROM zone_names_new")

VERSION_ARCHIVE_SQL = f"""
WITH delivered AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY regulation_id, exported_at ORDER BY last_modified DESC NULLS LAST,
                                 {', '.join(f'{c} NULLS FIRST' for c in EXPORT_COLUMNS)}) AS rn
    FROM reg_export WHERE regulation_id IS NOT NULL) WHERE rn = 1),
known AS (
  SELECT d.* EXCLUDE (rn) FROM delivered d
  WHERE NOT EXISTS (SELECT 1 FROM delivered e WHERE e.regulation_id = d.regulation_id AND e.exported_at < d.exported_at
                    AND (e.last_modified > d.last_modified OR (d.last_modified IS NULL AND e.last_modified IS NOT NULL))))
SELECT k.*, (SELECT min(n.exported_at) FROM known n
             WHERE n.regulation_id = k.regulation_id AND n.exported_at > k.exported_at) AS superseded_at
FROM known k
"""


def all_sql() -> dict[str, str]:
    """Query name → DuckDB statement."""
    named = {
        "clean_export": CLEAN_EXPORT_SQL,
        "validate_export": VALIDATE_EXPORT_SQL,
        "build_history": BUILD_HISTORY_SQL,
        "upsert_history": UPSERT_HISTORY_SQL,
        "category_shares": CATEGORY_SHARES_SQL,
        "category_shares_for_plan": CATEGORY_SHARES_FOR_PLAN_SQL,
        "pie_slices": PIE_SLICES_SQL,
        "expand_sectors": EXPAND_SECTORS_SQL,
        "unpivot_species": UNPIVOT_SPECIES_SQL,
        "join_type_detail": JOIN_TYPE_DETAIL_SQL,
        "resolve_zones": RESOLVE_ZONES_SQL,
        "split_citation": SPLIT_CITATION_SQL,
        "classify_rules": CLASSIFY_RULES_SQL,
        "current_regulations": CURRENT_REGULATIONS_SQL,
        "export_as_of": EXPORT_AS_OF_SQL,
        "version_counts": VERSION_COUNTS_SQL,
        "most_edited_regulations": MOST_EDITED_REGULATIONS_SQL,
        "duplicate_rows": DUPLICATE_ROWS_SQL,
        "export_batch_summary": EXPORT_BATCH_SUMMARY_SQL,
        "field_changes": FIELD_CHANGES_SQL,
        "edit_sessions": EDIT_SESSIONS_SQL,
        "history_diff": HISTORY_DIFF_SQL,
        "zone_fix_audit": ZONE_FIX_AUDIT_SQL,
        "unknown_types": UNKNOWN_TYPES_SQL,
        "unknown_zones": UNKNOWN_ZONES_SQL,
        "unknown_plans": UNKNOWN_PLANS_SQL,
        "field_profile": FIELD_PROFILE_SQL,
        "bad_date_values": BAD_DATE_VALUES_SQL,
        "end_before_start": END_BEFORE_START_SQL,
        "species_code_conflicts": SPECIES_CODE_CONFLICTS_SQL,
        "category_type_mismatch": CATEGORY_TYPE_MISMATCH_SQL,
        "sector_token_audit": SECTOR_TOKEN_AUDIT_SQL,
        "impossible_part_dates": IMPOSSIBLE_PART_DATES_SQL,
        "regulations_per_year": REGULATIONS_PER_YEAR_SQL,
        "top_species_per_plan": TOP_SPECIES_PER_PLAN_SQL,
        "species_regulation_counts": SPECIES_REGULATION_COUNTS_SQL,
        "zone_regulation_counts": ZONE_REGULATION_COUNTS_SQL,
        "sector_pivot": SECTOR_PIVOT_SQL,
        "category_rollup": CATEGORY_ROLLUP_SQL,
        "type_adjustment_counts": TYPE_ADJUSTMENT_COUNTS_SQL,
        "status_mix": STATUS_MIX_SQL,
        "citation_volume_counts": CITATION_VOLUME_COUNTS_SQL,
        "plan_date_range": PLAN_DATE_RANGE_SQL,
        "regulations_removed_by_year": REGULATIONS_REMOVED_BY_YEAR_SQL,
        "weekday_rule_counts": WEEKDAY_RULE_COUNTS_SQL,
        "cluster_timeline": CLUSTER_TIMELINE_SQL,
        "rule_duration_stats": RULE_DURATION_STATS_SQL,
        "rules_in_force_on_date": RULES_IN_FORCE_ON_DATE_SQL,
        "in_force_register": IN_FORCE_REGISTER_SQL,
        "in_force_by_year": IN_FORCE_BY_YEAR_SQL,
        "daily_in_force_counts": DAILY_IN_FORCE_COUNTS_SQL,
        "overlapping_rule_counts": OVERLAPPING_RULE_COUNTS_SQL,
        "rule_succession": RULE_SUCCESSION_SQL,
        "start_fields": START_FIELDS_SQL,
        "end_fields": END_FIELDS_SQL,
        "plan_charts": PLAN_CHARTS_SQL,
        "refresh_lookups": REFRESH_LOOKUPS_SQL,
        "version_archive": VERSION_ARCHIVE_SQL,
    }
    return named
