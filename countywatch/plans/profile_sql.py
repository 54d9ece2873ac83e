"""Independent SQL statements of the profiling, facility, wage, fetch and
water-case reports.

Written for DuckDB over the raw tables registered as views under their
names. Tests run each beside its Spark plan and compare the rows. The text
rules are spelled out once below as SQL expression templates and inlined
into every statement.
"""


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _key(x: str) -> str:
    return _strip(f"replace(lower({_strip(x)}), 'county', '')")


def _year(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '^[0-9]{{4}}') THEN CAST(substr({x}, 1, 4) AS INTEGER) END)"


def _date(x: str) -> str:
    head = f"substr({x}, 1, 10)"
    return (f"(CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND substr({x}, 1, 4) <> '0000' THEN CAST(try_strptime({head}, '%Y-%m-%d') AS DATE) END)")


def _third(csz: str) -> str:
    return f"split_part({_strip(f'string_split({csz}, {chr(39)},{chr(39)})[3]')}, '-', 1)"


def _zip(csz: str) -> str:
    t = _third(csz)
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]+(\\.[0-9]+)?') "
            f"THEN CAST(split_part({t}, '.', 1) AS INTEGER) ELSE 0 END)")


def _fkey(a: str, b: str) -> str:
    return f"(coalesce({a}, 'nan') || ' - ' || coalesce({b}, 'nan'))"


WAGE_LONG = f"""
SELECT CAST(year AS INTEGER) AS year, jurisdiction,
       CAST({_strip("replace(wage, ',', '')")} AS INTEGER) AS wage
FROM wage_sheet
"""

WAGE_SHEET_LONG_SQL = WAGE_LONG

WAGE_YOY_GROWTH_SQL = f"""
WITH w AS ({WAGE_LONG})
SELECT a.jurisdiction, a.year, a.wage, b.wage AS previous_wage,
       CASE WHEN b.wage <> 0 THEN a.wage / b.wage - 1 END AS growth
FROM w a JOIN w b ON a.jurisdiction = b.jurisdiction AND a.year = b.year + 1
"""

WAGE_RANK_BY_YEAR_SQL = f"""
WITH w AS ({WAGE_LONG})
SELECT year, jurisdiction, wage, CAST(rank() OVER (PARTITION BY year ORDER BY wage DESC) AS INTEGER) AS rank
FROM w WHERE jurisdiction <> 'ELMORA' AND wage IS NOT NULL
"""

COUNTY_TO_STATE_WAGE_RATIO_SQL = f"""
WITH w AS ({WAGE_LONG}),
s AS (SELECT year, max(wage) AS state_wage FROM w WHERE jurisdiction = 'ELMORA' GROUP BY year)
SELECT w.year, w.jurisdiction, w.wage, s.state_wage,
       CASE WHEN s.state_wage <> 0 THEN w.wage / s.state_wage END AS ratio
FROM w LEFT JOIN s ON s.year = w.year
WHERE w.jurisdiction <> 'ELMORA'
"""

STATE_WAGE_VS_COUNTY_MEAN_SQL = f"""
WITH w AS ({WAGE_LONG})
SELECT year, max(wage) FILTER (WHERE jurisdiction = 'ELMORA') AS state_wage,
       avg(wage) FILTER (WHERE jurisdiction <> 'ELMORA') AS county_mean,
       max(wage) FILTER (WHERE jurisdiction = 'ELMORA')
         - avg(wage) FILTER (WHERE jurisdiction <> 'ELMORA') AS difference
FROM w GROUP BY year
"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM air_actions"
    for c in ["fetch_id", "pos", "ai", "facility_name", "county", "action_description", "achieved_date",
              "addressinfo", "city_state_zip", "documents"])

FEED_COUNTIES = """
SELECT 'air' AS feed, county, city_state_zip FROM air_actions
UNION ALL
SELECT 'water', county, city_state_zip FROM water_actions
"""

COUNTY_NAME_VARIANTS_SQL = f"""
WITH r AS ({FEED_COUNTIES}),
s AS (SELECT {_key('county')} AS county_key, county, count(*) AS n FROM r WHERE county IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY county_key ORDER BY n DESC, county) AS rn FROM s)
SELECT county_key, CAST(count(*) AS INTEGER) AS spellings, sum(n) AS rows,
       max(county) FILTER (WHERE rn = 1) AS most_common
FROM ranked GROUP BY county_key
"""

UNMATCHED_COUNTY_NAMES_SQL = f"""
WITH r AS ({FEED_COUNTIES}),
j AS (SELECT DISTINCT {_key(_strip("replace(jurisdiction, 'County', '')"))} AS k
      FROM wage_sheet WHERE jurisdiction <> 'ELMORA')
SELECT feed, county, count(*) AS rows FROM r
WHERE county IS NOT NULL AND {_key('county')} NOT IN (SELECT k FROM j)
GROUP BY feed, county
"""

ZIP_CLEANING_OUTCOMES_SQL = f"""
WITH r AS ({FEED_COUNTIES}),
c AS (
  SELECT feed,
         CASE WHEN city_state_zip IS NULL THEN 'null'
              WHEN len(string_split(city_state_zip, ',')) < 3 THEN 'short'
              WHEN len(string_split(city_state_zip, ',')) > 3 THEN 'long'
              WHEN regexp_full_match({_strip("string_split(city_state_zip, ',')[3]")}, '[0-9]{{5}}') THEN 'plain'
              WHEN regexp_full_match({_strip("string_split(city_state_zip, ',')[3]")}, '[0-9]{{5}}-[0-9]{{4}}')
                THEN 'plus4'
              WHEN regexp_full_match({_third('city_state_zip')}, '[0-9]+(\\.[0-9]+)?') THEN 'numeric_other'
              ELSE 'invalid' END AS outcome,
         {_zip('city_state_zip')} AS zip
  FROM r)
SELECT feed, outcome, count(*) AS rows, count(*) FILTER (WHERE zip = 0) AS zero_zip
FROM c GROUP BY feed, outcome
"""

DUPLICATE_LANDING_REPORT_SQL = """
SELECT 'air' AS feed, a.fetch_id, a.rows, d.distinct_rows, a.rows - d.distinct_rows AS exact_copies
FROM (SELECT fetch_id, count(*) AS rows FROM air_actions GROUP BY fetch_id) a
JOIN (SELECT fetch_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM air_actions) GROUP BY fetch_id) d
  USING (fetch_id)
UNION ALL
SELECT 'water', a.fetch_id, a.rows, d.distinct_rows, a.rows - d.distinct_rows
FROM (SELECT fetch_id, count(*) AS rows FROM water_actions GROUP BY fetch_id) a
JOIN (SELECT fetch_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM water_actions) GROUP BY fetch_id) d
  USING (fetch_id)
"""


def _date_class(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN 'null' "
            f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}}') "
            f"THEN 'iso_timestamp' "
            f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'iso_date' "
            f"WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN 'us_date' ELSE 'other' END")


DATE_TEXT_QUALITY_SQL = f"""
WITH v AS (
  SELECT 'air' AS feed, 'achieved_date' AS column_name, achieved_date AS value FROM air_actions
  UNION ALL SELECT 'water', 'enforcement_action_issued', enforcement_action_issued FROM water_actions
  UNION ALL SELECT 'water', 'case_closed', case_closed FROM water_actions)
SELECT feed, column_name, {_date_class('value')} AS class, count(*) AS rows FROM v GROUP BY 1, 2, 3
"""

FACILITY_COUNTY_CONFLICTS_SQL = f"""
SELECT ai, CAST(count(DISTINCT k) AS INTEGER) AS counties, list_sort(list(DISTINCT k)) AS county_keys
FROM (SELECT ai, {_key('county')} AS k FROM air_actions WHERE ai IS NOT NULL AND county IS NOT NULL)
GROUP BY ai HAVING count(DISTINCT k) >= 2
"""

ZIP_COUNTY_CONSISTENCY_SQL = f"""
WITH r AS (SELECT {_zip('city_state_zip')} AS zip, {_key('county')} AS k
           FROM ({FEED_COUNTIES}) WHERE county IS NOT NULL)
SELECT zip, CAST(count(DISTINCT k) AS INTEGER) AS counties, count(*) AS rows
FROM r WHERE zip <> 0 GROUP BY zip HAVING count(DISTINCT k) >= 2
"""

DAY_GRID = """
span AS (SELECT min(CAST(requested_at AS DATE)) AS lo, max(CAST(requested_at AS DATE)) AS hi FROM fetch_log),
grid AS (SELECT f.feed, CAST(d.day AS DATE) AS day
         FROM (SELECT DISTINCT feed FROM fetch_log) f,
              (SELECT unnest(generate_series((SELECT lo FROM span), (SELECT hi FROM span), INTERVAL 1 DAY)) AS day) d),
per_day AS (SELECT feed, CAST(requested_at AS DATE) AS day, count(*) AS attempts,
                   bool_or(coalesce(status = 200, false)) AS succeeded,
                   max(fetch_id) FILTER (WHERE status = 200) AS ok_id
            FROM fetch_log GROUP BY 1, 2)
"""

FEED_SNAPSHOT_STATUS_SQL = f"""
WITH {DAY_GRID},
g AS (SELECT grid.feed, grid.day, coalesce(p.attempts, 0) AS attempts, coalesce(p.succeeded, false) AS succeeded,
             max(p.ok_id) OVER (PARTITION BY grid.feed ORDER BY grid.day
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS current_fetch_id
      FROM grid LEFT JOIN per_day p ON p.feed = grid.feed AND p.day = grid.day)
SELECT g.feed, g.day, CAST(g.attempts AS INTEGER) AS attempts, g.succeeded, g.current_fetch_id,
       CAST(g.day - CAST(l.requested_at AS DATE) AS INTEGER) AS stale_days
FROM g LEFT JOIN fetch_log l ON l.fetch_id = g.current_fetch_id
"""

FETCH_RELIABILITY_SQL = f"""
WITH {DAY_GRID},
failed AS (SELECT grid.feed, grid.day FROM grid LEFT JOIN per_day p ON p.feed = grid.feed AND p.day = grid.day
           WHERE NOT coalesce(p.succeeded, false)),
islands AS (SELECT feed, day - CAST(row_number() OVER (PARTITION BY feed ORDER BY day) AS INTEGER) AS island
            FROM failed),
runs AS (SELECT feed, island, count(*) AS run FROM islands GROUP BY 1, 2),
gaps AS (SELECT feed, sum(run) AS days_without_success, max(run) AS longest_gap_days FROM runs GROUP BY feed),
counts AS (SELECT feed, count(*) AS attempts, count(*) FILTER (WHERE status = 200) AS successes,
                  count(*) FILTER (WHERE status IS NULL) AS connection_errors,
                  count(*) FILTER (WHERE status <> 200) AS http_errors
           FROM fetch_log GROUP BY feed)
SELECT c.feed, c.attempts, c.successes, c.connection_errors, c.http_errors,
       CAST(coalesce(g.days_without_success, 0) AS INTEGER) AS days_without_success,
       CAST(coalesce(g.longest_gap_days, 0) AS INTEGER) AS longest_gap_days
FROM counts c LEFT JOIN gaps g USING (feed)
"""

SNAPSHOT_ROW_COUNTS_SQL = """
WITH r AS (SELECT 'air_enforcement' AS feed, fetch_id, count(*) AS rows FROM air_actions GROUP BY fetch_id
           UNION ALL
           SELECT 'water_enforcement', fetch_id, count(*) FROM water_actions GROUP BY fetch_id),
s AS (SELECT l.fetch_id, l.feed, l.requested_at, coalesce(r.rows, 0) AS rows
      FROM fetch_log l LEFT JOIN r ON r.feed = l.feed AND r.fetch_id = l.fetch_id WHERE l.status = 200)
SELECT fetch_id, feed, requested_at, rows, rows - lag(rows) OVER (PARTITION BY feed ORDER BY fetch_id) AS change
FROM s
"""

LATE_ARRIVING_ACTIONS_SQL = f"""
WITH r AS (SELECT DISTINCT a.fetch_id, a.pos,
                  CASE WHEN {_date('a.achieved_date')} <= CAST(l.requested_at AS DATE)
                       THEN {_date('a.achieved_date')} END AS d
           FROM air_actions a LEFT JOIN fetch_log l ON l.fetch_id = a.fetch_id),
f AS (SELECT fetch_id, max(d) AS max_d FROM r GROUP BY fetch_id),
m AS (SELECT fetch_id, CAST(max(max_d) OVER (ORDER BY fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                            - INTERVAL 30 DAY AS DATE) AS mark FROM f)
SELECT r.fetch_id, count(r.d) AS dated_rows, count(*) FILTER (WHERE r.d < m.mark) AS late_rows,
       CAST(max(m.mark - r.d) FILTER (WHERE r.d < m.mark) AS INTEGER) AS max_days_late
FROM r JOIN m USING (fetch_id) GROUP BY r.fetch_id
"""

LATEST_CASES = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY enforcement_action_no ORDER BY fetch_id DESC, pos DESC) AS rn
    FROM water_actions WHERE enforcement_action_no IS NOT NULL) WHERE rn = 1)
"""

UPSERT_WATER_CASE_STATUS_SQL = f"""
WITH {LATEST_CASES}
SELECT enforcement_action_no, ai_id, program, enforcement_action, enforcement_action_issued, case_closed, media,
       fetch_id AS last_fetch_id
FROM latest
"""

OPEN_WATER_CASES_SQL = f"""
WITH {LATEST_CASES}
SELECT enforcement_action_no, ai_id, program, enforcement_action_issued,
       CAST(DATE '2025-09-30' - {_date('enforcement_action_issued')} AS INTEGER) AS days_open
FROM latest WHERE case_closed IS NULL
"""

WATER_CASE_DURATION_BY_PROGRAM_SQL = f"""
WITH {LATEST_CASES},
d AS (SELECT program, {_date('case_closed')} - {_date('enforcement_action_issued')} AS days FROM latest
      WHERE {_date('case_closed')} IS NOT NULL AND {_date('enforcement_action_issued')} IS NOT NULL
        AND {_date('case_closed')} >= {_date('enforcement_action_issued')})
SELECT program, count(*) AS cases, CAST(min(days) AS INTEGER) AS min_days, CAST(max(days) AS INTEGER) AS max_days,
       avg(days) AS mean_days, CAST(median(days) AS DOUBLE) AS median_days
FROM d GROUP BY program
"""

WATER_PROGRAM_MEDIA_MATRIX_SQL = f"""
WITH {LATEST_CASES}
SELECT coalesce(program, 'unknown') AS program, coalesce(media, 'unknown') AS media, count(*) AS cases
FROM latest GROUP BY 1, 2
"""

WATER_CASE_CLOSURES_SQL = """
WITH r AS (SELECT enforcement_action_no AS c, fetch_id, pos, case_closed,
                  row_number() OVER (PARTITION BY enforcement_action_no ORDER BY fetch_id, pos) AS i
           FROM water_actions WHERE enforcement_action_no IS NOT NULL),
o AS (SELECT c, min(i) FILTER (WHERE case_closed IS NULL) AS open_i, min(fetch_id) AS opened FROM r GROUP BY c),
k AS (SELECT r.c, r.fetch_id, r.case_closed,
             row_number() OVER (PARTITION BY r.c ORDER BY r.i) AS rk
      FROM r JOIN o ON o.c = r.c WHERE r.case_closed IS NOT NULL AND r.i > o.open_i)
SELECT k.c AS enforcement_action_no, o.opened AS opened_fetch_id, k.fetch_id AS closed_fetch_id, k.case_closed,
       l.requested_at AS closed_seen_at
FROM k JOIN o ON o.c = k.c LEFT JOIN fetch_log l ON l.fetch_id = k.fetch_id
WHERE k.rk = 1
"""

ACTIONS_PER_FACILITY_SQL = f"""
SELECT ai_combined, count(*) AS actions, min({_year('achieved_date')}) AS first_year,
       max({_year('achieved_date')}) AS last_year
FROM (SELECT DISTINCT {_fkey('ai', 'facility_name')} AS ai_combined, action_description, achieved_date
      FROM air_actions)
GROUP BY ai_combined
"""

COUNTY_ACTIONS = f"""
acts AS (SELECT DISTINCT ai, action_description, achieved_date, {_key('county')} AS county_key
         FROM air_actions WHERE county IS NOT NULL)
"""

TOP_FACILITIES_PER_COUNTY_SQL = f"""
WITH {COUNTY_ACTIONS},
p AS (SELECT county_key, ai, count(*) AS actions FROM acts WHERE ai IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY county_key ORDER BY actions DESC, ai) AS INTEGER) AS rank
      FROM p)
SELECT county_key, rank, ai, actions FROM r WHERE rank <= 5
"""

REPEAT_OFFENDER_FACILITIES_SQL = f"""
WITH a AS (SELECT DISTINCT ai, action_description, achieved_date, {_year('achieved_date')} AS y
           FROM air_actions WHERE ai IS NOT NULL AND {_year('achieved_date')} BETWEEN 1900 AND 2100)
SELECT ai, CAST(count(DISTINCT y) AS INTEGER) AS years, count(*) AS actions, min(y) AS first_year,
       max(y) AS last_year
FROM a GROUP BY ai HAVING count(DISTINCT y) >= 3
"""

ACTIONS_BY_CODE_YEAR_SQL = f"""
SELECT {_strip("split_part(action_description, ' - ', 1)")} AS code, {_year('achieved_date')} AS year,
       count(*) AS actions
FROM (SELECT DISTINCT ai, facility_name, action_description, achieved_date FROM air_actions)
GROUP BY 1, 2
"""

MONTHLY = f"""
{COUNTY_ACTIONS},
monthly AS (SELECT county_key, CAST(date_trunc('month', {_date('achieved_date')}) AS DATE) AS month,
                   count(*) AS actions
            FROM acts WHERE {_date('achieved_date')} IS NOT NULL GROUP BY 1, 2)
"""

MONTHLY_ACTIONS_BY_COUNTY_SQL = f"WITH {MONTHLY} SELECT county_key, month, actions FROM monthly"

ROLLING_12_MONTH_ACTIONS_SQL = f"""
WITH {MONTHLY},
spans AS (SELECT county_key, min(month) AS lo, max(month) AS hi FROM monthly GROUP BY 1),
grid AS (SELECT county_key, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans)
SELECT g.county_key, g.month, coalesce(m.actions, 0) AS actions,
       sum(coalesce(m.actions, 0)) OVER (PARTITION BY g.county_key ORDER BY g.month
                                         ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS trailing_12
FROM grid g LEFT JOIN monthly m ON m.county_key = g.county_key AND m.month = g.month
"""

FIRST_LAST_ACTION_PER_FACILITY_SQL = f"""
SELECT ai, min({_date('achieved_date')}) AS first_date, max({_date('achieved_date')}) AS last_date,
       min(fetch_id) AS first_fetch_id, CAST(count(DISTINCT facility_name) AS INTEGER) AS names, count(*) AS rows
FROM air_actions WHERE ai IS NOT NULL GROUP BY ai
"""

FACILITIES_IN_BOTH_FEEDS_SQL = """
WITH a AS (SELECT ai, count(*) AS air_actions
           FROM (SELECT DISTINCT ai, action_description, achieved_date FROM air_actions WHERE ai IS NOT NULL)
           GROUP BY ai),
w AS (SELECT ai_id AS ai, count(DISTINCT enforcement_action_no) AS water_cases FROM water_actions
      WHERE ai_id IS NOT NULL GROUP BY ai_id)
SELECT a.ai, a.air_actions, w.water_cases FROM a JOIN w USING (ai)
"""

DOCUMENT_LINKS_SQL = """
WITH r AS (SELECT CAST(regexp_extract(documents.url, 'ID=([0-9]+)', 1) AS BIGINT) AS doc_id, ai, fetch_id, pos
           FROM air_actions WHERE documents.url IS NOT NULL AND regexp_matches(documents.url, 'ID=[0-9]+'))
SELECT doc_id, arg_min(ai, (fetch_id, pos)) AS ai, count(*) AS rows FROM r GROUP BY doc_id
"""

CLEAN_AIR_FEED_SQL = f"""
SELECT fetch_id, pos, county, action_description, achieved_date, addressinfo,
       CASE WHEN documents IS NULL THEN NULL WHEN documents.url IS NULL THEN '{{}}'
            ELSE '{{"url":' || to_json(documents.url) || '}}' END AS documents,
       string_split(city_state_zip, ',')[1] AS city, string_split(city_state_zip, ',')[2] AS state,
       {_zip('city_state_zip')} AS zip, {_fkey('ai', 'facility_name')} AS ai_combined
FROM air_actions
"""

CLEAN_WATER_FEED_SQL = f"""
SELECT fetch_id, pos, county, upload_id, address, program, enforcement_action, enforcement_action_no,
       enforcement_action_issued, case_closed, media,
       string_split(city_state_zip, ',')[1] AS city, string_split(city_state_zip, ',')[2] AS state,
       {_zip('city_state_zip')} AS zip, {_fkey('ai_id', 'ai_name')} AS ai_combined
FROM water_actions
"""

SCAN_LANDING_ZONE_SQL = """
SELECT file_id, path, CASE WHEN suffix(path, '.json') THEN 'json' ELSE 'csv' END AS format,
       regexp_extract(path, '([^/]*)\\.(json|csv)$', 1) AS dataset
FROM landed_files WHERE suffix(path, '.json') OR suffix(path, '.csv')
"""

WATER_CASES_BY_PROGRAM_YEAR_SQL = f"""
WITH {LATEST_CASES}
SELECT coalesce(program, 'unknown') AS program, {_year('enforcement_action_issued')} AS issue_year,
       count(*) AS cases, count(case_closed) AS closed, count(*) FILTER (WHERE case_closed IS NULL) AS open
FROM latest GROUP BY 1, 2
"""

ACTION_CODE_SHARE_BY_COUNTY_SQL = f"""
WITH a AS (SELECT DISTINCT ai, facility_name, action_description, achieved_date, {_key('county')} AS county_key
           FROM air_actions WHERE county IS NOT NULL),
c AS (SELECT county_key, {_strip("split_part(action_description, ' - ', 1)")} AS code, count(*) AS actions
      FROM a GROUP BY 1, 2)
SELECT county_key, code, actions, actions / sum(actions) OVER (PARTITION BY county_key) AS share FROM c
"""

FACILITY_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT ai, fetch_id, pos, facility_name, {_key('county')} AS county_key, addressinfo
           FROM air_actions WHERE ai IS NOT NULL),
l AS (SELECT *, lag(struct_pack(n := facility_name, k := county_key, a := addressinfo))
                  OVER (PARTITION BY ai ORDER BY fetch_id, pos) AS prev,
             row_number() OVER (PARTITION BY ai ORDER BY fetch_id, pos) AS i
      FROM r),
o AS (SELECT * FROM l WHERE i = 1 OR prev.n IS DISTINCT FROM facility_name OR prev.k IS DISTINCT FROM county_key
                            OR prev.a IS DISTINCT FROM addressinfo)
SELECT ai, CAST(row_number() OVER (PARTITION BY ai ORDER BY fetch_id, pos) AS INTEGER) AS version,
       facility_name, county_key, addressinfo, fetch_id AS valid_from_fetch_id, pos AS valid_from_pos,
       lead(fetch_id) OVER (PARTITION BY ai ORDER BY fetch_id, pos) AS valid_to_fetch_id,
       lead(fetch_id) OVER (PARTITION BY ai ORDER BY fetch_id, pos) IS NULL AS is_current
FROM o
"""

WATER_CASE_BACKLOG_SQL = f"""
WITH {LATEST_CASES},
dated AS (SELECT {_key('county')} AS county_key, {_date('enforcement_action_issued')} AS issued,
                 {_date('case_closed')} AS closed, case_closed FROM latest),
cases AS (SELECT * FROM dated WHERE issued <= DATE '2025-09-30' AND (case_closed IS NULL OR closed >= issued)),
months AS (SELECT county_key, CAST(unnest(generate_series(date_trunc('month', min(issued)), TIMESTAMP '2025-09-01',
                                                          INTERVAL 1 MONTH)) AS DATE) AS month
           FROM cases GROUP BY county_key)
SELECT m.county_key, m.month, count(*) FILTER (WHERE date_trunc('month', issued) = month) AS issued,
       count(*) FILTER (WHERE date_trunc('month', closed) = month) AS closed,
       count(*) FILTER (WHERE issued < month + INTERVAL 1 MONTH
                        AND (closed IS NULL OR closed >= month + INTERVAL 1 MONTH)) AS open_at_end
FROM months m JOIN cases c ON c.county_key IS NOT DISTINCT FROM m.county_key
GROUP BY 1, 2
"""

WATER_CASE_SURVIVAL_SQL = f"""
WITH {LATEST_CASES},
dated AS (SELECT program, {_date('enforcement_action_issued')} AS issued, {_date('case_closed')} AS closed, case_closed,
                 CAST(requested_at AS DATE) AS seen FROM latest JOIN fetch_log USING (fetch_id)),
cases AS (SELECT program, coalesce(closed, seen) - issued AS days, closed IS NOT NULL AS ended FROM dated
          WHERE issued <= seen AND (case_closed IS NULL OR closed BETWEEN issued AND seen)),
ends AS (SELECT program, days, count(*) AS closed FROM cases WHERE ended GROUP BY 1, 2),
risks AS (SELECT e.program, e.days, e.closed, count(*) AS at_risk
          FROM ends e JOIN cases c ON c.program IS NOT DISTINCT FROM e.program AND c.days >= e.days GROUP BY 1, 2, 3)
SELECT program, CAST(days AS INTEGER) AS days, at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY program ORDER BY days) AS share_open
FROM risks
"""

FACILITY_REGISTER_SQL = f"""
WITH {LATEST_CASES},
records AS (SELECT ai, 'air' AS feed, facility_name AS name, county, addressinfo AS address, fetch_id, pos FROM air_actions
            UNION ALL SELECT ai_id, 'water', ai_name, county, address, fetch_id, pos FROM water_actions),
facilities AS (
    SELECT ai, last(name ORDER BY fetch_id, pos, feed) FILTER (WHERE name IS NOT NULL) AS name,
           last({_key('county')} ORDER BY fetch_id, pos, feed) FILTER (WHERE county IS NOT NULL) AS county_key,
           last(address ORDER BY fetch_id, pos, feed) FILTER (WHERE address IS NOT NULL) AS address,
           CASE WHEN min(feed) = max(feed) THEN min(feed) ELSE 'both' END AS feeds, max(fetch_id) AS last_fetch_id
    FROM records WHERE ai IS NOT NULL GROUP BY ai),
actions AS (SELECT ai, count(*) AS n FROM (SELECT DISTINCT ai, action_description, achieved_date FROM air_actions) GROUP BY ai),
cases AS (SELECT ai_id AS ai, count(DISTINCT enforcement_action_no) AS n FROM water_actions GROUP BY 1),
open AS (SELECT ai_id AS ai, count(*) AS n FROM latest WHERE case_closed IS NULL GROUP BY 1)
SELECT f.ai, name, county_key, address, feeds, coalesce(actions.n, 0) AS air_actions, coalesce(cases.n, 0) AS water_cases,
       coalesce(open.n, 0) AS open_cases, last_fetch_id
FROM facilities f LEFT JOIN actions USING (ai) LEFT JOIN cases USING (ai) LEFT JOIN open USING (ai)
"""
