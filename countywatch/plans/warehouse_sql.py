"""Independent SQL statements of the warehouse tables and the reports.

Written for DuckDB over the raw tables registered as views under their
names (air_actions, water_actions, wage_sheet, ...). Tests run them beside
the Spark plans and compare the rows; they restate each rule from scratch
with window functions, so a shared mistake in the Spark operators would not
hide. Each constant is one complete statement.
"""

# Shared definitions: cleaned feeds, county dimension, lookup and fact tables.
WAREHOUSE_CTES = r"""
WITH
air_clean AS (
    SELECT fetch_id, pos, county, action_description, achieved_date, addressinfo, city_state_zip,
           CASE WHEN documents IS NULL THEN NULL
                WHEN documents.url IS NULL THEN '{}'
                ELSE '{"url":' || to_json(documents.url) || '}' END AS documents,
           coalesce(ai, 'nan') || ' - ' || coalesce(facility_name, 'nan') AS ai_combined
    FROM air_actions
),
water_clean AS (
    SELECT *, coalesce(ai_id, 'nan') || ' - ' || coalesce(ai_name, 'nan') AS ai_combined
    FROM water_actions
),
names AS (
    SELECT county AS county_name FROM air_actions WHERE county IS NOT NULL
    UNION
    SELECT county FROM water_actions WHERE county IS NOT NULL
    UNION
    SELECT regexp_replace(replace(jurisdiction, 'County', ''), '^\s+|\s+$', '', 'g')
    FROM wage_sheet WHERE jurisdiction <> 'ELMORA'
),
counties AS (
    SELECT CAST(row_number() OVER (ORDER BY county_name) AS INTEGER) AS county_id, county_name,
           CASE WHEN contains(county_name, 'Outside of Elmora') THEN 'N/A' ELSE 'EL' END AS state
    FROM names
),
lookup AS (
    SELECT regexp_replace(replace(lower(regexp_replace(county_name, '^\s+|\s+$', '', 'g')), 'county', ''),
                          '^\s+|\s+$', '', 'g') AS k,
           max(county_id) AS county_id
    FROM counties GROUP BY 1
),
air_first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ai_combined ORDER BY fetch_id, pos) AS rn FROM air_clean
    ) WHERE rn = 1
),
air AS (
    SELECT f.ai_combined, f.achieved_date, f.action_description, f.addressinfo AS address,
           string_split(f.city_state_zip, ',')[1] AS city,
           l.county_id, f.documents
    FROM air_first f
    LEFT JOIN lookup l
      ON l.k = regexp_replace(replace(lower(regexp_replace(f.county, '^\s+|\s+$', '', 'g')), 'county', ''),
                              '^\s+|\s+$', '', 'g')
),
water_first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ai_combined ORDER BY fetch_id, pos) AS rn FROM water_clean
    ) WHERE rn = 1
),
water AS (
    SELECT f.ai_combined, f.case_closed, l.county_id
    FROM water_first f
    LEFT JOIN lookup l
      ON l.k = regexp_replace(replace(lower(regexp_replace(f.county, '^\s+|\s+$', '', 'g')), 'county', ''),
                              '^\s+|\s+$', '', 'g')
),
wage_candidates AS (
    SELECT CAST(regexp_replace(replace(wage, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) AS wage_for_county,
           CAST(year AS INTEGER) AS year, jurisdiction,
           regexp_replace(replace(lower(regexp_replace(
               regexp_replace(replace(jurisdiction, 'County', ''), '^\s+|\s+$', '', 'g'),
               '^\s+|\s+$', '', 'g')), 'county', ''), '^\s+|\s+$', '', 'g') AS k
    FROM wage_sheet WHERE jurisdiction <> 'ELMORA'
),
county_wages AS (
    SELECT wage_for_county, year, county_id FROM (
        SELECT c.*, l.county_id,
               row_number() OVER (PARTITION BY l.county_id, c.year ORDER BY c.jurisdiction) AS rn
        FROM wage_candidates c JOIN lookup l ON l.k = c.k
    ) WHERE rn = 1
),
facts AS (
    SELECT county_id, CASE WHEN regexp_matches(achieved_date, '^[0-9]{4}')
                           THEN CAST(substr(achieved_date, 1, 4) AS INTEGER) END AS year,
           'air' AS source
    FROM air
    UNION ALL
    SELECT county_id, CASE WHEN regexp_matches(case_closed, '^[0-9]{4}')
                           THEN CAST(substr(case_closed, 1, 4) AS INTEGER) END, 'water'
    FROM water
),
summary AS (
    SELECT c.county_name AS county, f.year, CAST(count(*) AS INTEGER) AS total_enforcements,
           min(f.source) AS source
    FROM facts f JOIN counties c ON c.county_id = f.county_id
    WHERE f.year IS NOT NULL
    GROUP BY 1, 2
),
wage_rows AS (
    SELECT c.county_name AS county, w.year, CAST(w.wage_for_county AS DOUBLE) AS wage
    FROM county_wages w LEFT JOIN counties c ON c.county_id = w.county_id
),
overview AS (
    SELECT coalesce(w.county, s.county) AS county, CAST(coalesce(w.year, s.year) AS INTEGER) AS year,
           CAST(coalesce(s.total_enforcements, 0) AS INTEGER) AS total_enforcements,
           w.wage AS average_wage
    FROM wage_rows w FULL OUTER JOIN summary s ON s.county = w.county AND s.year = w.year
)
"""

COUNTY_DIM_SQL = WAREHOUSE_CTES + "SELECT county_id, county_name, state FROM counties"

LIST_COUNTIES_SQL = COUNTY_DIM_SQL

AIR_FACTS_SELECT = r"""
SELECT f.ai_combined, f.achieved_date, f.action_description, f.addressinfo AS address,
       string_split(f.city_state_zip, ',')[1] AS city,
       CASE WHEN regexp_full_match(split_part(regexp_replace(string_split(f.city_state_zip, ',')[3],
                                                             '^\s+|\s+$', '', 'g'), '-', 1),
                                   '[0-9]+(\.[0-9]+)?')
            THEN CAST(split_part(split_part(regexp_replace(string_split(f.city_state_zip, ',')[3],
                                                           '^\s+|\s+$', '', 'g'), '-', 1), '.', 1) AS INTEGER)
            ELSE 0 END AS zip_code,
       a.county_id, f.documents
FROM air_first f JOIN air a USING (ai_combined)
"""

WATER_FACTS_SELECT = r"""
SELECT f.ai_combined, f.upload_id, f.address, string_split(f.city_state_zip, ',')[1] AS city,
       f.program, f.enforcement_action, f.enforcement_action_no AS enforcement_number,
       CASE WHEN regexp_full_match(split_part(regexp_replace(string_split(f.city_state_zip, ',')[3],
                                                             '^\s+|\s+$', '', 'g'), '-', 1),
                                   '[0-9]+(\.[0-9]+)?')
            THEN CAST(split_part(split_part(regexp_replace(string_split(f.city_state_zip, ',')[3],
                                                           '^\s+|\s+$', '', 'g'), '-', 1), '.', 1) AS INTEGER)
            ELSE 0 END AS zip_code,
       w.county_id, f.enforcement_action_issued, f.case_closed, f.media
FROM water_first f JOIN water w USING (ai_combined)
"""

AIR_FACTS_SQL = WAREHOUSE_CTES + AIR_FACTS_SELECT

WATER_FACTS_SQL = WAREHOUSE_CTES + WATER_FACTS_SELECT

STATE_WAGES_SQL = r"""
SELECT DISTINCT CAST(year AS INTEGER) AS year,
       CAST(regexp_replace(replace(wage, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) AS wage_that_year,
       date_created
FROM wage_sheet WHERE jurisdiction = 'ELMORA'
"""

COUNTY_WAGES_SQL = WAREHOUSE_CTES + "SELECT wage_for_county, year, county_id FROM county_wages"

ENFORCEMENT_SUMMARY_SQL = WAREHOUSE_CTES + "SELECT county, year, total_enforcements, source FROM summary"

ENFORCEMENT_SUMMARY_WATER_SQL = WAREHOUSE_CTES + """
SELECT c.county_name AS county, f.year, CAST(count(*) AS INTEGER) AS total_enforcements, 'water' AS source
FROM facts f JOIN counties c ON c.county_id = f.county_id
WHERE f.year IS NOT NULL AND f.source = lower('WATER')
GROUP BY 1, 2
"""

LIST_WAGES_SQL = WAREHOUSE_CTES + "SELECT county, year, wage AS wage_for_county FROM wage_rows"

OVERVIEW_SQL = WAREHOUSE_CTES + "SELECT county, year, total_enforcements, average_wage FROM overview"

OVERVIEW_PAGE_SQL = WAREHOUSE_CTES + """
SELECT county, year, total_enforcements, average_wage FROM overview
WHERE county ILIKE '%har%'
ORDER BY county, year LIMIT 1000
"""

COUNTY_YEAR_PANEL_SQL = WAREHOUSE_CTES + """
, grid AS (
    SELECT c.county, y.year
    FROM (SELECT DISTINCT county FROM overview WHERE average_wage IS NOT NULL) c,
         (SELECT CAST(range AS INTEGER) AS year
          FROM range((SELECT min(CAST(year AS INTEGER)) FROM wage_sheet),
                     (SELECT max(CAST(year AS INTEGER)) FROM wage_sheet) + 1)) y
)
SELECT g.county, g.year, CAST(coalesce(o.total_enforcements, 0) AS INTEGER) AS total_enforcements,
       o.average_wage
FROM grid g LEFT JOIN overview o ON o.county = g.county AND o.year = g.year
"""

COUNTY_SHARE_SQL = WAREHOUSE_CTES + """
SELECT county, year, total_enforcements,
       total_enforcements / sum(total_enforcements) OVER (PARTITION BY year) AS share
FROM summary
"""

WAGE_ENFORCEMENT_CORRELATION_SQL = WAREHOUSE_CTES + """
SELECT year, CAST(count(*) AS INTEGER) AS counties,
       CASE WHEN count(*) >= 3 AND var_pop(average_wage) > 0 AND var_pop(total_enforcements) > 0
            THEN corr(average_wage, total_enforcements) END AS correlation
FROM overview WHERE average_wage IS NOT NULL
GROUP BY year
"""

CHECK_WAREHOUSE_CONSTRAINTS_SQL = WAREHOUSE_CTES + f"""
, air_t AS ({AIR_FACTS_SELECT}),
water_t AS ({WATER_FACTS_SELECT}),
state_t AS ({STATE_WAGES_SQL})
SELECT 'county_name_length' AS rule, count(*) FILTER (WHERE length(county_name) > 50) AS violations FROM counties
UNION ALL SELECT 'state_enum', count(*) FILTER (WHERE state IS NULL OR state NOT IN ('EL', 'N/A')) FROM counties
UNION ALL SELECT 'air_city_length', count(*) FILTER (WHERE length(city) > 50) FROM air_t
UNION ALL SELECT 'air_text_length', count(*) FILTER (WHERE coalesce(greatest(length(ai_combined), length(achieved_date),
    length(action_description), length(address), length(documents)), 0) > 255) FROM air_t
UNION ALL SELECT 'water_text_length', count(*) FILTER (WHERE coalesce(greatest(length(ai_combined), length(upload_id),
    length(address), length(city), length(program), length(enforcement_action), length(enforcement_number),
    length(enforcement_action_issued), length(case_closed), length(media)), 0) > 255) FROM water_t
UNION ALL SELECT 'air_key_repeat', count(*) - count(DISTINCT ai_combined) FROM air_clean
UNION ALL SELECT 'water_key_repeat', count(*) - count(DISTINCT ai_combined) FROM water_clean
UNION ALL SELECT 'air_fk', count(*) FILTER (WHERE county_id IS NOT NULL
    AND county_id NOT IN (SELECT county_id FROM counties)) FROM air_t
UNION ALL SELECT 'water_fk', count(*) FILTER (WHERE county_id IS NOT NULL
    AND county_id NOT IN (SELECT county_id FROM counties)) FROM water_t
UNION ALL SELECT 'wage_fk', count(*) FILTER (WHERE year NOT IN (SELECT year FROM state_t)) FROM county_wages
"""

APPEND_NEW_AIR_FACTS_SQL = WAREHOUSE_CTES + f"""
, cutoff AS (SELECT max(fetch_id) AS c FROM fetch_log
             WHERE feed = 'air_enforcement' AND status = 200 AND requested_at < TIMESTAMP '2025-01-01'),
stored AS (SELECT DISTINCT ai_combined FROM air_clean WHERE fetch_id <= (SELECT c FROM cutoff)),
all_air AS ({AIR_FACTS_SELECT})
SELECT * FROM all_air WHERE ai_combined NOT IN (SELECT ai_combined FROM stored)
"""

RETRACT_SNAPSHOT_SQL = WAREHOUSE_CTES + r"""
, largest AS (SELECT fetch_id FROM air_actions GROUP BY fetch_id ORDER BY count(DISTINCT pos) DESC, fetch_id LIMIT 1),
others AS (SELECT *, row_number() OVER (PARTITION BY ai_combined ORDER BY fetch_id, pos) AS place,
                  regexp_replace(string_split(city_state_zip, ',')[3], '^\s+|\s+$', '', 'g') AS third
           FROM air_clean WHERE fetch_id <> (SELECT fetch_id FROM largest))
SELECT f.ai_combined, CASE WHEN o.fetch_id IS NULL THEN 'removed' ELSE 'replaced' END AS effect, o.fetch_id,
       o.achieved_date, o.action_description, o.addressinfo AS address, string_split(o.city_state_zip, ',')[1] AS city,
       CASE WHEN o.fetch_id IS NULL THEN NULL
            WHEN regexp_full_match(split_part(third, '-', 1), '[0-9]+(\.[0-9]+)?')
            THEN CAST(split_part(split_part(third, '-', 1), '.', 1) AS INTEGER) ELSE 0 END AS zip_code,
       l.county_id, o.documents
FROM air_first f
LEFT JOIN others o ON o.ai_combined = f.ai_combined AND o.place = 1
LEFT JOIN lookup l ON l.k = regexp_replace(replace(lower(regexp_replace(o.county, '^\s+|\s+$', '', 'g')), 'county', ''),
                                           '^\s+|\s+$', '', 'g')
WHERE f.fetch_id = (SELECT fetch_id FROM largest)
"""
