"""A small invented source folder with the odd cases the rules must handle.

All names, facilities and wages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from countywatch.sources.tables import SCHEMAS

T0 = "T00:00:00.000"

# (fetch_id, pos, ai, facility_name, county, action_description, achieved_date, addressinfo,
#  city_state_zip, documents)
AIR = [
    (1, 0, "1", "Mill", "Alder", "1A - Notice", "2021-03-01" + T0, "1 Main St", "Oakton,EL,21001-1234", None),
    (1, 0, "1", "Mill", "Alder", "1A - Notice", "2021-03-01" + T0, "1 Main St", "Oakton,EL,21001-1234", None),
    (1, 1, "1", "Mill", "Alder", "2B - Order", "2022-05-01" + T0, "1 Main St", "Oakton,EL,21001", None),
    (1, 2, "2", "Pier", "Alder City", "1A - Notice", "2021-07-09" + T0, "2 Dock Rd", "Alder,EL, 21002",
     {"url": "https://records.example.org/doc?ID=77"}),
    (1, 3, "3", "Kiln", "St. Brice's", "1A - Notice", "2023-01-02" + T0, "3 Kiln Ln", "Elm,EL,none", None),
    (1, 4, "4", "Yard", None, "1A - Notice", "2021-04-04" + T0, "4 Yard Ave", "Elm,EL", {"url": None}),
    (1, 5, "5", "Depot", "Cedar", "1A - Notice", "unknown", "5 Depot Way", "Ash,EL,01234", None),
]

# (fetch_id, pos, ai_id, ai_name, county, upload_id, address, city_state_zip, program,
#  enforcement_action, enforcement_action_no, enforcement_action_issued, case_closed, media)
WATER = [
    (2, 0, "10", "Dock", "Alder", "20210101-00", "10 Quay", "Oakton,EL,21001", "Industrial Discharge",
     "Consent Order", "IND-21-1", "2021-01-05" + T0, "2021-11-30" + T0, "Surface Water"),
    (2, 1, "11", "Weir", "CEDAR", "20210101-00", "11 Weir", "Ash,EL,21003", "Oil Control",
     "Notice of Violation", "OIL-21-2", "2021-06-01" + T0, "2022-02-02" + T0, None),
    (2, 2, "12", "Pump", "Cedar", "20210101-00", "12 Pump", "Ash,EL,21003", "Oil Control",
     "Notice of Violation", "OIL-21-3", "2021-07-01" + T0, None, "Soil"),
    (2, 3, "13", "Barge", "Outside of Elmora", "20210101-00", "13 Barge", "Far,ZZ,99999", None,
     "Consent Order", "CON-22-4", "2022-01-01" + T0, "2022-06-06" + T0, "Wetlands"),
]

# (date_created, year, jurisdiction, wage)
WAGES = [
    ("01/15/2025", "2021", "ELMORA", "50,000"), ("01/15/2025", "2021", "Alder City", "61,000"),
    ("01/15/2025", "2021", "Alder County", " 52,000 "), ("01/15/2025", "2021", "St. Brice's County", "47,000"),
    ("01/15/2025", "2021", "Cedar County", "40000"),
    ("01/15/2025", "2022", "ELMORA", "51,500"), ("01/15/2025", "2022", "Alder City", "63,000"),
    ("01/15/2025", "2022", "Alder County", "54,000"), ("01/15/2025", "2022", "St. Brice's County", "47,000"),
    ("01/15/2025", "2022", "Cedar County", "41,000"),
]

FETCHES = [
    (1, "air_enforcement", "file:///air", dt.datetime(2024, 7, 1, 6, 0), 200, None, 100),
    (2, "water_enforcement", "file:///water", dt.datetime(2024, 7, 1, 6, 1), 200, None, 100),
]

# The overview the fixture must give: (county, year, total_enforcements, average_wage).
OVERVIEW = [
    ("Alder", 2021, 2, 52000.0), ("Alder", 2022, 0, 54000.0),
    ("Alder City", 2021, 1, 61000.0), ("Alder City", 2022, 0, 63000.0),
    ("Cedar", 2021, 0, 40000.0), ("Cedar", 2022, 1, 41000.0),
    ("Outside of Elmora", 2022, 1, None),
    ("St. Brice's", 2021, 0, 47000.0), ("St. Brice's", 2022, 0, 47000.0), ("St. Brice's", 2023, 1, None),
]

SUMMARY = [
    ("Alder", 2021, 2, "air"), ("Alder City", 2021, 1, "air"), ("Cedar", 2022, 1, "water"),
    ("Outside of Elmora", 2022, 1, "water"), ("St. Brice's", 2023, 1, "air"),
]

COUNTIES = [
    (1, "Alder", "EL"), (2, "Alder City", "EL"), (3, "CEDAR", "EL"), (4, "Cedar", "EL"),
    (5, "Outside of Elmora", "N/A"), (6, "St. Brice's", "EL"),
]


def write_tables(spark, folder: str, air=AIR, water=WATER, wages=WAGES, fetches=FETCHES, landed=()) -> str:
    """Write the given rows as a source folder of Parquet tables."""
    os.makedirs(folder, exist_ok=True)
    for name, rows in (("air_actions", air), ("water_actions", water), ("wage_sheet", wages),
                       ("fetch_log", fetches), ("landed_files", landed)):
        spark.createDataFrame(list(rows), SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
