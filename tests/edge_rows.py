"""Twelve small raw rows covering the cleaning and counting edge cases.

Made up for the tests: ids, case numbers and places are invented.
"""

from pyspark.sql import DataFrame, SparkSession

from blotter.schema import RAW_SCHEMA

# (id, casenumber, date1, crimetype, description, location_description, arrest, ward, year, latitude)
EDGE = [
    (1, "C1", "01/15/2018 07:30:00 PM", "THEFT", "$500 AND UNDER", "STREET", True, 1.0, 2018, 41.75),
    (1, "C2", "01/16/2018 08:00:00 AM", "THEFT", "SIMPLE", "STREET", False, 1.0, 2018, 41.75),
    (2, "C2", "01/20/2018 12:05:00 AM", "ROBBERY", "ARMED: HANDGUN", "ALLEY", False, 2.0, 2018, 41.75),
    (3, "C1", "01/21/2018 09:00:00 AM", "THEFT", "SIMPLE", "STREET", False, 1.0, 2018, 41.75),
    (None, "C5", "01/22/2018 09:00:00 AM", "THEFT", "SIMPLE", "STREET", False, 1.0, 2018, 41.75),
    (6, None, "01/23/2018 09:00:00 AM", "THEFT", "SIMPLE", "STREET", False, 1.0, 2018, 41.75),
    (7, "C7", "01/24/2018 09:00:00 AM", "THEFT", "SIMPLE", None, False, 1.0, 2018, 41.75),
    (8, "C8", "03/11/2018 02:30:00 AM", "ASSAULT", "AGG PRO.EMP: OTHER", "SCHOOL, PUBLIC, BUILDING", True, 3.0,
     2018, None),
    (9, "C9", "unknown", "BATTERY", "AGGR BATTERY", "STREET", True, 1.0, 2018, 41.75),
    (10, "C10", "03/31/2018 12:05:00 PM", " Motor Vehicle Theft ", "SIMPLE", "STREET", False, None, 2018, 41.75),
    (11, "C11", "04/01/2018 01:00:00 AM", "ARSON", "SIMPLE", "ALLEY", None, 3.0, 2018, 41.75),
    (12, "C12", "04/02/2018 11:59:59 PM", "NARCOTICS", "MANU/DEL:CANNABIS", "STREET", True, 1.0, 2009, 41.75),
]


def edge_raw(spark: SparkSession, rows=EDGE) -> DataFrame:
    """The rows in the raw 22-column layout, other columns at fixed example values."""
    full = []
    for i, case, date1, ctype, desc, loc, arrest, ward, year, lat in rows:
        full.append((
            i, case, date1, "001XX N MAIN ST", "0486", ctype, desc, loc, arrest, False, 111, 7.0, ward, 32.0,
            "08B", 1176000.0, 1900000.0, year, "02/01/2018 03:00:00 PM", lat, -87.625, "(41.75, -87.625)",
        ))
    return spark.createDataFrame(full, RAW_SCHEMA)
