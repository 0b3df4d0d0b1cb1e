"""A seven-provider dataset written as parquet, with hand-checked expected results.

All names, NPIs and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

PAIR_SCHEMA = (
    "from_npi string, to_npi string, patient_count string, average_day_wait string, pair_year int, loaded_at timestamp"
)
UTIL_SCHEMA = (
    "npi string, nppes_provider_last_org_name string, nppes_provider_first_name string, nppes_credentials string, "
    "nppes_provider_gender string, nppes_entity_code string, nppes_provider_city string, nppes_provider_zip string, "
    "nppes_provider_state string, provider_type string, total_services string, total_unique_benes string, "
    "total_medicare_allowed_amt string"
)
QUALITY_SCHEMA = "npi string, final_mips_score string, score_source string, performance_year int"
REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp, result_view string, search string, zip_code string, seed_npi string"
)

LOAD = dt.datetime(2018, 3, 1, 12, 0, 0)

# (npi, entity, specialty, last name, first name, zip, allowed amount, beneficiaries)
PROVIDERS = [
    ("1", "I", "Urology", "ADAMS", "ANN", "021011234", "10000.99", "10"),
    ("2", "I", "Urology", "BAKER", "BO", "02101", "999.99", "2"),
    ("3", "O", "Nephrology", 'CITY "LAB", INC', None, "100019999", "5000", "4"),
    ("4", "O", "Urology", "DELTA GROUP", None, "02101", "800", "2"),
    ("5", "I", "Urology", "EVANS", "EVE", "02101", "700", "7"),
    ("6", "I", "Urology", "FOX", "FAY", "021", "500", "0"),
    ("7", "I", "Nephrology", "GRAY", "GUS", None, "abc", "5"),
]

SCORES = [("1", "88.9"), ("1", "88.1"), ("2", "70"), ("2", "95.5"), ("7", None), ("99", "50")]

# (from, to, patients, wait)
PAIRS = [
    ("1", "2", "25", "3.9"),
    ("1", "2", "25", "3.1"),
    ("2", "1", "30", "9.99"),
    ("2", "3", "21", "0"),
    ("1", "3", "20", "5"),
    ("3", "7", "40", "10.0"),
    ("2", "2", "22", "2"),
    ("6", "1", "11", "30"),
    ("4", "1", "50", "1"),
    ("1", "98", "60", "2"),
    ("97", "98", "60", "2"),
]

REQUESTS = [
    (1, "specialists", "`Urology`", None, None),
    (2, "specialists", " Urology\t", "02101", None),
    (3, "network", "`Urology`", None, None),
    (4, "influence", "`Urology`", None, " 1 "),
    (5, "specialists", "urology", None, None),
    (6, "influence", "Urology", None, "404"),
]


def write_golden(spark: SparkSession, folder: str) -> str:
    """Write the four raw tables under ``folder`` and return it."""
    util = [(n, ln, fn, None, None, ent, "CITY", z, "MA", spec, "1", benes, amt) for n, ent, spec, ln, fn, z, amt, benes in PROVIDERS]
    spark.createDataFrame(util, UTIL_SCHEMA).write.parquet(os.path.join(folder, "provider_utilization.parquet"))
    quality = [(n, s, "individual", 2017) for n, s in SCORES]
    spark.createDataFrame(quality, QUALITY_SCHEMA).write.parquet(os.path.join(folder, "quality_scores.parquet"))
    pairs = [(f, t, c, w, 2017, LOAD) for f, t, c, w in PAIRS]
    spark.createDataFrame(pairs, PAIR_SCHEMA).write.parquet(os.path.join(folder, "provider_pairs.parquet"))
    reqs = [(i, LOAD, v, s, z, seed) for i, v, s, z, seed in REQUESTS]
    spark.createDataFrame(reqs, REQUEST_SCHEMA).write.parquet(os.path.join(folder, "search_requests.parquet"))
    return folder
