"""End-to-end pipeline jobs for the uploaded tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import union_all
from tabwright.session import run_concurrently
from tabwright.sources.storage import resolve_output_dir
from tabwright.sources.tables import read_table

# ID, date and free-text columns. Listed explicitly because duplicates or malformed values can defeat type inference.
EXCLUDED_FEATURES = {
    "subscribers": ("member_id", "joined_at"),
    "dwellings": ("listing_code", "listed_on", "blurb"),
    "assays": ("sample_id",),
}

EXAMPLE_RUNS = {
    "both": {"mode": "both"},
    "analysis_only": {"mode": "analysis"},
    "bad_target": {"mode": "both", "target": "no_such_column"},
}
