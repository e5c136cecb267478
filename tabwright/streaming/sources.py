"""Streaming Parquet file sources for the service's tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "purchases": """row_no bigint, order_id bigint, customer_id bigint, ordered_at timestamp, ship_region string,
        channel string, category string, payment_type string, product string, currency string, ship_date string,
        parcel_weight string, gift boolean, total_sales double, quantity bigint, unit_price double, discount double,
        shipping_cost double, delivery_days double, rating double, remark string, order_status string""",
    "scoring_requests": """request_id bigint, requested_at timestamp, age double, tenure_months double, income double,
        monthly_fee double, usage_hours double, score double, support_calls bigint, gender string, plan_tier string,
        city string, autopay boolean""",
    "class_predictions": """row_no bigint, model_name string, fold int, scored_at timestamp, actual string,
        predicted string, refit_predicted string, probabilities array<double>""",
}

# Split a backlog into micro-batches, so that a failure only requires reprocessing one batch.
MAX_FILES_PER_TRIGGER = 1000


def read_stream(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a table (a single file or a growing directory) as a stream with its declared schema."""
    # The file source only accepts a single file when it is given as a glob pattern.
    path_glob = f"{input_dir}/{{{table_name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
        .parquet(path_glob)
    )
