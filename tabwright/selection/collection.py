"""Build the model selector's training data: meta-features and model scores for every downloaded dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr

from tabwright.features.quick_prep import MIN_ROWS, prepare_cells
from tabwright.functions.columns import ROW_NO
from tabwright.functions.sql import clamp, typed_literal, aliased_columns
from tabwright.functions.text import parse_number
from tabwright.models.catalog import MODELS_BY_TASK, get_recipes
from tabwright.operators.lookup import Lookup
from tabwright.selection.meta_features import IS_CLASSIFICATION, Datasets
from tabwright.selection.records import write_records
from tabwright.selection.trials import score_datasets
from tabwright.session import run_concurrently
from tabwright.sources.csv_lines import ParsedFiles, parse_files
from tabwright.sources.storage import (
    is_write_complete,
    materialize,
    write_table,
    write_tables,
)
from tabwright.tasks import CLASSIFICATION, REGRESSION, TASKS

FALLBACK_SCORES = {CLASSIFICATION: 0.5, REGRESSION: 0.0}


def collect_benchmarks(
    catalog: DataFrame,
    lines: DataFrame,
    output_dir: str,
    tasks: Sequence[str] = TASKS,
    overwrite: bool = False,
) -> DataFrame:
    """Return one row per downloaded dataset of ``tasks`` with its ``status`` and, if 'ok', meta-features and scores.

    Valid datasets are written as JSON records, and skipped ones are counted by status. Tasks that already have
    results in ``output_dir`` are read back instead of recomputed, unless ``overwrite`` is set.
    """
    spark = catalog.sparkSession
    pending_tasks = [
        task
        for task in tasks
        if overwrite or not is_write_complete(spark, f"{output_dir}/outcomes/{task}")
    ]
    if pending_tasks:
        outcomes = materialize(_benchmark_datasets(catalog, lines, pending_tasks))
        records = outcomes.where("status = 'ok'").selectExpr(
            "dataset_id as record_no",
            "dataset_id",
            "dataset_name",
            "task_type",
            "current_timestamp() as collected_at",
            "n_rows",
            "bigint(n_cols)",
            "meta_features",
            "model_scores",
        )
        write_records(
            records, output_dir, keep_other_tasks=set(pending_tasks) != set(TASKS)
        )
        # Write the outcomes last because they serve as each task's completion marker.
        outcomes_by_task = {
            task: outcomes.where(col("task_type") == task) for task in pending_tasks
        }
        write_tables(spark, f"{output_dir}/outcomes", outcomes_by_task)
    all_outcomes = spark.read.parquet(
        *(f"{output_dir}/outcomes/{task}" for task in tasks)
    )
    write_table(
        all_outcomes.groupBy("task_type", "status").agg(count("*").alias("n_datasets")),
        output_dir,
        "status_counts",
    )
    return all_outcomes


def _benchmark_datasets(
    catalog: DataFrame, lines: DataFrame, tasks: Sequence[str]
) -> DataFrame:
    task_type = expr(f"if(n_classes >= 2, '{CLASSIFICATION}', '{REGRESSION}')")
    task_datasets = catalog.where(task_type.isin(*tasks)).select(
        "dataset_id", "dataset_name", "default_target", task_type.alias("task_type")
    )
    line_counts = lines.groupBy("dataset_id").agg(count("*").alias("n_lines"))
    dataset_lookup = Lookup.of(
        task_datasets.join(line_counts, "dataset_id"), ["dataset_id"], weight="n_lines"
    )
    parsed = parse_files(dataset_lookup.attach(lines))
    layouts = materialize(_layouts(dataset_lookup.table, parsed))

    valid_lookup = Lookup.of(
        layouts.where("status = 'ok'").drop("dataset_name"),
        ["dataset_id"],
        weight="n_rows",
    )
    rows = materialize(
        valid_lookup.attach(parsed.records).selectExpr(
            "dataset_id",
            "task_type",
            f"line_no as {ROW_NO}",
            f"transform(number_places, place -> {parse_number('fields[place]')}) as numbers",
            "transform(other_places, place -> fields[place]) as others",
            "fields[target_place] as target_text",
            f"{parse_number('fields[target_place]')} as target_number",
        )
    )
    metadata_df = valid_lookup.table.selectExpr(
        "dataset_id",
        "task_type",
        "array_size(number_places) as n_numbers",
        "array_size(other_places) as n_others",
    )
    meta_features_df, scores_df = run_concurrently(
        catalog.sparkSession,
        [
            lambda: Datasets.of(metadata_df, rows).vectors(),
            lambda: materialize(_score_models(metadata_df, rows)),
        ],
    )
    best_expr = "array_min(transform(model_scores, s -> struct(-s.score as loss, s.model_name as name, s.score as score)))"
    return (
        layouts.join(meta_features_df, "dataset_id", "left")
        .join(scores_df, "dataset_id", "left")
        .selectExpr(
            "dataset_id",
            "task_type",
            "status",
            "if(status = 'ok', n_rows, null) as n_rows",
            "if(status = 'ok', n_cols, null) as n_cols",
            "meta_features",
            "array_size(model_scores) as n_models",
            f"{best_expr}.name as best_model",
            f"{best_expr}.score as best_score",
            "dataset_name",
            "model_scores",
        )
    )


def _layouts(datasets_df: DataFrame, parsed: ParsedFiles) -> DataFrame:
    """Return each dataset's ``status`` and the field indices of its target, numeric and non-numeric columns."""
    schemas_df = parsed.columns.groupBy("dataset_id").agg(
        *aliased_columns(
            columns="""sort_array(collect_list(struct(column_no - 1 as place, column_name as name,
                inferred_type in ('integer', 'double') as is_number, 2 * n_missing < n_rows as is_filled)))""",
            n_rows="max(n_rows)",
        )
    )
    return (
        datasets_df.join(schemas_df, "dataset_id", "left")
        .join(parsed.rejected, "dataset_id", "left")
        .withColumn(
            "target_place",
            expr("get(filter(columns, c -> c.name = default_target), 0).place"),
        )
        .withColumn("features", expr("filter(columns, c -> c.place != target_place)"))
        .selectExpr(
            "dataset_id",
            "dataset_name",
            "task_type",
            f"""case when reason is not null then 'unreadable'
                when coalesce(n_rows, 0) < {MIN_ROWS} then 'too_small'
                when target_place is null then 'no_target'
                when not exists(features, c -> c.is_filled) then 'no_features'
                else 'ok' end as status""",
            "n_rows",
            "array_size(columns) as n_cols",
            "target_place",
            "filter(features, c -> c.is_number).place as number_places",
            "filter(features, c -> not c.is_number).place as other_places",
        )
    )


def _score_models(metadata_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Apply basic preprocessing and return every candidate model's score per dataset as ``model_scores``."""
    # The target is preprocessed along with the features, as column 0.
    cells_expr = f"""concat(
        array(struct(if({IS_CLASSIFICATION}, null, target_number) as number,
            if({IS_CLASSIFICATION}, target_text, null) as text)),
        transform(numbers, x -> struct(x as number, string(null) as text)),
        transform(others, x -> struct(double(null) as number, x as text)))"""
    raw_cells = rows.selectExpr(
        "dataset_id", ROW_NO, f"posexplode({cells_expr}) as (column_no, cell)"
    )
    prepared_cells = prepare_cells(
        raw_cells.select("dataset_id", ROW_NO, "column_no", "cell.*")
    )
    feature_expr = "if(column_no = 0 or is_sparse, null, struct(column_no, scaled))"
    vectors_df = prepared_cells.groupBy("dataset_id", ROW_NO).agg(
        *aliased_columns(
            label="max(if(column_no = 0, value, null))",
            n_classes="int(max(if(column_no = 0, n_texts, null)))",
            features=f"sort_array(collect_list({feature_expr})).scaled",
        )
    )
    recipes_by_task = {task: get_recipes(MODELS_BY_TASK[task]) for task in TASKS}
    scores_df = score_datasets(
        materialize(vectors_df.where("label is not null")), recipes_by_task
    )
    candidates = metadata_df.select(
        "dataset_id",
        typed_literal(FALLBACK_SCORES, "map<string,double>")[col("task_type")].alias(
            "if_failed"
        ),
        explode(
            typed_literal(MODELS_BY_TASK, "map<string,array<string>>")[col("task_type")]
        ).alias("model_name"),
    )
    score_expr = f"struct(model_name, {clamp('coalesce(nanvl(score, null), if_failed)', 0, 1)} as score)"
    scored_df = candidates.join(scores_df, ["dataset_id", "model_name"], "left")
    return scored_df.groupBy("dataset_id").agg(
        *aliased_columns(model_scores=f"sort_array(collect_list({score_expr}))")
    )
