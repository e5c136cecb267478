"""Training and scoring jobs for the datasets uploaded to the service."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat
from tabwright.evaluation.scores import score
from tabwright.features.encoding import TargetEncoder
from tabwright.features.scaling import fit_standard
from tabwright.functions.columns import ROW_NO
from tabwright.functions.sql import aliased_columns, number
from tabwright.models import folds
from tabwright.models.catalog import (
    DEFAULT_RECOMMENDATIONS,
    get_candidate_recipes,
    get_recipes,
)
from tabwright.models.churn import fit_churn_model
from tabwright.models.folds import FOLD_COL, LABEL_COL, N_FOLDS
from tabwright.models.nearest import leave_one_out
from tabwright.models.outputs import (
    predicted_label,
    class_probability_expr,
    with_predictions,
)
from tabwright.models.training_set import TrainingSet, zero_filled_array_expr
from tabwright.models.trial import cross_validate, train
from tabwright.profiling.profile import Profile
from tabwright.sources import tables
from tabwright.sources.storage import (
    resolve_output_dir,
    create_small_df,
    write_table,
    write_tables,
)
from tabwright.sources.tables import (
    ASSAY_READING_COLUMNS,
    CHURN,
    DWELLING_NUMERIC_COLUMNS,
    MEMBER_NUMERIC_COLUMNS,
    OUTCOME,
    RENT,
    read_table,
)
from tabwright.tasks import CLASSIFICATION, REGRESSION, Target

KNN_FEATURES = ("floor_area", "building_age", "km_to_center", "service_charge")
N_NEIGHBOURS = 5


def stratified_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign purchases to five folds in file order, stratified by order status."""
    labelled_df = (
        read_table(spark, sf_dir, "purchases")
        .select(ROW_NO, "order_status")
        .where("order_status is not null")
    )
    return folds.with_ordered_folds(labelled_df, ["order_status"]).withColumnRenamed(
        FOLD_COL, "fold"
    )


def logistic_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the coefficients of a regularized logistic regression of churn on standardized numeric member features."""
    model, n_rows = fit_churn_model(tables.read_labelled_subscribers(spark, sf_dir))
    linear_model = model and model.ensemble.members["logistic"]
    coefficients = (
        [*linear_model.weights[:, 1], linear_model.bias[1]] if linear_model else []
    )
    rows = [
        (term, float(value), n_rows)
        for term, value in zip([*MEMBER_NUMERIC_COLUMNS, "intercept"], coefficients)
    ]
    return create_small_df(
        spark, rows, "term string, coefficient double, n_rows bigint"
    )


def penalized_linear_fits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the coefficients and training R-squared of ridge, lasso and elastic net models of rent."""
    training_set = _build_standardized_training_set(
        tables.read_priced_dwellings(spark, sf_dir), RENT, DWELLING_NUMERIC_COLUMNS
    )
    schema = "model_name string, term string, coefficient double, train_r2 double"
    if not training_set.n_rows:
        return create_small_df(spark, [], schema)
    models = train(training_set, get_recipes(["ridge", "lasso", "elastic_net"]))
    predictions_df = with_predictions(
        training_set.rows.withColumnRenamed(LABEL_COL, "actual"), models
    )
    r2_scores = predictions_df.agg(
        *aliased_columns(**{name: score(REGRESSION, f"{name}[0]") for name in models})
    ).first()
    rows = [
        (name, term, float(value), r2_scores[name])
        for name, model in models.items()
        for term, value in zip(
            [*DWELLING_NUMERIC_COLUMNS, "intercept"],
            [*model.weights[:, 0], *model.bias],
        )
    ]
    return create_small_df(spark, rows, schema)


def knn_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each listing's rent from its five exact nearest neighbours, excluding the listing itself."""
    features_expr = fit_standard(
        tables.read_priced_dwellings(spark, sf_dir), KNN_FEATURES
    ).vector()
    features_df = read_table(spark, sf_dir, "dwellings").select(
        ROW_NO, *aliased_columns(label=number("rent"), features=features_expr)
    )
    knn_df = leave_one_out(features_df, N_NEIGHBOURS, n_classes=0, approximate=False)
    return knn_df.selectExpr(ROW_NO, "output[0] as predicted", "max_distance")


def approx_knn_classification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each assay from its five approximate nearest labelled neighbours, using all 64 readings."""
    assays_df = read_table(spark, sf_dir, "assays")
    classes = folds.find_classes(assays_df, "outcome")
    features_expr = fit_standard(
        assays_df.where("outcome is not null"), ASSAY_READING_COLUMNS
    ).vector()
    features_df = assays_df.select(
        ROW_NO,
        folds.class_index("outcome", classes).alias("label"),
        *aliased_columns(features=features_expr),
    )
    knn_df = leave_one_out(features_df, N_NEIGHBOURS, len(classes), approximate=True)
    predicted_col = predicted_label("output", classes).cast("string")
    return knn_df.select(
        ROW_NO, "neighbours", "mean_distance", predicted_col.alias("predicted")
    )


def kernel_svm_out_of_fold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each labelled assay's out-of-fold outcome prediction from an RBF kernel classifier."""
    training_set = _build_standardized_training_set(
        tables.read_labelled_assays(spark, sf_dir),
        OUTCOME,
        ASSAY_READING_COLUMNS,
        N_FOLDS,
    )
    return _predict_out_of_fold(training_set, ["kernel_svm"]).selectExpr(
        ROW_NO, "string(actual)", "fold", "string(predicted)"
    )


def forest_out_of_fold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each member's out-of-fold churn probability from a decision tree, a random forest and extra trees."""
    members_df = tables.read_labelled_subscribers(spark, sf_dir)
    training_set = TrainingSet.from_table(
        members_df,
        CHURN,
        MEMBER_NUMERIC_COLUMNS,
        zero_filled_array_expr(MEMBER_NUMERIC_COLUMNS),
        N_FOLDS,
    )
    return _predict_out_of_fold(
        training_set, ["decision_tree", "random_forest", "extra_trees"]
    ).selectExpr(
        ROW_NO,
        "model_name",
        "actual",
        "fold",
        f"{class_probability_expr('output', 1)} as p_yes",
        "if(p_yes > 0.5, 'yes', 'no') as predicted",
    )


def boosting_out_of_fold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's out-of-fold rent prediction from boosted trees, target-encoding district out of fold."""
    listings_df = tables.read_priced_dwellings(spark, sf_dir).selectExpr(
        ROW_NO,
        f"rent as {LABEL_COL}",
        "district",
        f"{zero_filled_array_expr(DWELLING_NUMERIC_COLUMNS)} as numbers",
    )
    folds_df = folds.with_shuffled_folds(listings_df, [])
    encoded_df = TargetEncoder.fit(
        folds_df, "district", LABEL_COL, FOLD_COL, N_FOLDS
    ).attach(folds_df, "codes")
    features_df = encoded_df.withColumn("features", concat("numbers", "codes"))
    training_set = TrainingSet.of(
        features_df,
        [*DWELLING_NUMERIC_COLUMNS, "district"],
        [],
        N_FOLDS,
        per_fold=["district"],
    )
    predictions_df = _predict_out_of_fold(training_set, ["gradient_boosting"])
    return predictions_df.selectExpr(
        ROW_NO, "actual", "fold", "predicted", "actual - predicted as residual"
    )


def _build_standardized_training_set(
    df: DataFrame, target: Target, feature_cols: Sequence[str], n_folds: int = 0
) -> TrainingSet:
    return TrainingSet.from_table(
        df, target, feature_cols, fit_standard(df, feature_cols).vector(), n_folds
    )


def _predict_out_of_fold(
    training_set: TrainingSet, model_names: Sequence[str]
) -> DataFrame:
    """Return out-of-fold predictions. Raise if any model fails, since its rows would otherwise be silently missing."""
    trial = cross_validate(training_set, get_recipes(model_names))
    if trial.failures and training_set.n_rows:
        raise RuntimeError(f"Cross-validation failed: {trial.failures}")
    return trial.held_out()
