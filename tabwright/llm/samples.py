"""Bounded, class-balanced training samples for the text classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    expr,
    length,
    lit,
    xxhash64,
)

from tabwright.operators.lookup import Lookup
from tabwright.operators.sampling import uniform_hash_expr


def is_held_out(doc_id: Column) -> Column:
    """Return whether the id is in the deterministic 25% holdout set used for evaluation. False for a null id."""
    return coalesce(crc32(doc_id.cast("string")) % 4 == 2, lit(False))


def sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, max_docs: int, max_chars: int | None = None
) -> DataFrame:
    """Return a hash-based stratified sample of distinct, untruncated texts as (``label``, ``text``, ``class_size``).

    ``texts`` is (``doc_id``, ``text``) and ``labels`` is (``doc_id``, ``label``); null ids and labels are ignored.
    The limits are split about evenly across classes, and a class below its quota is included in full. The last
    text of a class may exceed its character quota.
    """
    labels = labels.dropna()
    class_sizes = Lookup.of(
        labels.groupBy("label").agg(count("*").alias("class_size")),
        ["label"],
        "class_size",
    )
    n_classes = max(class_sizes.table.count(), 1)
    # A row's uniform hash times its class size estimates its rank in the class, which avoids a full sort per class.
    approx_rank = expr(uniform_hash_expr(["doc_id"])) * col("class_size")
    sampled_labels = (
        class_sizes.attach(labels)
        .where(approx_rank < max_docs / n_classes)
        .orderBy(approx_rank, "doc_id")
        .limit(max_docs)
    )
    sample = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("label", "text", "class_size")
        .distinct()
    )
    if max_chars is None:
        return sample
    label_window = Window.partitionBy("label").orderBy(xxhash64("text"))
    sample = sample.withColumn(
        "chars_before", F.sum(length("text")).over(label_window) - length("text")
    )
    return sample.where(col("chars_before") <= max_chars // n_classes).drop(
        "chars_before"
    )
