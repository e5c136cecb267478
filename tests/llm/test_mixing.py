import math
from collections import Counter

import pytest

from tabwright.limits import BROADCAST_BYTES
from tabwright.llm import queries
from tabwright.llm.mixing import (
    mix_sources,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.support import DOCUMENT_SCHEMA, with_conflicting_columns
from tests.support import read_pandas, make_df

SIZE_SCHEMA = "doc_id long, source string, size long"


def reference_targets(sizes: dict, volume: float, max_rate: float) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, {}
    while weights:
        size_per_weight = (volume * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            name
            for name in weights
            if size_per_weight * weights[name] > max_rate * sizes[name]
        ]
        if not capped:
            return targets | {
                name: size_per_weight * weight for name, weight in weights.items()
            }
        targets |= {name: max_rate * sizes[name] for name in capped}
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
    return targets


@pytest.mark.parametrize(
    "broadcast_bytes, volume", [(1 << 20, 1.5), (0, 0.7), (1 << 20, 3.0)]
)
def test_sampling_meets_capped_and_redistributed_targets(
    spark, configure, broadcast_bytes, volume
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    counts = {
        "Z": 500,
        "a": 9000,
        "b": 2000,
        "é": 3000,
        "\U0001f600": 2500,
        "￮": 1500,
        None: 4000,
    }
    rows = [(name, 10) for name, count in counts.items() for _ in range(count)] + [
        ("hollow", 0),
        ("hollow", None),
    ]
    docs = make_df(spark, SIZE_SCHEMA, [(i, *row) for i, row in enumerate(rows)])
    plan = plan_mix(docs, round_robin_weights((5, 2, 1)), volume, 2.0).collect()
    expected = reference_targets(
        {name: 10 * count for name, count in counts.items()} | {"hollow": 0},
        volume,
        2.0,
    )
    assert len(plan) == len(rows)
    assert {row.source: row.target for row in plan} == pytest.approx(expected)
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2 for row in plan
    )
    for name, count in counts.items():
        sampled_size = sum(10 * row.copies for row in plan if row.source == name)
        assert abs(sampled_size - expected[name]) < 4 * 10 * math.sqrt(count / 4)


def test_mix_preserves_columns_and_is_independent_of_partitioning(spark):
    rows = [(i, "one two", None, "ab"[i % 2]) for i in range(200)] + [
        (None, None, None, "a"),
        (7, "x", None, None),
    ]
    weights = weights_by_name({"a": 4, "b": 1})
    mixes = []
    for partitions in (1, 5):
        docs = with_conflicting_columns(
            make_df(spark, DOCUMENT_SCHEMA, rows, partitions)
        )
        mixed_df = mix_sources(docs, weights, volume=1.25)
        assert mixed_df.dtypes == docs.dtypes
        mixes.append(
            Counter((row.doc_id, row.source, row.copies) for row in mixed_df.collect())
        )
    assert mixes[0] == mixes[1]
    assert {(source, sentinel, n) for (_, source, sentinel), n in mixes[0].items()} == {
        ("a", "own", 2),
        ("b", "own", 1),
    }
    assert 30 < sum(source == "b" for _, source, _ in mixes[0]) < 70


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(
            make_df(spark, DOCUMENT_SCHEMA, []), round_robin_weights((1,))
        ).collect()
        == []
    )


def test_job_reports_sizes_and_targets(spark, small_dir):
    docs = read_pandas(small_dir, "documents").set_index("doc_id").sort_index()
    result = (
        queries.source_mix(spark, small_dir).toPandas().set_index("doc_id").sort_index()
    )
    sizes = docs.text.map(lambda text: len(text.encode().split()))
    targets = reference_targets(sizes.groupby(docs.source).sum().to_dict(), 1.5, 2.0)
    assert result["size"].tolist() == sizes.tolist()
    assert result.target.tolist() == pytest.approx(docs.source.map(targets).tolist())
    assert (result.taken <= 2 * sizes).all() and result.taken.sum() == pytest.approx(
        1.5 * sizes.sum(), rel=0.06
    )
