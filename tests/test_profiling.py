from datetime import datetime
from decimal import Decimal

import pytest

from tabwright.profiling import queries
from tabwright.profiling.profile import Profile
from tests.support import NAN, JobResults, read_pandas, make_upload_df

COLUMN_SPECS = {
    "user_id bigint": ("id", lambda n: 2**62 + n),
    "`weight (kg).1` double": ("numeric", lambda n: NAN if n == 0 else n / 3),
    "stars int": ("categorical", lambda n: n % 4),
    "price decimal(8,2)": ("numeric", lambda n: Decimal(n) / 4),
    "active boolean": ("binary", lambda n: n % 3 == 0),
    "seen timestamp": ("datetime", lambda n: datetime(2024, 1, 1)),
    "day string": ("datetime", lambda n: "2024-02-30" if n == 0 else " 2024-02-29\t"),
    "code string": ("id", lambda n: f"c{n}"),
    "nothing string": ("categorical", lambda n: None),
    "tags array<int>": ("other", lambda n: [n] if n % 2 else None),
    "note string": ("text", lambda n: "one two\N{NO-BREAK SPACE}three four five six"),
}


@pytest.fixture(scope="module")
def profile(spark):
    rows = [
        [make_value(n) for _, make_value in COLUMN_SPECS.values()] for n in range(100)
    ]
    return Profile(make_upload_df(spark, ", ".join(COLUMN_SPECS), rows))


def test_infers_semantic_types_for_mixed_schema(profile):
    assert [column.semantic_type for column in profile.columns.values()] == [
        kind for kind, _ in COLUMN_SPECS.values()
    ]


def test_large_ids_stay_distinct_and_missing_values_are_counted(profile):
    assert profile.columns["user_id"].n_unique == 100
    assert [
        profile.columns[name].missing_count
        for name in ("weight (kg).1", "nothing", "tags")
    ] == [1, 100, 50]


@pytest.fixture(scope="module")
def results(spark, small_dir, tmp_path_factory):
    jobs = [queries.approx_column_profile, queries.profile_report]
    return JobResults(spark, small_dir, jobs, tmp_path_factory.mktemp("output"))


def test_approx_profile_is_within_error_bounds(results, small_dir):
    purchases = read_pandas(small_dir, "purchases")
    approx_profile = results[queries.approx_column_profile]
    assert len(approx_profile) == 21 and approx_profile.q50.count() == 7
    for row in approx_profile.itertuples():
        values = purchases[row.column_name].dropna()
        assert row.n_present == len(values)
        assert row.approx_unique == pytest.approx(values.nunique(), rel=0.03)
    for row in approx_profile.dropna().itertuples():
        values = purchases[row.column_name].dropna()
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        for probability, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert (
                (values < estimate).mean() - 0.01
                <= probability
                <= (values <= estimate).mean() + 0.01
            )


def test_profile_report_assigns_severity_to_most_incomplete_columns(results):
    severity = (
        results.written(queries.profile_report, "most_incomplete")
        .set_index("column_name")
        .severity
    )
    assert severity[["remark", "parcel_weight", "shipping_cost"]].tolist() == [
        "high",
        "medium",
        "low",
    ]
