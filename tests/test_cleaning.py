from datetime import date

import numpy as np
import pandas as pd
import pytest
from tabwright.cleaning.coercion import coerce_columns
from tests.support import by_key, make_upload_df


def test_unparseable_numbers_and_dates_are_nulled_and_flagged(spark):
    # The malformed values are synthetic.
    numbers = {" .75\N{NO-BREAK SPACE}": 0.75, "2.": 2.0, "-1E+2": -100.0}
    numbers |= dict.fromkeys(
        ["1,5", "4d", "NaN", "1e999", "\N{ARABIC-INDIC DIGIT THREE}"]
    )
    date_strings = [
        "\t2024-02-29",
        "0001-01-01",
        "2023-02-29",
        "0000-01-01",
        "2024-1-5",
        "2024",
        "2024-01-01T00",
        "",
    ]
    df = make_upload_df(
        spark, "x string, d string", [*zip(numbers, date_strings), (None, None)]
    )
    rows = coerce_columns(df, ["x"], ["d"]).orderBy("row_no").collect()
    assert [row.x for row in rows] == [*numbers.values(), None]
    assert [row.d for row in rows] == [date(2024, 2, 29), date(1, 1, 1), *[None] * 7]
    assert [row.x_failed for row in rows] == [False] * 3 + [True] * 5 + [False]


def clean_with_pandas(raw: pd.DataFrame) -> pd.DataFrame:
    cleaned = (
        raw.sort_values("row_no")
        .drop_duplicates(raw.columns[1:])
        .reset_index(drop=True)
    )
    cleaned["income_missing"] = cleaned.income.isna().astype("int32")
    cleaned["joined_at"] = cleaned.joined_at.ffill().bfill()
    for name in ("age", "tenure_months", "income", "monthly_fee", "usage_hours"):
        impute_with_mean = (
            cleaned[name].isna().mean() < 0.05 and abs(raw[name].skew()) <= 1
        )
        values = cleaned[name].fillna(
            cleaned[name].mean() if impute_with_mean else cleaned[name].median()
        )
        q1, q3 = values.quantile([0.25, 0.75])
        clipped = values.clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        cleaned[name] = clipped if (clipped != values).mean() < 0.05 else values
    for name in ("gender", "plan_tier", "city", "churned"):
        values = cleaned[name].fillna(
            cleaned[name].mode()[0] if cleaned[name].isna().mean() < 0.1 else "Missing"
        )
        normalized = values.groupby(values.str.strip().str.lower()).transform(
            lambda variants: variants.mode()[0]
        )
        cleaned[name] = normalized if raw[name].nunique() <= 50 else values
    return cleaned
