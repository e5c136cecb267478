import numpy as np
import pandas as pd
import pytest
from tabwright.features.encoding import TargetEncoder
from tabwright.features.quick_prep import prepare_table
from tabwright.sources.tables import (
    DWELLING_CATEGORICAL_COLUMNS,
    DWELLING_NUMERIC_COLUMNS,
    read_priced_dwellings,
)
from tests.support import make_upload_df


def reference_vif_elimination(pdf: pd.DataFrame) -> dict[str, tuple]:
    centred = (pdf - pdf.mean()).fillna(0).sort_index(axis=1)
    # The QR factor R has the same Gram matrix as the data, so regressions on it give the same results.
    pdf, eliminated = (
        pd.DataFrame(np.linalg.qr(centred, mode="r"), columns=centred.columns),
        {},
    )

    def compute_vif(name: str) -> float:
        y = pdf[name].to_numpy()
        others = pdf.drop(columns=name).to_numpy()
        ss_total = np.sum(y**2)
        ss_residual = np.sum((y - others @ np.linalg.lstsq(others, y)[0]) ** 2)
        return (
            np.inf
            if ss_residual <= 1e-9 * ss_total or ss_total < 1e-20 * len(centred)
            else ss_total / ss_residual
        )

    while True:
        vifs = pd.Series({name: compute_vif(name) for name in pdf})
        max_vif_col = vifs.round(2).idxmax()
        if (
            len(pdf.columns) == 1
            or len(eliminated) == 20
            or round(vifs[max_vif_col], 2) <= 10
        ):
            return eliminated | {name: (0, value) for name, value in vifs.items()}
        eliminated[max_vif_col], pdf = (
            len(eliminated) + 1,
            vifs[max_vif_col],
        ), pdf.drop(columns=max_vif_col)


def reference_feature_matrix(listings: pd.DataFrame) -> pd.DataFrame:
    features = listings[list(DWELLING_NUMERIC_COLUMNS)].astype(float)
    district, heating, furnished = (
        listings[name].str.strip().str.lower() for name in DWELLING_CATEGORICAL_COLUMNS
    )
    rents = listings.rent.groupby(district, dropna=False)
    weight = 1 / (1 + np.exp(20 - rents.transform("count")))
    features["district"] = (
        listings.rent.mean() * (1 - weight) + rents.transform("mean") * weight
    )
    features["furnished"] = furnished.map({"no": 0.0, "yes": 1.0})
    features = features.join(
        pd.get_dummies(heating, prefix="heating", drop_first=True, dtype=float)
    )
    centre = features.mean()
    scale = features.std(ddof=0)
    if features.skew().abs().mean() > 1:
        centre = features.median()
        scale = features.quantile(0.75) - features.quantile(0.25)
    scaled = ((features - centre) / scale.replace(0, 1)).fillna(0)
    return scaled[
        [
            name
            for name, (removal_step, _) in reference_vif_elimination(scaled).items()
            if not removal_step
        ]
    ]


def test_target_encoding_is_out_of_fold_and_uses_prior_for_unseen_categories(spark):
    def fit_and_encode(first_fold_target):
        rows = [
            ("a" if n % 3 else None, n % 2, float(n) if n % 2 else first_fold_target)
            for n in range(120)
        ]
        encoder = TargetEncoder.fit(
            make_upload_df(spark, "kind string, fold int, y double", rows),
            "kind",
            "y",
            "fold",
            2,
        )
        test_df = make_upload_df(spark, "kind string", [("a",), (None,), ("new",)])
        return encoder.priors, [
            row.codes
            for row in encoder.attach(test_df, "codes").orderBy("row_no").collect()
        ]

    (priors, low), (_, high) = fit_and_encode(0.0), fit_and_encode(1000.0)
    assert low[2] == priors
    assert [row[1] for row in low] == [row[1] for row in high]
    assert all(before[2] < after[2] for before, after in zip(low, high))


@pytest.mark.parametrize(
    "rows", [[(1.0, 2.0)] * 49, [(1.0, None)] * 60, [(None, 2.0), (1.0, 2.0)] * 30]
)
def test_prepare_table_requires_enough_rows_a_target_and_a_feature(spark, rows):
    assert prepare_table(
        make_upload_df(spark, "x double, y double", rows), "y"
    ).isEmpty()
