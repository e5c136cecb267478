"""Tests for assistant replies and questions. All examples are synthetic, not real model output or user input."""

import json

import pytest
from tabwright.cli import main
from tests.support import by_key, make_df


def make_replies_df(spark, kind, texts, upload_name="shop"):
    rows = [(reply_id, upload_name, kind, text) for reply_id, text in enumerate(texts)]
    return make_df(
        spark,
        "reply_id bigint, upload_name string, kind string, reply_text string",
        rows + rows[:1],
    )


def test_cli_answers_question_about_csv(spark, tmp_path, capsys):
    (tmp_path / "orders.csv").write_text("product,sales\ntea,1\nmilk,3\n")
    assert (
        main(
            [
                "ask",
                str(tmp_path / "orders.csv"),
                "Top 10 products by sales",
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert '"milk" leads product with 75% of the total sales' in capsys.readouterr().out
