"""Tests for CSV parsing and the shared storage directory. All edge-case and malformed inputs are synthetic."""

import pytest

from tabwright.sources import queries
from tabwright.sources.csv_lines import parse_files
from tabwright.sources.storage import resolve_output_dir, get_shared_dir, write_table
from tests.support import read_pandas, make_df

EDGE_CASE_STRINGS = [
    'a, "b"',
    "two\nlines",
    "cr\r\nlf",
    " padded\t",
    "a\\b\\",
    "é😀",
    '"',
    "4d",
    "#x",
    " NA",
    "x" * 30_000,
]


def test_malformed_files_are_rejected_without_affecting_others(spark):
    long_field = '"' + 'a""' * 20_000 + '"'
    files = {
        1: [
            "",
            'n,"x, ""y""",flag',
            '+1,"a\nb",TRUE',
            "",
            '"NA"',
            f"-2,{long_field},false",
        ],
        2: ["a,b", '1,"open'],
        3: ["a,b", "1,2", "1,2,"],
        4: ["a,b", '1,mid"dle'],
        5: ["only,header"],
    }
    lines = [
        (dataset_id, line_no, line)
        for dataset_id, file_lines in files.items()
        for line_no, line in enumerate(file_lines, start=1)
    ]
    parsed = parse_files(
        make_df(
            spark,
            "dataset_id bigint, line_no bigint, line_text string",
            lines + lines[:4],
        )
    )
    assert sorted(map(tuple, parsed.rejected.collect())) == [
        (2, "broken_quoting", 2),
        (3, "too_many_fields", 3),
        (4, "broken_quoting", 2),
    ]
    assert [row.fields for row in parsed.records.orderBy("line_no").collect()] == [
        ["+1", "a\nb", "TRUE"],
        [None, None, None],
        ["-2", 'a"' * 20_000, "false"],
    ]
    assert sorted(map(tuple, parsed.columns.collect())) == [
        (1, 1, "n", "integer", 3, 1),
        (1, 2, 'x, "y"', "string", 3, 1),
        (1, 3, "flag", "boolean", 3, 1),
        (5, 1, "only", "string", 0, 0),
        (5, 2, "header", "string", 0, 0),
    ]


def test_sample_keeps_small_datasets_and_downsamples_large_ones(spark, small_dir):
    lines = (
        read_pandas(small_dir, "dataset_lines")
        .drop_duplicates()
        .query("line_text != ''")
    )
    records = lines[
        lines.line_no > lines.groupby("dataset_id").line_no.transform("min")
    ]
    sizes = records.groupby("dataset_id").size()
    sample = queries.sample_per_dataset(spark, small_dir).toPandas()
    assert sizes.max() > 1000
    assert sample.groupby("dataset_id").size().equals(sizes.clip(upper=1000))
    assert (sample.n_records == sample.dataset_id.map(sizes)).all()
    assert len(sample.drop_duplicates().merge(records)) == len(sample)


def test_default_output_dir_is_unique_and_under_shared_dir(spark):
    first, second = (resolve_output_dir(spark, None, "job") for _ in range(2))
    assert first != second and first.startswith(get_shared_dir(spark))


def test_write_table_overwrites_its_own_output_but_not_unrelated_files(spark, tmp_path):
    for size in (5, 2):
        assert write_table(spark.range(size), str(tmp_path), "own").count() == size
    (tmp_path / "foreign").mkdir()
    (tmp_path / "foreign" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path), "foreign")
    assert (tmp_path / "foreign" / "notes.txt").read_text() == "keep me"
