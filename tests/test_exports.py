"""Tests for CSV export parsing. All files, including the malformed ones, are synthetic."""

from datetime import datetime

import pytest
from barcast.jobs.prepare import prepare_features
from barcast.plans import ingest_sql
from barcast.sources.exports import (
    EXPORT_COLUMNS,
    get_accepted_bars,
    summarise_file_validation,
    parse_lines,
)
from tests.market import HEADER, make_export_csv
from tests.support import (
    START,
    assert_same_rows,
    make_bar_rows,
    random_walk,
    run_sql,
    table,
    to_pandas,
)

MIXED_LINES = [
    '\ufeffnote, "close",timestamp,open,high,low,volume',
    '"thin, ""odd"" book", 4 ,"2024:1:7 5:00:00",1,2e0,-.5, "7" ',
    "",
    '再送,NaN,2024:01:07 06:00:00,NA,null,,""',
    "x,4,,1,2,3,5",
    "note,close,timestamp,open,high,low,volume",
    "x,4,2024-01-07 07:00:00,1,2,3,5",
    'x,"1,204.5",2024:01:07 08:00:00,1,2,3,5',
    "x,inf,2024:01:07 09:00:00,1,2,3,5",
    "x,4,2024:01:07 10:00:00,1,2,3",
    "x,4,2024:01:07 11:00:00,1,2,3,5,",
    " ",
]
LINE = "2024:01:07 05:00:00,1,2,3,4,5"
CONTENTS = [
    "\r\n".join(MIXED_LINES),
    None,
    "",
    HEADER,
    f"\n{HEADER}",
    f"{HEADER},open\n{LINE},1",
]
CONTENTS.append(f"{HEADER}\n{LINE}\n{LINE}")


@pytest.fixture(scope="module")
def exports(spark):
    return table(
        spark,
        "bar_files",
        [(file_id, "A", START, content) for file_id, content in enumerate(CONTENTS)],
    )


def test_resolves_columns_by_name_and_parses_missing_values_as_null(exports):
    bars_df = (
        get_accepted_bars(parse_lines(exports))
        .where("file_id = 0")
        .select("line_no", *EXPORT_COLUMNS)
    )
    assert sorted(map(tuple, bars_df.collect())) == [
        (2, datetime(2024, 1, 7, 5), 1.0, 2.0, -0.5, 4.0, 7.0),
        (4, datetime(2024, 1, 7, 6), None, None, None, None, None),
        (5, None, 1.0, 2.0, 3.0, 4.0, 5.0),
    ]


def test_reports_validation_status_for_every_file(exports):
    validation_df = summarise_file_validation(parse_lines(exports))
    expected_statuses = [
        "bad_lines",
        "empty",
        "empty",
        "ok",
        "bad_header",
        "bad_header",
        "ok",
    ]
    assert list(to_pandas(validation_df, "file_id").status) == expected_statuses
    assert_same_rows(
        validation_df, run_sql(ingest_sql.VALIDATE_BAR_FILES, bar_files=exports)
    )


def test_combines_csv_files_into_one_series_and_overwrites_on_rerun(spark, tmp_path):
    bars = [row[1:] for row in make_bar_rows("A B", random_walk(70))]
    (tmp_path / "in" / "A B").mkdir(parents=True)
    (tmp_path / "in" / "A B" / "17.csv").write_text(make_export_csv(bars[:40]))
    first_run_df = prepare_features(
        spark, str(tmp_path / "in"), str(tmp_path / "new" / "out")
    )
    assert set(first_run_df.select("symbol", "file_id").collect()) == {("A B", 17)}

    (tmp_path / "in" / "A B" / "march.csv").write_text(make_export_csv(bars[40:]))
    second_run_df = prepare_features(
        spark, str(tmp_path / "in"), str(tmp_path / "new" / "out")
    )
    assert list(to_pandas(second_run_df, "timestamp").timestamp) == [
        bar[1] for bar in bars[25:-1]
    ]
    output_file = next((tmp_path / "new" / "out" / "features").glob("*.csv"))
    assert output_file.read_text().startswith("file_id,line_no,symbol,timestamp,open,")
