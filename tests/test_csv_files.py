"""Tests that external CSV imports never silently drop records. All records, including malformed ones, are synthetic."""

import csv
import gzip
import io
from math import inf
from random import Random

import pandas as pd
import pytest

from formguide.jobs.archive import CsvArchive, import_lines
from formguide.jobs.modelling import import_training_csv
from formguide.models.rows import model_rows
from formguide.plans.csv_lines import accepted
from formguide.schemas import TRAINING_DATA
from tests.compare import assert_same_rows, stored, collect_tuples
from tests.samples import make_dataframe

HEADER = ",".join(TRAINING_DATA.names)


def record(**fields):
    return ",".join(fields.get(name, "") for name in TRAINING_DATA.names)


def write_csv_file(base_dir, *lines, name="part.csv", line_end="\n"):
    (base_dir / "csv").mkdir(exist_ok=True)
    (base_dir / "csv" / name).write_bytes(
        "".join(line + line_end for line in lines).encode()
    )
    return str(base_dir / "csv")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_records_are_quarantined_with_reject_reason(
    store, tmp_path, line_end
):
    valid = record(
        match_id="1",
        team='" A ""b"",\nc "',
        match_rank="3.0",
        ppda_att="4",
        goals="-inf",
    )
    malformed = [
        record(match_rank="3.5"),
        record(match_date="2021-02-30"),
        record(goals="many"),
    ]
    malformed += ["1,2", f"{record()},9", HEADER]
    imported_df = import_training_csv(
        write_csv_file(tmp_path, HEADER, valid, *malformed, line_end=line_end), store
    )
    expected = [(' A "b",\nc ', None, 3, 4, -inf)]
    assert (
        collect_tuples(
            imported_df, "team", "opponent", "match_rank", "ppda_att", "goals"
        )
        == expected
    )
    reasons = [
        reason
        for (reason,) in collect_tuples(
            stored(store, "quarantine/training_records"), "reject_reason"
        )
    ]
    assert reasons == [
        "bad_goals",
        "bad_match_date",
        "bad_match_id",
        "bad_match_rank",
        "bad_shape",
        "bad_shape",
    ]


def test_import_fails_on_header_mismatch_in_any_file(store, tmp_path):
    path = write_csv_file(
        tmp_path, HEADER.replace("team,opponent", "opponent,team"), record()
    )
    with pytest.raises(ValueError, match="header"):
        import_training_csv(path, store)
    write_csv_file(tmp_path, HEADER, *[record()] * 9, name="first.csv")
    with pytest.raises(ValueError, match="header"):
        import_training_csv(path, store)


def test_archive_preserves_records_with_quoted_line_breaks(spark, store):
    team_names = ["Ash", '"A\nsh"', '"A\r\nsh\r"', '"stray', 'stray"']
    lines = [
        f"{match_id},2021-08-01,{name},h" + "," * 13
        for match_id, name in enumerate(team_names)
    ]
    rows = [
        {"line_id": i, "file_name": f"old/{i % 2}.csv", "line_text": line}
        for i, line in enumerate(lines)
    ]
    lines_df = make_dataframe(spark, "match_csv", rows)
    records_df = CsvArchive.restore(lines_df, store).records()
    assert [match_id for (match_id,) in collect_tuples(records_df, "match_id")] == [
        0,
        1,
        2,
    ]
    assert_same_rows(records_df, accepted(import_lines(lines_df, store)))
