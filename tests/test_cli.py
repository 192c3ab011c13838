from datetime import date

import pytest
from pyspark.errors import AnalysisException

from stopledger.cli import build_parser, main
from stopledger.jobs import LOADING_JOBS, TABLE_JOBS
from tests.support import listing, read_csv_folder, write_tables


def test_every_job_has_help(capsys):
    parser = build_parser()
    for name in LOADING_JOBS | TABLE_JOBS:
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"stopledger {name}" in capsys.readouterr().out


def test_prints_or_saves_result_without_overwriting_existing_output(
    spark, tmp_path, out, capsys
):
    data_dir = write_tables(
        tmp_path / "data", stop_snapshots=listing(date(2024, 1, 1), ("742", "Mill"))
    )
    main(["snapshot_diff", data_dir])
    assert "First run - all new" in capsys.readouterr().out
    save_args = ["normalize_codes", data_dir, "--save-to", out, "--format", "csv"]
    main(save_args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(save_args)
    assert read_csv_folder(out) == [
        {"raw_code": "742", "code": "00742", "row_count": "1"}
    ]
