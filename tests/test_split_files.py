"""Check that reading files in multiple input splits matches reading them whole. Edge-case contents are synthetic."""

import csv
import io
import random
import re
from pathlib import Path

from pyspark.sql import functions as F

from stopledger.functions.csv_text import split_csv_records
from stopledger.plans import ingest, run_folders
from tests.support import collect_sorted_rows, setting, read_table_rows

QUOTED_FIELDS = [
    '"a,b"',
    '"two\nlines"',
    '"""quoted"" "',
    '"\r\n\r\n"',
    '""',
    '",\n"",\n,"',
]
FIELDS = ["", "plain", "é🚏", '5" pipe', *QUOTED_FIELDS, "a\rb"]


def make_split_settings(max_partition_bytes):
    return {
        "spark.sql.files.maxPartitionBytes": str(max_partition_bytes),
        "spark.sql.files.maxPartitionNum": "8",
    }


def write_folder(folder, contents):
    for name, content in contents.items():
        Path(folder, name).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, name).write_bytes(
            content if isinstance(content, bytes) else (content or "").encode()
        )
    return str(folder)


def with_relative_paths(df, folder):
    return df.withColumn("file_path", F.replace("file_path", F.lit(f"file:{folder}/")))


def test_large_csv_round_trips_across_multiple_splits(spark, tmp_path):
    rng, buffer = random.Random(1), io.StringIO()
    names = [
        "".join(rng.choices('ab ,"\n', k=rng.randint(1, 12))) for _ in range(5_000)
    ]
    csv.writer(buffer).writerows(
        [
            ["name", "lat", "lon", "code", "street"],
            *([name, 1, 2, "007", ""] for name in names),
        ]
    )
    folder = write_folder(tmp_path / "files", {"stops_15012024.csv": buffer.getvalue()})
    with setting(spark, make_split_settings(16_000)):
        assert spark.read.text(folder).rdd.getNumPartitions() > 4
        imported_df = ingest.import_snapshot_files(spark, "unused", input_path=folder)
    assert collect_sorted_rows(imported_df, "record_no", "code", "name") == [
        (record_no, "007", name) for record_no, name in enumerate(names, 1)
    ]


def test_snapshot_folder_and_table_imports_produce_same_rows_and_quarantine(
    spark, small_dir, tmp_path, out
):
    contents = {
        file["file_path"]: file["content"]
        for file in read_table_rows(small_dir, "csv_files")
    }
    folder = write_folder(tmp_path / "files", contents)
    with setting(spark, make_split_settings(4_000)):
        split_df = ingest.import_snapshot_files(
            spark, "unused", output_dir=f"{out}/split", input_path=folder
        )
    whole_file_df = ingest.import_snapshot_files(
        spark, small_dir, output_dir=f"{out}/whole"
    )
    assert collect_sorted_rows(
        with_relative_paths(split_df, folder)
    ) == collect_sorted_rows(whole_file_df)
    quarantine_dfs = [
        spark.read.parquet(f"{out}/{read_mode}/quarantine/csv_files")
        for read_mode in ("split", "whole")
    ]
    assert (
        collect_sorted_rows(with_relative_paths(quarantine_dfs[0], folder))
        == collect_sorted_rows(quarantine_dfs[1])
        != []
    )


def test_run_folder_load_matches_table_and_reloads_appended_log(
    spark, small_dir, tmp_path, out
):
    non_empty_files = [
        file for file in read_table_rows(small_dir, "run_files") if file["content"]
    ]
    files_by_path = {
        f"run_id={file['run_id']}/{Path(file['file_path']).name}": file
        for file in non_empty_files
    }
    folder = write_folder(
        tmp_path / "files",
        {path: file["content"] for path, file in files_by_path.items()},
    )
    with setting(spark, make_split_settings(2_000)):
        loaded_df = run_folders.load_files(
            spark, "unused", output_dir=out, input_path=folder
        )
    split_rows = collect_sorted_rows(loaded_df.drop("file_path"))
    has_content = F.col("file_path").isin([f["file_path"] for f in non_empty_files])
    assert split_rows == collect_sorted_rows(
        run_folders.load_files(spark, small_dir).filter(has_content).drop("file_path")
    )

    log_path = next(
        path
        for path, file in files_by_path.items()
        if path.endswith(".log") and file["content"].endswith("\n")
    )
    write_folder(
        folder, {log_path: files_by_path[log_path]["content"] + "One more line\n"}
    )
    assert (
        run_folders.load_files(
            spark, "unused", output_dir=out, input_path=folder
        ).count()
        == len(split_rows) + 1
    )
