"""Tests for grading CSV submissions. The stray quotes and invalid headers are synthetic test data."""

from operator import attrgetter
from pathlib import Path

from axlecast.jobs.grading import grade_submissions

HEADER = "wagnum,month,target_month,target_day"
LINES = [f"{wagnum},2023-01-01,1,0" for wagnum in range(100)]


def grade_entries(spark, folder, submissions):
    (folder / "truth.csv").write_text("\n".join([HEADER, *LINES]))
    (folder / "entries").mkdir()
    for name, lines in submissions.items():
        (folder / "entries" / name).write_text("\r\n".join(lines), encoding="utf-8")
    grades = grade_submissions(
        spark, f"{folder}/truth.csv", [f"{folder}/entries"], str(folder)
    ).collect()
    get_summary = attrgetter("rejected", "matched", "missing", "score", "accepted")
    return {Path(row.file_name).name: get_summary(row) for row in grades}


def test_stray_quote_rejects_one_line_and_bad_header_rejects_one_file(spark, tmp_path):
    small_split_spark = spark.newSession()
    small_split_spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    submissions = {
        "stray quote.csv": [HEADER, LINES[0], '1,"2023-01-01,1,0', *LINES[2:]],
        "bad+header.csv": ["wagnum,month,target_day,target_month", *LINES],
        "header only.csv": [HEADER],
        "corrected.csv": [HEADER, "99,2023-01-01,0,1", *LINES],
        "quoted.csv": [
            '\N{BOM}"wagnum","month","target_month","target_day"',
            '0,"2023-01-01","1",0',
            *LINES[1:],
        ],
    }
    assert grade_entries(small_split_spark, tmp_path, submissions) == {
        "stray quote.csv": (1, 99, 1, 0.5, False),
        "bad+header.csv": (101, 0, 100, 0, False),
        "header only.csv": (0, 0, 100, 0, False),
        "corrected.csv": (1, 100, 0, 0.5, False),
        "quoted.csv": (0, 100, 0, 0.5, True),
    }


def test_thousands_of_files_are_graded_in_one_scan(spark, tmp_path):
    submissions = {f"{i}.csv": [HEADER, LINES[i % 100]] for i in range(2_000)}
    assert grade_entries(spark, tmp_path, submissions) == dict.fromkeys(
        submissions, (0, 1, 99, 0.5, False)
    )
