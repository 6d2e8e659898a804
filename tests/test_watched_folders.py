"""Every file that arrives in a watched folder gets one outcome, and listing takes no memory per file."""

import os
import time
import tracemalloc
from pathlib import Path

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.errors import StreamingQueryException

from deedbook.plans.intake.uploads import ingest_workbook_files
from deedbook.sources.arrivals import ListingPartition, list_arrival_batches
from deedbook.sources.warehouse import Tables
from deedbook.streaming.intake import stream_ingest_workbook_files
from deedbook.streaming.runner import Pace
from tests.support import rows
from tests.support.exports import collect_column, write_export, write_table
from tests.support.office import xlsx


def moment():
    """A time in Unix microseconds that lies clearly between what was written before and what is written next."""
    time.sleep(0.03)
    now = time.time_ns() // 1000
    time.sleep(0.03)
    return now


def arrived(folder, since, until, files=LocalFileSystem(), shares=3):
    pages = (
        page
        for n in range(shares)
        for page in list_arrival_batches(
            files, str(folder), ListingPartition(since, until, n, shares)
        )
    )
    return sorted(
        Path(path).name for page in pages for path in page["path"].to_pylist()
    )


def write_form_file(path, number=None):
    """Write a made-up entrepreneur's form, or an empty file without a number."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        xlsx({"Лист1": rows.form_sheet(rows.entrepreneur_form(number))})
        if number
        else b""
    )
    return path


def get_staged_inns(outcomes):
    return sorted(
        int(inn) for inn in collect_column(outcomes.filter("outcome = 'STAGED'"), "inn")
    )


def test_offsets_part_the_files_by_their_arrival_however_they_are_dated(tmp_path):
    inbox = tmp_path / "inbox"
    for name in (
        "inbox/_a",
        "inbox/old/.b",
        "away/moved",
        "away/folder/deep/c",
        "away/target",
    ):
        write_form_file(tmp_path / name)
    first = moment()
    os.utime(write_form_file(inbox / "back-dated"), (0, 0))
    (tmp_path / "away/moved").rename(inbox / "moved")
    (tmp_path / "away/folder").rename(inbox / "folder")
    (inbox / "link").symlink_to(tmp_path / "away/target")
    (inbox / "broken link").symlink_to(tmp_path / "nowhere")
    second = moment()
    write_form_file(inbox / "too new")
    assert arrived(inbox, first, second) == ["back-dated", "c", "link", "moved"]
    assert arrived(inbox, second, moment()) == ["too new"]
    assert arrived(inbox, 0, second) == [".b", "_a", "back-dated", "c", "link", "moved"]


def test_other_storage_is_shared_out_and_parted_by_modification_time(tmp_path):
    for second in range(12):
        os.utime(
            write_form_file(
                tmp_path / "inbox" / ("", "a", "b/c")[second % 3] / f"{second:02}"
            ),
            (second, second),
        )
    store = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    assert arrived("inbox", 3_000_000, 9_000_000, store) == [
        "03",
        "04",
        "05",
        "06",
        "07",
        "08",
    ]


def test_a_missing_folder_is_an_error_and_not_an_empty_one(tmp_path):
    with pytest.raises(FileNotFoundError):
        arrived(tmp_path / "unmounted", 0, moment())


def test_memory_does_not_follow_the_size_of_a_flat_folder(tmp_path):
    peaks = []
    for size in (1000, 16_000):
        for number in range(size):
            (tmp_path / f"{number}.xlsx").touch()
        share = ListingPartition(0, moment())
        tracemalloc.start()
        pages = list_arrival_batches(
            LocalFileSystem(), str(tmp_path), share, page_size=500
        )
        count = len(next(pages))
        held = tracemalloc.take_snapshot().filter_traces(
            [tracemalloc.Filter(True, "*/arrivals.py")]
        )
        tracemalloc.stop()
        peaks.append(sum(trace.size for trace in held.traces))
        assert count + sum(map(len, pages)) == size
    assert 0 < peaks[1] < 1.5 * peaks[0]


@pytest.mark.scenario
def test_each_file_is_staged_once_across_runs_and_jobs(spark, tmp_path):
    folder = write_export(tmp_path / "in", app_users=[rows.user()])
    output = str(tmp_path / "out")
    inbox = tmp_path / "входящие формы"

    def watch(workbooks=inbox, settle_seconds=0):
        options = {"output": output, "settle_seconds": settle_seconds}
        return stream_ingest_workbook_files(
            spark, folder, str(workbooks), "anna", **options
        )

    write_form_file(tmp_path / "other inbox" / "older.xlsx", 5)
    write_form_file(inbox / "_май" / ".first.xlsx", 1)
    write_form_file(inbox / "empty.xlsx")
    assert watch(settle_seconds=3600).count() == 0
    assert sorted(collect_column(watch(), "outcome")) == ["STAGED", "UNREADABLE"]

    index = Tables(spark, output).location("known_uploads")
    write_form_file(inbox / "_май" / "second.xlsx", 2)
    (inbox / "empty.xlsx").chmod(0o600)
    assert get_staged_inns(watch()) == [1, 2]
    assert Tables(spark, output).location("known_uploads") == index

    write_form_file(inbox / "third.xlsx", 3)
    assert get_staged_inns(
        ingest_workbook_files(spark, folder, str(inbox), "anna", output=output)
    ) == [1, 2, 3]
    write_form_file(inbox / "empty.xlsx", 4)
    assert get_staged_inns(watch()) == [1, 2, 3, 4]
    outcomes = watch(tmp_path / "other inbox")
    assert get_staged_inns(outcomes) == [1, 2, 3, 4, 5] and outcomes.count() == 6
    assert sorted(
        collect_column(Tables(spark, output)["load_batches"], "load_batch_id")
    ) == [1, 2, 3, 4, 5]


@pytest.mark.scenario
def test_a_run_after_a_failure_finishes_its_micro_batch_and_goes_on(spark, tmp_path):
    folder = write_export(tmp_path / "in")
    users = tmp_path / "in" / "app_users.parquet"
    arguments = spark, folder, str(tmp_path / "inbox"), "anna"
    options = {"output": str(tmp_path / "out"), "settle_seconds": 0}
    write_form_file(tmp_path / "inbox" / "first.xlsx", 1)
    users.write_text("deliberately corrupted")
    with pytest.raises(StreamingQueryException, match="app_users"):
        stream_ingest_workbook_files(*arguments, **options)
    write_table(users, "app_users", [rows.user()])
    write_form_file(tmp_path / "inbox" / "second.xlsx", 2)
    assert get_staged_inns(stream_ingest_workbook_files(*arguments, **options)) == [
        1,
        2,
    ]
    with pytest.raises(ValueError, match="by time"):
        stream_ingest_workbook_files(*arguments, pace=Pace(files_per_batch=1))
