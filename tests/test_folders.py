"""Test listing and reading flat folders on mounted file systems, S3 and other stores."""

import os
import time
from collections import Counter
from datetime import date, timezone
from threading import Barrier, current_thread

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.support.buckets import LAST_MODIFIED, make_client_factory
from tests.support.tables import assert_same_rows, read_log
from vacancylens.plans import ingest, quality
from vacancylens.sources.adverts import READS_PER_TASK, scan_advert_folder
from vacancylens.sources.flat_folders import (
    FlatFolder,
    MountedFolder,
    S3Folder,
    folder_at,
)
from vacancylens.sources.listing import compute_split_points, list_files

PAGE = b"<h1>Data Engineer</h1>\r\n"


def bucket(tmp_path, objects):
    """Return the ``saved`` folder of a fake S3 bucket.

    The bucket also holds a folder marker, a subfolder and sibling keys, none of which should be listed.
    """
    excluded_keys = [
        "saved/",
        "saved-too/ABC123",
        "save",
        *(f"saved/old/{i}" for i in range(50)),
    ]
    all_objects = dict.fromkeys(excluded_keys, b"") | {
        f"saved/{name}": content for name, content in objects.items()
    }
    return S3Folder(
        "s3a://archive/saved",
        make_client_factory(all_objects, str(tmp_path / "requests")),
    )


def test_s3_listing_is_distributed_across_tasks(spark, tmp_path):
    # Most names share one long prefix, and some fall exactly on a range split point.
    names = {
        *(f"QSY-archive-{i:06d}" for i in range(0, 60_000, 4)),
        *(f"{letter}BC{i:03d}" for letter in "ABXZé漢" for i in range(900)),
        *("QSY-archive-01", "QSY-archive-002", "X", " ", "🙂", "\uffee"),
    }
    files_df = list_files(
        spark, bucket(tmp_path, dict.fromkeys(names, b"x")), page_size=500
    )
    assert_same_rows(files_df, [(name, LAST_MODIFIED, 1) for name in names])
    keys_per_task = Counter()
    for task, n_keys in map(
        str.split, (tmp_path / "requests").read_text().splitlines()
    ):
        keys_per_task[task] += int(n_keys)
    assert max(keys_per_task.values()) < len(
        names
    ) / 5 and keys_per_task.total() < 2 * len(names)


def test_task_sends_concurrent_requests_on_one_client(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": "1"})
    objects = {f"ABC{100 + i}": PAGE * i for i in range(3 * READS_PER_TASK)}
    folder = bucket(tmp_path, objects)

    def connect():
        """Return a client that blocks until ``READS_PER_TASK`` requests are in flight."""
        client = folder.connect()
        barrier = Barrier(READS_PER_TASK, timeout=60)
        original_get_object = client.get_object

        def get_object(**kwargs):
            barrier.wait()
            return original_get_object(**kwargs)

        client.get_object = get_object
        return client

    pages_df = scan_advert_folder(spark, S3Folder(folder.location, connect)).select(
        "filename", "html"
    )
    assert_same_rows(
        pages_df, [(name, content.decode()) for name, content in objects.items()]
    )


@pytest.mark.parametrize("prompt_reads, in_threads", [(50, 0), (20, 20), (0, 40)])
def test_mounted_folder_uses_thread_pool_only_after_slow_reads(
    spark, configure, tmp_path, prompt_reads, in_threads
):
    configure({"spark.sql.shuffle.partitions": "1"})
    adverts = [f"ABC{100 + i}" for i in range(50)]
    non_adverts = [f"note {i}" for i in range(70)]
    for name in adverts + non_adverts:
        (tmp_path / name).touch()

    class ThrottledFolder(MountedFolder):
        """Fake folder that returns the file name and the reading thread's name as each file's content."""

        reads = 0

        def read(self, name):
            self.reads += 1
            if self.reads > prompt_reads:
                time.sleep(0.01)
            return b"%s %s" % (name, current_thread().name.encode())

    pages = scan_advert_folder(spark, ThrottledFolder(f"file:{tmp_path}")).collect()
    expected = [(name, name) for name in adverts] + [
        (name, None) for name in non_adverts
    ]
    assert_same_rows(
        [(page.filename, page.html and page.html.split()[0]) for page in pages],
        expected,
    )
    assert (
        sum("ThreadPool" in page.html for page in pages if page.is_advert) == in_threads
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.sets(st.text("ab0é🙂", min_size=1, max_size=5), min_size=1).map(sorted))
def test_split_points_strictly_increase_from_last_name(names):
    bounds = [names[-1], *compute_split_points(names)]
    assert bounds == sorted(set(bounds), key=str.encode)


@pytest.mark.parametrize("kind", [MountedFolder, FlatFolder])
def test_non_s3_folders_are_listed_with_pagination(spark, tmp_path, kind):
    folder = kind(f"file:{tmp_path}")
    assert list_files(spark, folder).collect() == []
    (tmp_path / "old").mkdir()
    contents = {
        "_AB123": PAGE,
        "ABC000": b"",
        "notes é.txt": b"x",
        **{f"XYZ{n}": PAGE * n for n in range(100, 120)},
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
        os.utime(
            tmp_path / name, (0, LAST_MODIFIED.replace(tzinfo=timezone.utc).timestamp())
        )
    expected = [
        (name, LAST_MODIFIED, len(content)) for name, content in contents.items()
    ]
    assert_same_rows(list_files(spark, folder, page_size=7), expected)
    pages_df = (
        scan_advert_folder(spark, folder).filter("is_advert").select("filename", "html")
    )
    assert_same_rows(
        pages_df,
        [
            (name, content.decode())
            for name, content in contents.items()
            if " " not in name
        ],
    )


def test_folder_type_depends_on_uri_scheme_and_boto3_availability(monkeypatch):
    locations = "file:/saved", "s3a://archive/saved", "hdfs://cluster/saved"
    for has_boto3, expected_s3_type in [(True, S3Folder), (None, FlatFolder)]:
        monkeypatch.setattr(
            "vacancylens.sources.flat_folders.find_spec", {"boto3": has_boto3}.get
        )
        assert [type(folder_at(location)) for location in locations] == [
            MountedFolder,
            expected_s3_type,
            FlatFolder,
        ]


def unread_file_counts(spark, input_dir, results_dir):
    ingest.ingest_advert_folder(spark, input_dir, results_dir, date(2025, 3, 1))
    for job in (
        ingest.ingest_new_files,
        ingest.compact_advert_folder,
        quality.quarantine_adverts,
    ):
        job(spark, input_dir, results_dir)
    log_names = (
        "ingest_2025-03-01",
        "ingest_new_files_1",
        "compact_advert_folder",
        "quarantine_adverts",
    )
    return [read_log(results_dir, name)["files_unread"] for name in log_names]


def test_empty_folder_has_no_unread_files(spark, tmp_path):
    (tmp_path / "saved").mkdir()
    assert not any(
        any(counts.values())
        for counts in unread_file_counts(spark, str(tmp_path / "saved"), str(tmp_path))
    )


def test_unreadable_files_are_kept_with_error_reason_and_counted(
    spark, tmp_path, monkeypatch, caplog
):
    contents = PAGE, "NoSuchKey", "AccessDenied", PAGE * 9, "NoSuchKey"
    objects = {f"ABC10{i}": content for i, content in enumerate(contents)}
    monkeypatch.setattr(
        "vacancylens.sources.adverts.folder_at",
        lambda location: bucket(tmp_path, objects),
    )
    monkeypatch.setattr("vacancylens.sources.adverts.LONGEST_VALUE_BYTES", 100)
    read_errors = [None, "vanished", "forbidden", "too_large", "vanished"]
    expected = [
        (name, None if error else PAGE.decode(), error)
        for name, error in zip(objects, read_errors)
    ]
    assert_same_rows(
        scan_advert_folder(spark, "saved").select("filename", "html", "read_fault"),
        expected,
    )

    assert (
        unread_file_counts(spark, "saved", str(tmp_path))
        == [{"vanished": 2, "forbidden": 1, "too_large": 1}] * 4
    )
    assert caplog.text.count("could not be read") == 4


def test_transient_storage_error_fails_task_instead_of_dropping_page(spark, tmp_path):
    with pytest.raises(PythonException, match="ClientError"):
        scan_advert_folder(spark, bucket(tmp_path, {"ABC100": "SlowDown"})).collect()
