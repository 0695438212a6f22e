"""Test CSV snapshot reads against Python's ``csv`` module, and check that writes round-trip exactly."""

import csv
import io
import math
import random
import re
from collections import Counter, defaultdict
from datetime import date
from functools import cache
from itertools import combinations, pairwise, product

import pytest

from tests.support.tables import (
    assert_same_rows,
    make_df,
    job,
    read_csv_parts,
    read_log,
    read_rows,
)
from vacancylens import SOFTWARE_JOBS
from vacancylens.functions.csv_text import MISSING_MARKERS
from vacancylens.functions.snapshot_names import Snapshot
from vacancylens.operators.history import build_snapshot_catalogue
from vacancylens.plans.archives import import_archive_files
from vacancylens.queries import estimates, snapshots
from vacancylens.sources.jobs_csv import JOB_HEADERS, read_jobs, get_rejected_records
from vacancylens.sources.snapshots import SnapshotFolder, SnapshotTable

UNMERGED_SNAPSHOT = Snapshot(is_merged=False, day=date(2025, 3, 1))


def cast_field(header, field):
    if header == "year":
        int_match = re.fullmatch(r"([-+]?\d+)(\.0*)?", field)
        return (
            int(int_match[1]) if int_match and abs(int(int_match[1])) < 2**31 else None
        )
    if header == "salary":
        float_match = re.fullmatch(r"[-+]?[\d.]+([eE][-+]?\d+)?", field)
        return float(field) if float_match and math.isfinite(float(field)) else None
    return None if field in MISSING_MARKERS else field


def parse_csv_text(text):
    """Parse CSV text, returning the valid rows and the number of records rejected for having too many fields."""
    header, *records = [
        record for record in csv.reader(io.StringIO(text or "", newline="")) if record
    ] or [[]]
    valid_records = [
        dict(zip(header, record)) for record in records if len(record) <= len(header)
    ]
    rows = [
        tuple(cast_field(name, record.get(name, "")) for name in JOB_HEADERS.values())
        for record in valid_records
    ]
    return rows, len(records) - len(valid_records)


@cache
def archive_in(folder):
    """Return the parsed chunks of each snapshot, ordered from lowest to highest snapshot precedence."""
    chunks = defaultdict(list)
    for row in read_rows(folder, "snapshot_files"):
        if snapshot := Snapshot.named(row["snapshot_name"]):
            chunks[snapshot].append(parse_csv_text(row["csv_text"]))
    return dict(sorted(chunks.items(), key=lambda item: item[0].name))


def read_rows_by_snapshot(folder):
    return {
        snapshot: [row for rows, _ in chunks for row in rows]
        for snapshot, chunks in archive_in(folder).items()
    }


def index_by_filename(rows):
    by_filename = defaultdict(list)
    for row in rows:
        if None not in (row[0], row[1], row[3]):
            by_filename[row[0]].append(row)
    return by_filename


def summary(rows):
    def is_match(title):
        return any(t in title for t in SOFTWARE_JOBS.include) and not any(
            t in title for t in SOFTWARE_JOBS.exclude
        )

    year_titles = [(row[3], row[1]) for row in rows if None not in (row[1], row[3])]
    totals = Counter(year for year, _ in year_titles)
    matches = Counter(year for year, title in year_titles if is_match(title))
    return [
        (year, totals[year], n, round(100_000 * n / totals[year]) / 1000)
        for year, n in matches.items()
    ]


def after_round_trip(row):
    def reads_as_null(value):
        return value in MISSING_MARKERS or (
            isinstance(value, float) and not math.isfinite(value)
        )

    return tuple(None if reads_as_null(value) else value for value in row.values())


def test_reads_all_snapshots(spark, folder, tmp_path):
    expected = [
        (snapshot.name, *row)
        for snapshot, rows in read_rows_by_snapshot(folder).items()
        for row in rows
    ]
    assert_same_rows(snapshots.read_jobs_csv(spark, folder, str(tmp_path)), expected)
    rejected_counts = Counter(
        row["snapshot_name"]
        for row in read_rows(tmp_path / "rejected_records", "all_snapshots")
    )
    assert rejected_counts == Counter(
        {
            key.name: sum(n for _, n in chunks)
            for key, chunks in archive_in(folder).items()
        }
    )


def test_snapshot_catalogue(spark, folder):
    archive = archive_in(folder)
    expected = [
        (
            key.name,
            *key,
            len(chunks),
            sum(len(r) for r, _ in chunks),
            sum(n for _, n in chunks),
            key == [*archive][-1],
        )
        for key, chunks in archive.items()
    ]
    assert_same_rows(snapshots.snapshot_catalogue(spark, folder), expected)


def test_reads_and_analyses_latest_snapshot(spark, folder):
    latest = list(read_rows_by_snapshot(folder).items())[-1:]
    assert_same_rows(
        snapshots.latest_snapshot(spark, folder),
        [(k.name, *row) for k, rows in latest for row in rows],
    )
    expected = [
        (key.name, key.day, *year) for key, rows in latest for year in summary(rows)
    ]
    assert_same_rows(snapshots.analyse_latest_snapshot(spark, folder), expected)


def test_backfill_is_idempotent(spark, folder, tmp_path):
    summaries = {
        key.name: sorted(summary(rows))
        for key, rows in read_rows_by_snapshot(folder).items()
    }
    for _ in range(2):
        actual = snapshots.backfill_snapshot_summaries(spark, folder, str(tmp_path))
    assert_same_rows(
        actual, [(name, *year) for name, years in summaries.items() for year in years]
    )
    for name, years in summaries.items():
        _, records = read_csv_parts(
            tmp_path / "snapshot_summaries" / f"snapshot_name={name}"
        )
        assert records == [list(map(str, year)) for year in years]


def test_merge_snapshot_history(spark, folder, tmp_path):
    latest_by_filename = {}
    for snapshot, rows in read_rows_by_snapshot(folder).items():
        latest_by_filename |= {
            name: [(*row, snapshot.name) for row in group]
            for name, group in index_by_filename(rows).items()
        }
    expected = [row for rows in latest_by_filename.values() for row in rows]
    assert_same_rows(
        snapshots.merge_snapshot_history(
            spark, folder, str(tmp_path), UNMERGED_SNAPSHOT.day
        ),
        expected,
    )
    assert_same_rows(
        SnapshotFolder(spark, str(tmp_path)).rows().drop("snapshot_name"),
        [row[:-1] for row in expected],
    )
    assert read_log(tmp_path, f"merge_history_{UNMERGED_SNAPSHOT.day}")[
        "rows_by_snapshot"
    ] == Counter(row[-1] for row in expected)


def test_diffs_consecutive_snapshots(spark, folder):
    unmerged = [
        (key.day, index_by_filename(rows))
        for key, rows in read_rows_by_snapshot(folder).items()
        if not key.is_merged
    ]
    expected = []
    for (previous_day, old), (day, new) in pairwise(unmerged):
        same = [set(old[name]) == set(new[name]) for name in old.keys() & new.keys()]
        expected.append(
            (
                day,
                previous_day,
                len(new) - len(same),
                len(old) - len(same),
                same.count(False),
                sum(same),
            )
        )
    assert_same_rows(snapshots.snapshot_changes(spark, folder), expected)


def test_approx_snapshot_overlap(spark, folder, monkeypatch):
    monkeypatch.setattr("vacancylens.operators.sketches.SKETCHES_PER_BLOCK", 3)
    filenames = {
        key.name: set(index_by_filename(rows))
        for key, rows in read_rows_by_snapshot(folder).items()
        if index_by_filename(rows)
    }
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_snapshot_overlap(spark, folder).collect()
    }
    assert actual.keys() == set(combinations(filenames, 2))
    for (first, second), (*sizes, intersection_size) in actual.items():
        a, b = filenames[first], filenames[second]
        assert sizes == pytest.approx([len(a), len(b), len(a | b)], rel=0.03)
        assert intersection_size == pytest.approx(len(a & b), abs=0.05 * len(a | b))


def test_snapshots_round_trip_exactly(spark, folder):
    tables = {date(2025, 3, 1): "jobs", date(2025, 3, 2): "jobs_second"}
    expected = [
        (day, *after_round_trip(row))
        for day, table in tables.items()
        for row in read_rows(folder, table)
    ]
    assert Counter(
        map(tuple, snapshots.write_snapshot(spark, folder).collect())
    ) == Counter(expected)


def test_special_character_combinations_round_trip(spark, tmp_path):
    alphabet = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "é",
        "\N{BYTE ORDER MARK}",
        "\0",
    ]
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product(alphabet, repeat=length)
    ]
    salaries = (10.0 ** (i % 40 - 20) / (i + 3) for i in range(len(texts)))
    rows = [
        job(text, "x", 1, salary=salary, job_location=text)
        for text, salary in zip(texts, salaries)
    ]
    expected = Counter(map(after_round_trip, rows))
    folder = SnapshotFolder(spark, str(tmp_path))
    folder.write(make_df(spark, "jobs", rows), UNMERGED_SNAPSHOT)
    parts = [
        part.read_bytes().decode()
        for part in (tmp_path / UNMERGED_SNAPSHOT.name).glob("part-*")
    ]
    chunks = make_df(
        spark,
        "snapshot_files",
        [{"snapshot_name": UNMERGED_SNAPSHOT.name, "csv_text": part} for part in parts],
    )
    assert (
        Counter(row for part in parts for row in parse_csv_text(part)[0]) - expected
        == Counter()
    )
    for archive in (SnapshotTable(chunks), folder):
        assert (
            expected - Counter(row[1:] for row in archive.rows().collect()) == Counter()
        )


def test_folder_and_table_sources_return_same_results(spark, odd_folder, tmp_path):
    def make_snapshot_table(texts):
        chunks = [
            {"snapshot_name": name, "csv_text": text} for name, text in texts.items()
        ]
        return SnapshotTable(make_df(spark, "snapshot_files", chunks))

    results_dir = tmp_path / "results [old] 100%"
    results_dir.mkdir()
    texts = {}
    for i, row in enumerate(read_rows(odd_folder, "snapshot_files")):
        name = Snapshot(i % 2 == 0, date(2020, 1, i + 1)).name
        texts[name] = (
            "\N{BYTE ORDER MARK}" * (i % 3 == 0)
            + "\n" * (i % 4 == 1)
            + (row["csv_text"] or "")
        )
        (results_dir / name).write_bytes(texts[name].encode())
    files = SnapshotFolder(spark, str(results_dir))
    table = make_snapshot_table(texts)
    assert files.snapshots() == table.snapshots()
    assert_same_rows(
        get_rejected_records(files.records()), get_rejected_records(table.records())
    )
    assert_same_rows(
        *(
            build_snapshot_catalogue(archive.chunk_counts(), archive.records())
            for archive in (files, table)
        )
    )
    assert_same_rows(files.rows(), table.rows())


def test_import_preserves_record_order_across_input_splits(spark, configure, tmp_path):
    # Synthetic fields mixing quotes and line breaks, plus one field that spans several input splits.
    rng = random.Random(0)
    table_path = str(tmp_path / "table")
    values = [
        "".join(rng.choices(['""', ",", "\n", "\r\n", "a", "é"], k=rng.randint(0, 6)))
        for _ in range(300)
    ]
    fields = [
        *(f'"{value}"' for value in values),
        *['5" disk', "plain"] * 40,
        '"' + "long,\n" * 900 + '"',
    ]
    records = [
        ",".join([field, *rng.choices(fields[:-1], k=rng.randint(1, 3))])
        for field in fields
    ]
    rng.shuffle(records)
    header = "filename,job title,location\n"
    path = tmp_path / "archive 100%.csv"
    other_path = tmp_path / "other.csv"
    path.write_bytes(
        (
            header
            + "".join(record + rng.choice(["\n", "\r\n", "\n\n"]) for record in records)
        ).encode()
    )
    other_path.write_text("filename\nAAA001")
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    assert spark.read.text(str(path)).rdd.getNumPartitions() > 10

    def make_expected_row(record_no, record):
        rows, _ = parse_csv_text(header + record)
        return (
            path.name,
            record_no,
            not rows,
            *(rows[0] if rows else [None] * 8),
            None if rows else record,
        )

    expected = [
        make_expected_row(*numbered) for numbered in enumerate(records, start=1)
    ]
    other_row = ("other.csv", 1, False, "AAA001", *[None] * 8)
    assert_same_rows(
        import_archive_files(spark, [str(path), str(other_path)], table_path),
        [*expected, other_row],
    )
    path.write_text(header)
    assert_same_rows(import_archive_files(spark, [str(path)], table_path), [other_row])


def test_revisions_between_releases(spark, folder, tmp_path):
    def get_filenames_and_counts(rows):
        valid_rows = [row for row in rows if None not in (row[1], row[3])]
        return {row[0] for row in valid_rows}, Counter(
            (row[3], row[0]) for row in valid_rows if summary([row])
        )

    archive = read_rows_by_snapshot(folder)
    expected = []
    net_changes = Counter()
    releases = [
        key
        for key in archive
        if key.is_merged or not any(k.is_merged and k.day <= key.day for k in archive)
    ]
    for older, newer in pairwise(releases):
        (old_names, old), (new_names, new) = get_filenames_and_counts(
            archive[older]
        ), get_filenames_and_counts(archive[newer])
        for year, name in (old - new) + (new - old):
            causes = {
                "unnamed": name is None,
                "added": name not in old_names,
                "removed": name not in new_names,
                "retitled": any(key[1] == name for key in old)
                != any(key[1] == name for key in new),
                "redated": 0 in (old[year, name], new[year, name]),
                "repeats": True,
            }
            cause = next(filter(causes.get, causes))
            expected.append(
                (
                    newer.name,
                    older.name,
                    year,
                    name,
                    old[year, name],
                    new[year, name],
                    cause,
                )
            )
            net_changes[newer.name, older.name, str(year), cause] += (
                new[year, name] - old[year, name]
            )
    assert_same_rows(
        snapshots.explain_indicator_revisions(spark, folder, str(tmp_path)), expected
    )
    assert_same_rows(
        read_csv_parts(tmp_path / "net_revisions.csv")[1],
        [(*key, str(n)) for key, n in net_changes.items()],
    )


def test_ignores_index_column(spark, tmp_path):
    (tmp_path / "jobs.csv").write_text(
        ",filename,job title,year\n0,AAA001,librarian,2019.0\n"
    )
    assert_same_rows(
        read_jobs(spark, str(tmp_path / "jobs.csv")), [job("AAA001", "librarian", 2019)]
    )


def test_latest_prefers_merged_snapshot_over_newer_unmerged_or_incomplete(
    spark, tmp_path
):
    folder = SnapshotFolder(spark, str(tmp_path))
    assert folder.latest() is None and folder.rows().isEmpty()
    for name in (
        "jobs_2023-09-01.csv",
        "merged_jobs_2023-01-01.csv",
        "merged_jobs_2023-06-01.csv",
    ):
        (tmp_path / f"1_processed_{name}").write_text("filename\n")
    (tmp_path / "1_processed_merged_jobs_2023-13-01.csv").write_text("filename\n")
    (tmp_path / "1_processed_merged_jobs_2024-01-01.csv").mkdir()
    (tmp_path / "1_processed_merged_jobs_2024-01-01.csv" / "part-0.csv").write_text(
        "filename\n"
    )
    assert folder.latest() == Snapshot(is_merged=True, day=date(2023, 6, 1))
