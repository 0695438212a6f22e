"""Integration tests for jobs on real folders: outputs, logs, reruns and failure recovery."""

import math
import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.support.odd_tables import make_simple_page
from tests.support.tables import (
    assert_same_rows,
    make_df,
    job,
    get_physical_plan,
    read_csv_parts,
    read_log,
    read_rows,
)
from vacancylens import SOFTWARE_JOBS, TitleRule, cli
from vacancylens.functions.snapshot_names import Snapshot
from vacancylens.plans import end_to_end, ingest, merge, quality
from vacancylens.schemas import JOB_COLUMNS
from vacancylens.sources import filesystem
from vacancylens.sources.adverts import (
    list_pages,
    scan_advert_folder,
    load_page_contents,
)
from vacancylens.sources.jobs_csv import JOB_HEADERS, read_jobs
from vacancylens.sources.snapshots import SnapshotFolder
from vacancylens.sources.tables import read_table

RUN_DATE = date(2025, 3, 1)
HEADER = ",".join(JOB_HEADERS.values())
SUMMARY_HEADER = ["year", "number all jobs", "number rse jobs", "percentage rse jobs"]


@pytest.fixture
def adverts(tmp_path):
    folder = tmp_path / "saved [2025] adverts"
    (folder / "year=2019").mkdir(parents=True)
    (folder / "year=2019" / "SUB001").write_text(make_simple_page("In A Subfolder"))
    (folder / "AAA001").write_text(make_simple_page("Data Scientist", "4th March 2019"))
    (folder / "AAA002.html (1)").write_text(
        make_simple_page("Librarian", "2019-06-01", "DKK 400,000")
    )
    (folder / "AAA003").write_text(make_simple_page("N/A", "2021-01-01"))
    (folder / "AAA004").write_text("<p>Closed</p>\r\n")
    (folder / "notes 50%.txt").write_text(make_simple_page("Stray"))
    return folder


@pytest.fixture
def archive(tmp_path):
    path = tmp_path / "archive.csv"
    rows = [
        "AAA001,porter,,2018.0",
        "BBB001,software engineer,2021-05-01,2021.0,50000.0,,stow,",
        "BBB002,,,,,,,,extra",
    ]
    path.write_text("\n".join([HEADER, *rows]))
    return path


@pytest.fixture
def results(tmp_path):
    return tmp_path / "results"


def run(*args):
    cli.main(list(map(str, args)))


def with_failing_row(df):
    """Return the DataFrame with its last column set to raise an error when evaluated for AAA002."""
    column = df.columns[-1]
    return df.withColumn(
        column,
        when(col("filename") == "AAA002", raise_error("stopped")).otherwise(
            col(column)
        ),
    )


def test_folder_scan_reads_whole_files_and_skips_subfolders(spark, adverts):
    os.utime(adverts / "AAA004", (0, 86_400))
    pages = {
        row.filename: row for row in scan_advert_folder(spark, f"{adverts}/").collect()
    }
    assert pages.keys() == {path.name for path in adverts.iterdir() if path.is_file()}
    assert pages["AAA004"][1:] == (
        datetime(1970, 1, 2),
        15,
        True,
        "<p>Closed</p>\r\n",
        None,
    )


def test_edge_case_files_are_listed_with_correct_mtime(spark, tmp_path, results):
    folder = tmp_path / "odd"
    page = make_simple_page("Porter")
    folder.mkdir()
    adverts = {"EMP001": "", "_AB123": page, "ABC125._COPYING_": page}
    files = {
        **adverts,
        "notes 12:30.txt": "x",
        ".DS_Store": "x",
        "_backup.zip": "x" * 40 * 2**20,
    }
    mtimes = {name: datetime(1970, 1, day) for day, name in enumerate(files, start=1)}
    for name, content in files.items():
        (folder / name).write_text(content)
        os.utime(folder / name, (0, 86_400 * (mtimes[name].day - 1)))
    rows = [
        (name, mtimes[name], len(text.encode()), name in adverts, adverts.get(name))
        for name, text in files.items()
    ]
    scan_df = scan_advert_folder(spark, str(folder), include_hidden=True).drop(
        "read_fault"
    )
    assert_same_rows(scan_df, rows)
    assert "LocalTableScan" not in get_physical_plan(scan_df)
    assert_same_rows(
        scan_advert_folder(spark, str(folder)),
        [(*row, None) for row in rows if row[0] != ".DS_Store"],
    )
    compacted_df = ingest.compact_advert_folder(spark, str(folder), str(results))
    assert_same_rows(
        compacted_df.select("filename", "saved_at", "html_bytes"),
        [row[:3] for row in rows],
    )
    for source in (str(folder), scan_df):
        titles_df = ingest.ingest_advert_folder(
            spark, source, str(results), RUN_DATE
        ).select("filename", "job_title")
        assert_same_rows(
            titles_df,
            [(name, "porter" if adverts.get(name) else None) for name in files],
        )


def test_opens_only_selected_files_and_keeps_rows_for_deleted_files(spark, adverts):
    selected_df = list_pages(spark, str(adverts)).filter(
        "filename IN ('AAA003', 'AAA004', 'notes 50%.txt')"
    )
    for name in ("AAA001", "AAA003", "notes 50%.txt"):
        (adverts / name).unlink()
    # Replace these files with directories so that any attempt to open them fails.
    (adverts / "AAA001").mkdir()
    (adverts / "notes 50%.txt").mkdir()
    expected = [
        ("AAA003", None, "vanished"),
        ("AAA004", "<p>Closed</p>\r\n", None),
        ("notes 50%.txt", None, None),
    ]
    assert_same_rows(
        load_page_contents(selected_df, str(adverts)).select(
            "filename", "html", "read_fault"
        ),
        expected,
    )


def test_invalid_utf8_is_preserved_and_does_not_fail_ingest(spark, adverts, results):
    # Synthetic page with a deliberately wrong encoding.
    content = make_simple_page("Café &amp; Bar Manager").encode("latin-1")
    (adverts / "LAT001").write_bytes(content)
    compacted_df = ingest.compact_advert_folder(spark, str(adverts), str(results))
    assert compacted_df.filter("filename = 'LAT001'").first().html_bytes == len(content)
    jobs_df = ingest.ingest_advert_folder(
        spark, str(results / "adverts.parquet"), str(results), RUN_DATE
    )
    assert (
        jobs_df.filter("filename = 'LAT001'").first().job_title
        == "caf\N{REPLACEMENT CHARACTER} & bar manager"
    )


def test_cli_ingest_merge_and_analyse(spark, adverts, archive, results):
    run("ingest", adverts, results, "--date", RUN_DATE, "--legacy-rates")
    snapshot = results / f"1_processed_jobs_{RUN_DATE}.csv"
    header, records = read_csv_parts(snapshot)
    assert ",".join(header) == HEADER and len(records) == 5
    assert read_jobs(spark, str(snapshot)).filter(
        "job_title = 'librarian'"
    ).first().salary == pytest.approx(28000)
    totals = {"files_seen": 5, "rows_made": 5, "non_adverts": 1, "invalid_adverts": 1}
    assert totals.items() <= read_log(results, f"ingest_{RUN_DATE}").items()

    run("merge", snapshot, archive, results, "--date", RUN_DATE)
    assert {"only_first": 1, "only_second": 1, "merged_rows": 3}.items() <= read_log(
        results, f"merge_{RUN_DATE}"
    ).items()
    yearly_diffs = [
        ["2018", "0", "1"],
        ["2019", "2", "0"],
        ["2020", "0", "0"],
        ["2021", "0", "1"],
    ]
    assert read_csv_parts(results / f"diff_by_year_{RUN_DATE}.csv")[1] == yearly_diffs
    (rejected_row,) = read_rows(
        results / "rejected_records", f"merge_{RUN_DATE}_second"
    )
    assert rejected_row["rejected_record"] == "BBB002,,,,,,,,extra"

    run("analyse", results)
    summary = (
        SUMMARY_HEADER,
        [["2019", "2", "1", "50.0"], ["2021", "1", "1", "100.0"]],
    )
    assert (
        read_csv_parts(results / f"4_summary_identified_jobs_{RUN_DATE}.csv") == summary
    )
    assert read_csv_parts(results / f"jobs_by_year{RUN_DATE}.csv") == summary
    flagged, identified, bins, salaries = (
        sorted(read_csv_parts(results / f"{name}_{RUN_DATE}.csv")[1])
        for name in (
            "2_named_processed_jobs",
            "3_identified_jobs",
            "date_histogram",
            "salaries_by_year",
        )
    )
    merged = sorted(
        read_csv_parts(results / f"1_processed_merged_jobs_{RUN_DATE}.csv")[1]
    )
    days = ("2019-03-04", "2019-06-01", "2021-05-01")
    terms = SOFTWARE_JOBS.include
    assert flagged == [
        [*row, day, *(str(term in row[1]).lower() for term in terms)]
        for row, day in zip(merged, days)
    ]
    assert identified == [[*row, "true", "false", "true"] for row in flagged[::2]]
    bin_starts = [
        str(date(2019, 3, 4) + timedelta(math.ceil(789 * i / 28))) for i in range(28)
    ]
    nonempty_bins = {"all": (0, 3, 27), "interest": (0, 27)}
    assert bins == sorted(
        [key, str(i), bin_starts[i], str(int(i in nonempty_bins[key]))]
        for key in nonempty_bins
        for i in range(28)
    )
    salary_by_year = {"2019": "30000.0", "2020": "", "2021": "50000.0"}
    assert salaries[0] == ["all", "2019", "29000.0", "", "30000.0", str(400_000 * 0.07)]
    assert (
        salaries[1:]
        == [
            [cohort, year, *[salary] * 4]
            for cohort in nonempty_bins
            for year, salary in salary_by_year.items()
        ][1:]
    )
    funnel = {
        "input": f"1_processed_merged_jobs_{RUN_DATE}.csv",
        "loaded_jobs": 3,
        "titled_jobs": 3,
        "matched_jobs": 2,
    }
    assert funnel.items() <= read_log(results, f"analysis_{RUN_DATE}").items()


def test_cli_accepts_custom_terms(spark, archive, results):
    run(
        "publish",
        archive,
        results,
        "--date",
        RUN_DATE,
        "--include",
        "^port",
        "eer$",
        "--exclude",
        "--regex",
    )
    assert read_csv_parts(results / f"indicator_employers_{RUN_DATE}.csv")[1] == [
        ["2018", "0"],
        ["2021", "1"],
    ]
    assert (
        read_csv_parts(results / f"indicator_advertised_jobs_{RUN_DATE}.csv")[0]
        == SUMMARY_HEADER
    )
    assert read_csv_parts(results / f"employers_by_year_{RUN_DATE}.csv")[1] == [
        ["2021", "stow", "1"]
    ]


def test_rerun_overwrites_one_snapshot_only_on_success(spark, results):
    folder = SnapshotFolder(spark, str(results))
    snapshots = [Snapshot(False, RUN_DATE), Snapshot(False, date(2025, 3, 2))]
    old_df, new_df = (
        make_df(spark, "jobs", [job("AAA001", title), job("AAA002", title)])
        for title in ("old", "new")
    )
    for snapshot in snapshots:
        folder.write(old_df, snapshot)
    with pytest.raises(Exception, match="stopped"):
        folder.write(with_failing_row(new_df.repartition(2)), snapshots[0])
    folder.write(new_df, snapshots[1])
    expected = [(snapshots[0].name, "old"), (snapshots[1].name, "new")] * 2
    assert_same_rows(folder.rows().select("snapshot_name", "job_title"), expected)
    (backup_path,) = (results / "_replaced").iterdir()
    assert [record[1] for record in read_csv_parts(backup_path)[1]] == ["old", "old"]


def test_snapshot_recovers_from_failure_between_renames(spark, results, monkeypatch):
    folder = SnapshotFolder(spark, str(results))
    snapshot = Snapshot(False, RUN_DATE)
    original_move = filesystem.move

    def fail_on_final_rename(spark, source, target):
        if target == folder.path(snapshot):
            raise InterruptedError
        original_move(spark, source, target)

    folder.write(make_df(spark, "jobs", [job("AAA001", "old")]), snapshot)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "move", fail_on_final_rename)
        folder.write(make_df(spark, "jobs", [job("AAA001", "new")]), snapshot)
    assert not (results / snapshot.name).exists()
    assert folder.latest() == snapshot and folder.rows().first().job_title == "new"


def test_rejects_incomplete_snapshot_even_with_explicit_path(spark, results):
    incomplete_dir = results / Snapshot(False, RUN_DATE).name
    incomplete_dir.mkdir(parents=True)
    (incomplete_dir / "part-0.csv").write_text(HEADER)
    with pytest.raises(ValueError, match="not written to the end"):
        run("analyse", results, "--jobs", incomplete_dir)


def test_merge_returns_and_writes_expected_rows(spark, results):
    first = [
        job("AAA001", "a", 2018),
        job("AAA002", None, 2018),
        job("AAA003", "c", 2018),
        job("AAA004", "d", 2020),
    ]
    second = [
        job("AAA001", "changed", 2018),
        job("AAA002", "b", 2018),
        job("AAA003", "c", 2021),
        job("AAA006", "f"),
    ]
    duplicates = [job("AAA005", "e", 2021)] * 2
    reordered_df = (
        make_df(spark, "jobs", second + duplicates)
        .select(*reversed(JOB_COLUMNS))
        .drop("salary")
    )
    merged_df = merge.merge_job_snapshots(
        spark, [make_df(spark, "jobs", first), reordered_df], str(results), RUN_DATE
    )
    expected = [first[0], second[1], first[2], first[3], *duplicates]
    assert_same_rows(merged_df, expected)
    assert_same_rows(
        read_jobs(spark, str(results / f"1_processed_merged_jobs_{RUN_DATE}.csv")),
        expected,
    )


def test_merge_requires_two_inputs_and_never_overwrites_an_input(
    spark, archive, results
):
    for inputs in ([], [str(archive)], [str(archive)] * 3, "ab"):
        with pytest.raises(ValueError, match="exactly two"):
            merge.merge_job_snapshots(spark, inputs, str(results), RUN_DATE)
    run("merge", archive, archive, results, "--date", RUN_DATE, "--unique")
    assert read_log(results, f"merge_{RUN_DATE}")["repeated_rows_removed"] == 0
    with pytest.raises(ValueError, match="one of the inputs"):
        run(
            "merge",
            results / f"1_processed_merged_jobs_{RUN_DATE}.csv",
            archive,
            results,
            "--date",
            RUN_DATE,
        )
    with pytest.raises(ValueError, match="exists"):
        run("merge-history", results, "--date", RUN_DATE)


def test_pipeline_resumes_from_first_incomplete_stage(
    spark, adverts, archive, results, monkeypatch
):
    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    def run_pipeline(**options):
        return end_to_end.adverts_to_indicators(
            spark, str(adverts), str(archive), str(results), RUN_DATE, **options
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "analyse_jobs", raise_interrupted)
        run_pipeline()
    monkeypatch.setattr(end_to_end, "ingest_advert_folder", raise_interrupted)
    monkeypatch.setattr(end_to_end, "merge_job_snapshots", raise_interrupted)
    # The advert titled "N/A" still counts in 2021 because data does not round-trip through CSV between stages.
    assert_same_rows(
        run_pipeline(), [(2019, 2, 1, 50.0, 1, 30000.0), (2021, 2, 1, 50.0, 1, 50000.0)]
    )
    assert_same_rows(
        run_pipeline(rule=TitleRule(["librar"])), [(2019, 2, 1, 50.0, 1, 44000.0)]
    )
    archive.write_text(HEADER)
    with pytest.raises(InterruptedError):
        run_pipeline()
    monkeypatch.setattr(end_to_end, "merge_job_snapshots", merge.merge_job_snapshots)
    with pytest.raises(InterruptedError):
        run_pipeline(resume=False)


def test_cli_applies_salary_bounds_and_bin_width(spark, adverts, archive, results):
    def read_salaries_and_bin_count():
        salaries = sorted(
            row[4]
            for row in read_csv_parts(results / f"1_processed_jobs_{RUN_DATE}.csv")[1]
            if row[4]
        )
        return (
            salaries,
            len(read_csv_parts(results / f"date_histogram_{RUN_DATE}.csv")[1]) // 2,
        )

    run("ingest", adverts, results, "--date", RUN_DATE, "--salary-above", 30000)
    run("analyse", results, "--bin-days", 10)
    assert read_salaries_and_bin_count() == (["44000.0"], 8)
    run("ingest-new", adverts, results, "--salary-up-to", 29999)
    assert (
        ingest.ingest_new_files(spark, str(adverts), str(results))
        .dropna(subset="salary")
        .isEmpty()
    )

    run(
        "run",
        adverts,
        archive,
        results,
        "--date",
        RUN_DATE,
        "--salary-up-to",
        30000,
        "--bin-days",
        100,
    )
    assert read_salaries_and_bin_count() == (["30000.0"] * 2, 7)
    ingest_log = read_log(results, f"ingest_{RUN_DATE}")
    assert ingest_log["salary_limits"] == {"low": 12000, "high": 30000}
    run(
        "restate",
        adverts,
        results,
        "--archive",
        archive,
        "--date",
        RUN_DATE,
        "--salary-up-to",
        30000,
        "--bin-days",
        200,
    )
    assert (
        read_salaries_and_bin_count() == (["30000.0"] * 2, 3)
        and read_log(results, f"ingest_{RUN_DATE}") == ingest_log
    )
    settings = [
        row["settings"]
        for row in read_rows(results, f"restatement_{RUN_DATE}")
        if row["measure"] == "job_count"
    ]
    assert (settings.count("old"), settings.count("new")) == (14, 6)


def test_incremental_ingest_parses_only_new_files(spark, adverts, results):
    def ingest_and_collect():
        jobs_df = ingest.ingest_new_files(spark, str(adverts), str(results))
        return sorted(jobs_df.select("filename", "job_title", "run_no").collect())

    first_run = ingest_and_collect()
    (adverts / "AAA001").write_text(make_simple_page("Edited Later"))
    (adverts / "AAA000").write_text(make_simple_page("Restored From Backup"))
    os.utime(adverts / "AAA000", (0, 86_400))
    incomplete_dir = results / "parsed_jobs" / "000000002-change"
    incomplete_dir.mkdir()
    (incomplete_dir / "part-0.parquet").write_text("left by a run that was stopped")
    assert (
        ingest_and_collect()
        == [("AAA000", "restored from backup", 2), *first_run]
        == ingest_and_collect()
    )
    counts = {"files_seen": 6, "files_skipped": 5, "files_added": 1}
    assert counts.items() <= read_log(results, "ingest_new_files_2").items()


def test_empty_first_run_increments_run_number(spark, adverts, results):
    assert ingest.ingest_new_files(
        spark, make_df(spark, "adverts", []), str(results)
    ).isEmpty()
    assert {
        row.run_no
        for row in ingest.ingest_new_files(spark, str(adverts), str(results)).collect()
    } == {2}


def test_upsert_is_atomic_and_idempotent(spark, results):
    existing = [
        job("AAA000", "kept", 2018),
        job("AAA001", "old", 2018),
        job("AAA001", "older", 2018),
    ]
    batch = [
        job("AAA001", "new", 2019),
        job("AAA002", "added", 2019),
        job("AAA002", "added", 2019),
    ]
    merge.create_jobs_table(spark, make_df(spark, "jobs", existing), str(results))
    with pytest.raises(Exception, match="stopped"):
        merge.upsert_jobs_table(
            spark,
            with_failing_row(make_df(spark, "jobs", batch).repartition(3)),
            str(results),
        )
    assert_same_rows(
        merge.get_jobs_table(spark, str(results)).read().select(*JOB_COLUMNS), existing
    )
    for _ in range(2):
        upserted_df = merge.upsert_jobs_table(
            spark, make_df(spark, "jobs", batch), str(results)
        )
        assert_same_rows(upserted_df.select(*JOB_COLUMNS), [existing[0], *batch])
    assert {"rows_inserted": 2, "rows_replaced": 1, "rows_kept": 1}.items() <= read_log(
        results, "upsert_1"
    ).items()


def test_validation_splits_input_without_losing_rows(spark, odd_folder, results):
    quarantined = quality.validate_jobs(
        spark, read_table(spark, odd_folder, "jobs"), str(results)
    ).collect()
    output_rows = read_rows(results, "clean_jobs") + [row[:-1] for row in quarantined]
    assert_same_rows(output_rows, read_rows(odd_folder, "jobs"))
    assert read_log(results, "validate_jobs")["no_title"] == sum(
        row.job_title is None for row in quarantined
    )


def test_validation_rejects_input_with_missing_columns(spark, tmp_path):
    (tmp_path / "short.csv").write_text(HEADER.replace(",salary", ""))
    for source in (
        str(tmp_path / "short.csv"),
        make_df(spark, "jobs", []).drop("salary"),
    ):
        with pytest.raises(ValueError, match="salary"):
            quality.validate_jobs(spark, source, str(tmp_path))


def test_quarantine_preserves_html(spark, adverts, results):
    run("quarantine", adverts, results)
    html_by_reason = {
        row["reason"]: row["html"] for row in read_rows(results, "quarantined_adverts")
    }
    assert html_by_reason == {
        "not_advert": make_simple_page("Stray"),
        "no_title_no_date": "<p>Closed</p>\r\n",
    }
    counts = {"not_advert": 1, "no_title_no_date": 1, "no_title": 0}
    assert counts.items() <= read_log(results, "quarantine_adverts").items()
