"""Check that CSV records are reassembled within the scan tasks, regardless of split and batch boundaries."""

import csv
import gzip
import io
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from tests.support.failures import measure_shuffle_write_bytes
from tests.support.tables import assert_same_rows, get_physical_plan
from vacancylens.sources.csv_splits import LONGEST_EDGE_BYTES, read_numbered_records
from vacancylens.sources.jobs_csv import read_jobs, write_csv

HEADER = ["filename", "job title", "location"]


def csv_text(records, line_end):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    return buffer.getvalue()


def make_edge_case_records(n_records, seed):
    rng = random.Random(seed)
    tokens = ["data", "é", " ", ",", '"', '","', "\n", "\r\n", "\n\n", '"\n']
    return [
        [f"ABC{n}", *("x" + "".join(rng.choices(tokens, k=4)) for _ in range(2))]
        for n in range(n_records)
    ]


@pytest.fixture(params=[0, 30, LONGEST_EDGE_BYTES])
def any_bound_on_edges(request, monkeypatch):
    """Vary the size limit so that split summaries hold none, some or all of the records that cross a boundary."""
    monkeypatch.setattr(
        "vacancylens.sources.csv_splits.LONGEST_EDGE_BYTES", request.param
    )


@pytest.mark.usefixtures("any_bound_on_edges")
@pytest.mark.parametrize("line_end, many_splits", [("\n", False), ("\r\n", True)])
def test_records_are_reassembled_and_numbered_across_splits(
    spark, request, configure, tmp_path, line_end, many_splits
):
    if many_splits:
        request.getfixturevalue("as_if_large")
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
        }
    )
    multi_split_record = ["LONG", "a,b\n" * 600, "z" * 2_000]
    records = [
        csv_text([fields], "\r\n")[:-2]
        for fields in (HEADER, *make_edge_case_records(150, 0), multi_split_record)
    ]
    records += ['stray " quote,x', "the,last"]
    text = "".join(line_end * (1 + i % 3) + record for i, record in enumerate(records))
    (tmp_path / "plain.csv").write_bytes(text.encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "empty.csv").touch()
    assert_same_rows(
        read_numbered_records(spark, [str(tmp_path)]).drop("path"),
        [*enumerate(records)] * 2,
    )


@pytest.mark.parametrize("lines_in_field, further_scans", [(1_000, 1), (100_000, 2)])
def test_only_oversized_boundary_records_need_an_extra_scan(
    spark, configure, tmp_path, lines_in_field, further_scans
):
    configure({"spark.sql.files.maxPartitionBytes": str(2**17)})
    records = [
        f'{n},"{"abc\n" * lines_in_field}"' for n in range(200_000 // lines_in_field)
    ] + ['never,"closed\n\nend']
    (tmp_path / "jobs.csv").write_text("\n".join(records))
    records_df = read_numbered_records(spark, [str(tmp_path / "jobs.csv")]).drop("path")
    assert get_physical_plan(records_df).count("FileScan text") == further_scans
    assert_same_rows(records_df, [*enumerate(records)])


def test_shuffles_only_a_small_fraction_of_the_file(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": str(2**19)})
    rng = random.Random(0)
    path = tmp_path / "jobs.csv"
    records = [
        [f"ABC{n}", f"{rng.randbytes(20).hex()}\n{rng.randbytes(20).hex()}", "york"]
        for n in range(50_000)
    ]
    path.write_text(csv_text([HEADER, *records], "\n"))

    def read_and_verify():
        assert_same_rows(
            read_jobs(spark, str(path)).select("filename", "job_title", "job_location"),
            records,
        )

    assert (
        0
        < measure_shuffle_write_bytes(spark, read_and_verify)
        < path.stat().st_size / 200
    )


@pytest.mark.parametrize(
    "line_ends, marked", [(["\r\n", "\r\n"], True), (["\n", "\r\n", "\n"], False)]
)
def test_preserves_quoted_line_endings_in_part_files(
    spark, tmp_path, line_ends, marked
):
    parts = [make_edge_case_records(40, part_no) for part_no in range(len(line_ends))]
    for part_no, (records, line_end) in enumerate(zip(parts, line_ends)):
        (tmp_path / f"part-{part_no}.csv").write_bytes(
            csv_text([HEADER, *records], line_end).encode()
        )
    if marked:
        (tmp_path / "_SUCCESS").touch()
    assert_same_rows(
        read_jobs(spark, str(tmp_path)).select("filename", "job_title", "job_location"),
        sum(parts, []),
    )


@pytest.mark.parametrize("n_parts", [1, 8])
def test_reads_output_in_parallel_regardless_of_part_count(
    spark, configure, monkeypatch, tmp_path, n_parts
):
    records = make_edge_case_records(800, 1)
    columns = ["filename", "job_title", "job_location"]
    path = str(tmp_path / "jobs")
    write_csv(spark.createDataFrame(records, columns).repartition(n_parts), path)
    configure({"spark.sql.files.maxPartitionBytes": "3000"})
    monkeypatch.setattr("vacancylens.sources.jobs_csv.LARGEST_UNSPLIT_BYTES", 10_000)
    jobs_df = read_jobs(spark, path).select(
        *columns, spark_partition_id().alias("task")
    )
    rows = jobs_df.collect()
    assert_same_rows([row[:-1] for row in rows], records)
    assert len({row.task for row in rows}) > 4
    assert ("FileScan csv" in get_physical_plan(jobs_df)) == (n_parts > 1)


def test_rejects_part_file_with_mismatched_header(spark, tmp_path):
    for part_no, header in enumerate([HEADER, HEADER[::-1]]):
        (tmp_path / f"part-{part_no}.csv").write_bytes(
            csv_text([header, "abc"], "\r\n").encode()
        )
    with pytest.raises(PySparkException, match="another header"):
        read_jobs(spark, str(tmp_path)).collect()


def test_raises_if_split_boundaries_change_after_read(spark, configure, tmp_path):
    (tmp_path / "jobs.csv").write_bytes(
        csv_text([HEADER, *make_edge_case_records(100, 0)], "\n").encode()
    )
    jobs_df = read_jobs(spark, str(tmp_path / "jobs.csv"))
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    with pytest.raises(PySparkException, match="Read it again"):
        jobs_df.collect()
