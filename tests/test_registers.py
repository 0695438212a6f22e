"""Test advert identity resolution and the employer register against brute-force reference implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from tests.support.failures import measure_shuffle_write_bytes
from tests.support.tables import (
    assert_same_rows,
    make_df,
    job,
    read_csv_parts,
    read_log,
)
from vacancylens import SOFTWARE_JOBS, cli
from vacancylens.functions.salary import best_salary_candidate
from vacancylens.functions.text import WHITE_SPACE
from vacancylens.operators.extraction import extract_fields, parse_adverts
from vacancylens.operators.identities import summarize_identities, resolve_identities
from vacancylens.operators.selection import with_placed_on
from vacancylens.queries import employers, merging
from vacancylens.sources.scratch import staged
from vacancylens.sources.tables import read_rates, read_table


def reference_advert_identities(tables):
    """Resolve adverts by pairwise comparison, returning each advert's base ID and per-record row counts."""
    counts_by_id = defaultdict(Counter)
    match_fields = {}
    for name, jobs in tables.items():
        for row in (
            with_placed_on(jobs)
            .dropna(subset=["filename", "job_title", "job_year"])
            .collect()
        ):
            record = name, row.filename, row.job_title, row.date_text, row.organisation
            title, employer = (
                (text or "").lower().strip(WHITE_SPACE)
                for text in (row.job_title, row.organisation)
            )
            match_fields[record] = title, row.placed_on, employer or None
            counts_by_id[
                re.sub(r" \([0-9]+\)\Z", "", row.filename).removesuffix(".html")
            ][record] += 1
    adverts = set()
    for base_id, counts in counts_by_id.items():
        groups = {record: {record} for record in counts}
        for left, right in combinations(counts, 2):
            matches = [
                pair[0] == pair[1]
                for pair in zip(match_fields[left], match_fields[right])
                if None not in pair
            ]
            if any(matches) and matches.count(False) <= 1:
                groups |= dict.fromkeys(
                    groups[left] | groups[right], groups[left] | groups[right]
                )
        adverts |= {
            (base_id, frozenset((member, counts[member]) for member in group))
            for group in groups.values()
        }
    return adverts


def assert_resolved(resolved_df, expected):
    rows = resolved_df.collect()
    actual = defaultdict(dict)
    for row in rows:
        actual[row.base_id, row.advert_no][row[:5]] = row.row_count
    assert {
        (base_id, frozenset(counts.items())) for (base_id, _), counts in actual.items()
    } == expected
    assert len(rows) == sum(len(records) for _, records in expected)
    assert all(
        advert_no == 1 or (base_id, advert_no - 1) in actual
        for base_id, advert_no in actual
    )
    assert all(
        row.advert_rows == sum(actual[row.base_id, row.advert_no].values())
        for row in rows
    )


def test_identities_match_reference(spark, folder, tmp_path):
    tables = {name: read_table(spark, folder, name) for name in ("jobs", "jobs_second")}
    expected = reference_advert_identities(
        tables | {"adverts": parse_adverts(read_table(spark, folder, "adverts"))}
    )
    assert_resolved(
        merging.resolve_advert_identities(spark, folder, str(tmp_path)), expected
    )
    log = read_log(tmp_path, "advert_identities")
    assert log["distinct_adverts"] == len(expected)
    assert log["shared_ids"] == sum(
        n > 1 for n in Counter(base_id for base_id, _ in expected).values()
    )
    assert log["adverts_with_several_names"] == sum(
        len({rec[1] for rec, _ in records}) > 1 for _, records in expected
    )


def test_resolves_hot_key_and_long_match_chain(spark, as_if_large):
    rng = random.Random(0)

    def make_record(name, cardinality):
        title, year, employer = (rng.randrange(cardinality) for _ in range(3))
        name += rng.choice(["", ".html", " (12)", ".html (1)"])
        return job(
            name,
            f"T{title}",
            2020,
            date_text=f"{year:04}-1-1",
            organisation=f" {employer or ''}",
        )

    rows = [
        *(make_record("HOT001", 150) for _ in range(400)),
        *(make_record(f"ABC{n % 150}", 4) for n in range(400)),
    ]
    rows += [
        job(
            "C",
            "t",
            2020,
            date_text=f"{2000 + n // 2}-1-1",
            organisation=str((n + 1) // 2),
        )
        for n in range(20)
    ]
    rows += [
        job(name, "t", 2020)
        for name in ("X (1).html", "X (1) (2)", "X.html.html", "X", "x")
    ]
    tables = {"jobs": make_df(spark, "jobs", rows)}
    assert_resolved(resolve_identities(tables), reference_advert_identities(tables))


@pytest.mark.parametrize("most_rows", [0, 4, 1000])
def test_identities_and_numbering_are_independent_of_hot_key_threshold(
    spark, monkeypatch, most_rows
):
    monkeypatch.setattr("vacancylens.operators.identities.MAX_GATHERED_ROWS", most_rows)
    rng = random.Random(1)

    # Generate synthetic records.
    def make_record(name):
        title = rng.choice(["é", " É\u00a0", "b", "c", "", " "])
        day = rng.choice(
            ["2020-5-1", "1 May 2020", "2020-5-2", "2020-5-3", "31 June 2020", None]
        )
        employer = rng.choice(["x", "X\t", "y", "z", " ", None])
        return job(
            name + rng.choice(["", ".html (1)"]),
            title,
            2020,
            date_text=day,
            organisation=employer,
        )

    rows = [make_record(f"ABC{rng.randrange(150)}") for _ in range(600)]
    rows += [
        job(
            "C",
            "t",
            2020,
            date_text=f"{2000 + n // 2}-1-1",
            organisation=str((n + 1) // 2),
        )
        for n in range(20)
    ]
    rows += rng.choices(rows, k=100)
    rng.shuffle(rows)
    tables = {
        "jobs": make_df(spark, "jobs", rows[:500]),
        "second": make_df(spark, "jobs", rows[500:]),
    }
    resolved_df = staged(resolve_identities(tables))
    expected = reference_advert_identities(tables)
    assert_resolved(resolved_df, expected)
    max_advert_no = Counter()
    for row in resolved_df.orderBy(*resolved_df.columns[:5]).collect():
        assert row.advert_no <= max_advert_no[row.base_id] + 1
        max_advert_no[row.base_id] = max(max_advert_no[row.base_id], row.advert_no)


def test_non_skewed_ids_are_shuffled_about_once_despite_hot_key(spark):
    jobs = spark.range(0, 30_000, numPartitions=4).selectExpr(
        "if(id < 300, 'HOT001', concat('ABC', id DIV 2, if(id % 2 = 0, '', '.html'))) AS filename",
        "sha1(string(id DIV 2)) AS job_title",
        "string(date_add('2020-01-01', int(id % 1000))) AS date_text",
        "md5(string(id DIV 3)) AS organisation",
        "2020 AS job_year",
    )
    jobs = staged(jobs)
    baseline_bytes = measure_shuffle_write_bytes(
        spark, lambda: staged(jobs.repartition("filename"))
    )
    shuffle_bytes = measure_shuffle_write_bytes(
        spark,
        lambda: summarize_identities(
            staged(resolve_identities({"jobs": jobs}))
        ).collect(),
    )
    assert shuffle_bytes < 2 * baseline_bytes


def test_employer_register(spark, folder, tmp_path):
    pages = read_table(spark, folder, "adverts")
    is_match = SOFTWARE_JOBS.matches(col("job_title"))
    fields = extract_fields(
        pages, ["job_title", "job_year", "organisation", "salary_text"]
    )
    currency = best_salary_candidate(col("salary_text"), read_rates(spark, folder))[
        "currency"
    ]
    by_employer, expected = defaultdict(list), []
    for row in fields.withColumns({"currency": currency, "wanted": is_match}).collect():
        if row.job_title is not None and (
            name := (row.organisation or "").strip(WHITE_SPACE)
        ):
            by_employer[name].append(row)
    for name, rows in by_employer.items():
        counts = Counter(row.currency for row in rows if row.currency)
        top_currency = min(
            counts, key=lambda code: (-counts[code], code == "GBP", code), default=None
        )
        years = sorted({row.job_year for row in rows if row.wanted} - {None})
        expected.append(
            (
                name,
                len(rows),
                counts.total(),
                counts["GBP"],
                top_currency,
                top_currency and top_currency == "GBP",
                years,
            )
        )
    assert_same_rows(
        employers.build_employer_register(spark, folder, str(tmp_path)), expected
    )


def test_register_command_breaks_ties_in_favour_of_foreign_currency(spark, tmp_path):
    salaries = {
        "York": ["£40000"] * 2 + ["€40000"],
        "Delft": ["£40000", "€40000", "$40000"],
        "Shy": ["Competitive"],
    }
    (tmp_path / "saved").mkdir()
    cli.main(["register", str(tmp_path / "saved"), str(tmp_path)])
    for name, salary_texts in salaries.items():
        for i, salary_text in enumerate(salary_texts):
            cells = f"<tr><th>Salary:</th><td>{salary_text}</td></tr><tr><th>Placed On:</th><td>1 May 2020</td></tr>"
            page = f"<h1>Data Engineer</h1><h3>{name} - IT</h3><table>{cells}</table>"
            (tmp_path / "saved" / f"{name[:3]}00{i}").write_text(page)
    cli.main(["register", str(tmp_path / "saved"), str(tmp_path)])
    header = ["year", "uk_employers", "overseas_employers", "undetermined_employers"]
    assert read_csv_parts(tmp_path / "employers_by_origin.csv") == (
        header,
        [["2020", "1", "1", "1"]],
    )
