"""Check ordered, iterative and approximate queries against brute-force Python reference implementations."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.support.fetches import parsed_fetches
from tests.support.tables import (
    assert_same_rows,
    estimate_size_in_bytes,
    make_df,
    job,
    get_physical_plan,
    read_rows,
)
from vacancylens import SOFTWARE_JOBS
from vacancylens.functions.text import WHITE_SPACE
from vacancylens.models.pay_index import compute_like_for_like_index
from vacancylens.operators import sketches
from vacancylens.operators.employers import group_spellings
from vacancylens.operators.pay import remove_outliers_iteratively, compare_salaries
from vacancylens.operators.selection import with_placed_on
from vacancylens.operators.terms import sample_titles
from vacancylens.queries import (
    employers,
    estimates,
    learning,
    pages,
    pay,
    selection,
    terms,
)
from vacancylens.sources.tables import read_table


def trim_or_none(text):
    return (text or "").strip(WHITE_SPACE) or None


def of_interest(title):
    return any(t in title for t in SOFTWARE_JOBS.include) and not any(
        t in title for t in SOFTWARE_JOBS.exclude
    )


def group_by_year(rows):
    rows_by_year = defaultdict(list)
    for row in rows:
        if row["job_title"] is not None and row["job_year"] is not None:
            rows_by_year[row["job_year"]].append(row)
    return dict(sorted(rows_by_year.items()))


def finite_salaries(rows):
    return np.array(
        [
            row["salary"]
            for row in rows
            if row["salary"] is not None and math.isfinite(row["salary"])
        ]
    )


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    if request.param != "small":
        request.getfixturevalue(request.param)


def test_sort_by_date(spark, folder, either_size):
    actual = sorted(
        selection.sort_by_date(spark, folder).collect(), key=lambda row: row.row_no
    )
    assert [row.row_no for row in actual] == list(range(1, len(actual) + 1))
    dates = [row.placed_on for row in actual]
    assert dates == sorted(filter(None, dates)) + [None] * dates.count(None)
    dated_rows = with_placed_on(read_table(spark, folder, "jobs")).collect()
    assert_same_rows(
        [(*row[2:], row[1]) for row in actual],
        [row for row in dated_rows if row.date_text != "no_data"],
    )


def test_version_history(spark, folder, either_size):
    def is_same_version(old, new):
        salaries = [row["salary"] or 0 for row in (old, new)]
        return (
            all(old[name] == new[name] for name in ("job_title", "date_text"))
            and abs(salaries[0] - salaries[1]) <= 0.001
        )

    versions_by_filename = defaultdict(list)
    for fetch in parsed_fetches(spark, folder):
        if fetch["is_good"]:
            versions = versions_by_filename[fetch["filename"]]
            if not versions or not is_same_version(versions[-1][-1], fetch):
                versions.append([])
            versions[-1].append(fetch)
    expected = []
    for filename, versions in versions_by_filename.items():
        end_times = [version[0]["fetched_at"] for version in versions[1:]] + [None]
        for version_no, (version, end_time) in enumerate(
            zip(versions, end_times), start=1
        ):
            first_values = [
                version[0][name]
                for name in ("job_title", "date_text", "salary", "fetched_at")
            ]
            expected.append(
                (filename, version_no, *first_values, end_time, len(version))
            )
    assert_same_rows(pages.advert_version_history(spark, folder), expected)


def reference_clipped_salaries(rows):
    for year, year_rows in group_by_year(rows).items():
        iterations = [finite_salaries(year_rows)]
        while len(salaries := iterations[-1]):
            q1, q3 = np.quantile(salaries, [0.25, 0.75])
            inliers = salaries[
                (salaries >= q1 - 1.5 * (q3 - q1)) & (salaries <= q3 + 1.5 * (q3 - q1))
            ]
            if len(inliers) == len(salaries):
                yield year, len(iterations[0]), len(iterations) - 1, len(
                    salaries
                ), *map(float, (salaries.mean(), min(salaries), max(salaries)))
                break
            iterations.append(inliers)


def test_outlier_removal(spark, folder):
    assert_same_rows(
        pay.clip_salaries_until_stable(spark, folder),
        reference_clipped_salaries(read_rows(folder, "jobs")),
    )


def test_outlier_removal_iterates_until_convergence(spark, either_size):
    rows = [job("AAA001", "porter", 2020, salary=3.0**power) for power in range(40)]
    rows += [
        job("AAA001", "porter", year, salary=salary)
        for year in (2021, 2022)
        for salary in (1.0, 5.0, 5.0, 5.0, 6.0)
    ]
    expected = list(reference_clipped_salaries(rows))
    assert expected[0][2] > 8
    actual = remove_outliers_iteratively(make_df(spark, "jobs", rows))
    assert_same_rows(actual, expected)
    assert estimate_size_in_bytes(actual) < 2**30


def test_salary_series_matches_hand_computed_values(spark):
    salaries_by_year = {
        2018: [20000.0, 30000.0, 40000.0, 100000.0],
        2020: [30000.0, 50000.0],
        2021: [42000.0, None],
    }
    rows = [
        job(None, "data scientist", year, salary=salary)
        for year, salaries in salaries_by_year.items()
        for salary in salaries
    ]
    expected_series = [
        (2018, 47500.0, 35000.0, 100000.0, 20000.0),
        (2019, None, None, None, None),
        (2020, 40000.0, None, 50000.0, 30000.0),
        (2021, 42000.0, 42000.0, 42000.0, 42000.0),
    ]
    actual = compare_salaries(
        make_df(spark, "jobs", [*rows, job(None, "porter", 2022, salary=1.0)])
    )
    assert_same_rows(
        actual,
        [
            (cohort, *year_stats)
            for cohort in ("all", "interest")
            for year_stats in expected_series
        ],
    )


def spelling(organisation):
    return (
        re.sub(f"[{WHITE_SPACE}]+", " ", organisation.lower())
        .strip(" ")
        .removeprefix("the ")
    )


def reference_spelling_groups(rows):
    def is_one_edit_apart(shorter, longer):
        prefix_len = next(
            (i for i, pair in enumerate(zip(shorter, longer)) if pair[0] != pair[1]),
            len(shorter),
        )
        return longer[prefix_len + 1 :] in (
            shorter[prefix_len:],
            shorter[prefix_len + 1 :],
        )

    counts = Counter(
        filter(None, (spelling(row["organisation"] or "") for row in rows))
    )
    groups = {name: {name} for name in counts}
    for shorter, longer in combinations(sorted(counts, key=len), 2):
        if len(longer) - len(shorter) <= 1 and is_one_edit_apart(shorter, longer):
            merged_group = groups[shorter] | groups[longer]
            groups |= dict.fromkeys(merged_group, merged_group)
    for name, group in groups.items():
        canonical = min(group, key=lambda member: (-counts[member], member))
        yield name, counts[name], canonical, len(group), sum(
            counts[member] for member in group
        )


def test_employer_spellings(spark, folder):
    rows = read_rows(folder, "jobs")
    groups = list(reference_spelling_groups(rows))
    assert_same_rows(employers.group_employer_spellings(spark, folder), groups)

    canonical_by_name = {name: canonical for name, _, canonical, *_ in groups}
    expected = []
    for year, year_rows in group_by_year(rows).items():
        if names := {
            trim_or_none(row["organisation"])
            for row in year_rows
            if of_interest(row["job_title"])
        } - {None}:
            expected.append(
                (
                    year,
                    len(names),
                    len({canonical_by_name[spelling(name)] for name in names}),
                )
            )
    assert_same_rows(employers.grouped_employers_per_year(spark, folder), expected)


def test_spelling_groups_handle_long_chains_skewed_patterns_and_long_names(
    spark, as_if_large
):
    rng = random.Random(0)
    names = ["c" * length for length in range(8, 300)] + [
        f"clinic {chr(0x4E00 + i)}" for i in range(300)
    ]
    names += ["".join(rng.choices("xyz", k=rng.randrange(4, 9))) for _ in range(400)]
    long_name = "".join(rng.choices("abcdefgh", k=5000))
    rows = [
        job(organisation=name)
        for name in [*names, long_name, long_name[:-1], long_name[:-3] + "zzz"]
    ]
    assert_same_rows(
        group_spellings(make_df(spark, "jobs", rows)), reference_spelling_groups(rows)
    )


def pay_index(rows):
    """Fit post and year fixed effects by least squares. A year is identifiable if it has no null-space component."""
    observations = [
        (post, row["job_year"], math.log(row["salary"]))
        for row in rows
        if None
        not in (
            post := (trim_or_none(row["organisation"]), trim_or_none(row["job_title"]))
        )
        and row["job_year"] is not None
        and 12000 < (row["salary"] or 0) <= 500000
    ]
    year_counts = Counter(year for _, year, _ in observations)
    post_counts = Counter(post for post, _, _ in observations)
    if not year_counts:
        return []
    base_year = min(year_counts, key=lambda year: (-year_counts[year], year))
    repeated_obs = [obs for obs in observations if post_counts[obs[0]] > 1]
    column_index = {
        key: i
        for i, key in enumerate({*year_counts, *(post for post, _, _ in repeated_obs)})
    }
    design = np.zeros((len(repeated_obs), len(column_index)))
    for i, (post, year, _) in enumerate(repeated_obs):
        design[i, [column_index[post], column_index[year]]] = 1, year != base_year
    pseudoinverse = np.linalg.pinv(design, rcond=1e-10)
    effects = pseudoinverse @ [log_salary for _, _, log_salary in repeated_obs]
    is_identifiable = np.isclose(np.diag(pseudoinverse @ design), 1)
    index_by_year = {
        year: 100 * math.exp(effects[column_index[year]]) for year in year_counts
    }
    return [
        (
            year,
            n,
            year == base_year,
            (
                index_by_year[year]
                if year == base_year or is_identifiable[column_index[year]]
                else None
            ),
        )
        for year, n in year_counts.items()
    ]


def test_pay_index(spark, folder):
    assert_same_rows(
        learning.like_for_like_pay_index(spark, folder),
        pay_index(read_rows(folder, "jobs")),
    )


@pytest.mark.parametrize(
    "posts",
    [
        {
            "a": {2018: 20000, 2019: 22000},
            "b": {2019: 50000, 2020: 60000},
            "c": {2022: 30000, 2023: 40000},
        },
        {"flat": {2018: 30000, 2019: 30000, 2020: 30000}},
        {"a": {2018: 20000}, "b": {2019: 30000}},
    ],
)
def test_pay_index_only_covers_years_connected_to_base_year(spark, posts):
    rows = [
        job(None, title, year, salary=float(salary), organisation="velwick")
        for title, salary_by_year in posts.items()
        for year, salary in salary_by_year.items()
    ]
    assert_same_rows(
        compute_like_for_like_index(make_df(spark, "jobs", rows)), pay_index(rows)
    )


def test_approx_quartiles(spark, folder):
    salaries_by_group = {}
    for year, rows in group_by_year(read_rows(folder, "jobs")).items():
        salaries_by_group["all", year] = finite_salaries(rows)
        salaries_by_group["interest", year] = finite_salaries(
            row for row in rows if of_interest(row["job_title"])
        )
    actual = estimates.approx_salary_quartiles(spark, folder).collect()
    expected_counts = [
        (*key, len(salaries))
        for key, salaries in salaries_by_group.items()
        if len(salaries)
    ]
    assert_same_rows([row[:3] for row in actual], expected_counts)
    for row in actual:
        salaries = salaries_by_group[row[:2]]
        for quantile, estimate in zip((0.25, 0.5, 0.75), row[3:6]):
            assert estimate in salaries
            assert (salaries < estimate).sum() <= (quantile + 0.01) * len(salaries) + 1
            assert (salaries <= estimate).sum() >= (quantile - 0.01) * len(salaries) - 1
        iqr_salaries = salaries[
            (salaries >= row.q1_salary) & (salaries <= row.q3_salary)
        ]
        assert row.clipped_mean_salary == pytest.approx(iqr_salaries.mean(), rel=1e-9)


def distinct_counts(rows):
    value_sets = (
        {trim_or_none(row["organisation"]) for row in rows},
        {row["filename"] for row in rows},
    )
    return [len(values - {None}) for values in value_sets]


def test_approx_distinct_counts(spark, folder, tmp_path):
    rows_by_year, cumulative_rows = group_by_year(read_rows(folder, "jobs")), []
    actual = sorted(
        estimates.approx_distinct_employers(spark, folder, str(tmp_path)).collect()
    )
    assert [row[:2] for row in actual] == [
        (year, len(rows)) for year, rows in rows_by_year.items()
    ]
    for row, rows in zip(actual, rows_by_year.values()):
        cumulative_rows += rows
        assert row[2:] == pytest.approx(
            distinct_counts(rows) + distinct_counts(cumulative_rows), rel=0.05
        )
    sketches_df = spark.read.parquet(str(tmp_path / "yearly_sketches.parquet"))
    rows_in_range = [row for row in cumulative_rows if 2018 <= row["job_year"] <= 2021]
    expected = [len(rows_in_range), *distinct_counts(rows_in_range)]
    assert sketches.distinct_counts_between(sketches_df, 2018, 2021).first()[
        :
    ] == pytest.approx(expected, rel=0.05)


def assert_frequent_titles(actual_df, rows):
    actual_by_key = {(row.job_year, row.job_title): row for row in actual_df.collect()}
    for year, year_rows in group_by_year(rows).items():
        counts = Counter(
            filter(None, (trim_or_none(row["job_title"]) for row in year_rows))
        )
        total = counts.total()
        for title, count in counts.items():
            row = actual_by_key.pop((year, title), None)
            assert count < 0.01 * total if row is None else count >= 0.005 * total
            assert row is None or (
                row.year_jobs == total and abs(row.job_count - count) <= 0.005 * total
            )
    assert not actual_by_key


def test_frequent_titles(spark, folder):
    assert_frequent_titles(
        estimates.approx_frequent_titles(spark, folder), read_rows(folder, "jobs")
    )


def test_frequent_titles_with_high_cardinality_input(spark):
    row_id = col("id")
    title = (
        when(row_id < 2000, "just common")
        .when(row_id > 199_000, "too rare")
        .otherwise(row_id.cast("string"))
    )
    jobs_df = spark.range(200_000, numPartitions=3).select(
        title.alias("job_title"), lit(2020).alias("job_year")
    )
    assert_frequent_titles(
        sketches.approx_frequent_titles(jobs_df), jobs_df.toArrow().to_pylist()
    )


def test_title_sample(spark, folder):
    strata = defaultdict(set)
    for year, rows in group_by_year(read_rows(folder, "jobs")).items():
        for row in rows:
            strata[year, of_interest(row["job_title"])].add(row["job_title"])
    actual = terms.sample_titles_for_review(spark, folder, size=8).collect()
    expected = [
        (*key, i + 1, len(titles))
        for key, titles in strata.items()
        for i in range(min(8, len(titles)))
    ]
    assert_same_rows([(*row[:3], row.stratum_titles) for row in actual], expected)
    assert all(row.job_title in strata[row[:2]] for row in actual)
    assert len({(row.job_year, row.job_title) for row in actual}) == len(actual)


def test_title_sample_is_deterministic_for_a_given_seed(spark, sample_folder):
    jobs_df = read_table(spark, sample_folder, "jobs")
    sample_df = sample_titles(jobs_df, seed=1)
    assert "Partial" in get_physical_plan(sample_df).partition("WindowGroupLimit")[2]
    assert_same_rows(
        sample_df,
        sample_titles(
            jobs_df.unionByName(jobs_df.filter("salary > 40000")).repartition(5), seed=1
        ),
    )
    assert set(sample_df.collect()) != set(sample_titles(jobs_df, seed=2).collect())
