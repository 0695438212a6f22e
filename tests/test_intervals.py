"""Test bootstrap confidence intervals against a reference that resamples employers with replacement."""

import math
from collections import defaultdict

import numpy as np
from pyspark.sql.functions import col

from tests.support.tables import assert_same_rows, make_df, job, read_rows
from vacancylens import SOFTWARE_JOBS
from vacancylens.functions.text import WHITE_SPACE
from vacancylens.operators.intervals import BootstrapConfig, indicator_intervals
from vacancylens.queries import estimates


def employer_stats_by_year(rows):
    """Return each employer's job count, match count and matched salaries for every year with a match."""
    by_year = defaultdict(lambda: defaultdict(lambda: [0, 0, []]))
    for row in rows:
        if (title := row["job_title"]) is not None and row["job_year"] is not None:
            stats = by_year[row["job_year"]][
                (row["organisation"] or "").strip(WHITE_SPACE)
            ]
            stats[0] += 1
            if any(t in title for t in SOFTWARE_JOBS.include) and not any(
                t in title for t in SOFTWARE_JOBS.exclude
            ):
                stats[1] += 1
                stats[2] += (
                    [row["salary"]]
                    if row["salary"] is not None and math.isfinite(row["salary"])
                    else []
                )
    return {
        year: list(employers.values())
        for year, employers in by_year.items()
        if any(stats[1] for stats in employers.values())
    }


def figures(employer_stats):
    job_counts, match_counts, salaries = zip(*employer_stats)
    indicators = {"matched_pct": 100 * sum(match_counts) / sum(job_counts)}
    if len(salaries := np.concatenate(salaries)):
        indicators["mean_salary"] = float(salaries.mean())
        q1, q3 = np.quantile(salaries, [0.25, 0.75])
        if len(iqr_salaries := salaries[(q1 <= salaries) & (salaries <= q3)]):
            indicators["clipped_mean_salary"] = float(iqr_salaries.mean())
    return indicators


def test_point_estimates_are_exact_and_have_confidence_limits(spark, folder, tmp_path):
    actual = estimates.indicator_confidence_intervals(
        spark, folder, str(tmp_path)
    ).collect()
    by_year = employer_stats_by_year(read_rows(folder, "jobs"))
    expected = [
        (year, name, len(stats), value)
        for year, stats in by_year.items()
        for name, value in figures(stats).items()
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(row.lower_limit <= row.upper_limit for row in actual)
    assert_same_rows(read_rows(tmp_path, "indicator_intervals"), actual)


def test_confidence_limits_match_cluster_bootstrap_and_are_deterministic(
    spark, request
):
    rng, rows = np.random.default_rng(0), []
    for year, n_employers in [(2020, 35), (2021, 120)]:
        for employer_id, n_jobs in enumerate(
            [3 * n_employers, *rng.integers(1, 12, n_employers - 1)]
        ):
            base_salary_k = rng.integers(30, 60)
            match_rate = rng.uniform(0.2, 0.9)
            for i in range(n_jobs):
                title = (
                    "data engineer" if not i or rng.random() < match_rate else "porter"
                )
                salary = 1000.0 * (base_salary_k + rng.integers(4))
                rows.append(
                    job("A", title, year, organisation=str(employer_id), salary=salary)
                )
    actual = indicator_intervals(
        make_df(spark, "jobs", rows), bootstrap=BootstrapConfig(seed=5)
    ).collect()
    resamples = {
        year: [
            figures([stats[i] for i in rng.integers(len(stats), size=len(stats))])
            for _ in range(5_000)
        ]
        for year, stats in employer_stats_by_year(rows).items()
    }
    assert len(actual) == 6
    for row in actual:
        bounds = np.quantile(
            [sample[row.measure] for sample in resamples[row.job_year]],
            [0.01, 0.05, 0.95, 0.99],
        )
        assert (
            bounds[0] <= row.lower_limit <= bounds[1]
            and bounds[2] <= row.upper_limit <= bounds[3]
        )

    request.getfixturevalue("as_if_large")
    reordered_df = make_df(spark, "jobs", rows[::-1]).repartition(5, col("salary"))
    assert sorted(
        indicator_intervals(reordered_df, bootstrap=BootstrapConfig(seed=5)).collect()
    ) == sorted(actual)
