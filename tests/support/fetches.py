"""Parse the advert fetch feed with the DOM-based reference parser."""

from functools import cache

from tests.support.dom import Page, is_advert
from tests.support.tables import evaluate_column_function, read_rows
from vacancylens.functions.salary import salary_gbp


@cache
def parsed_fetches(spark, folder):
    """Return deduplicated fetches with their parsed fields, ordered by fetch time and ID."""
    fetches_by_key = {
        (row["fetched_at"], row["fetch_id"]): row
        for row in read_rows(folder, "advert_fetches")
    }
    rows = [
        {**row, **Page(row["html"] if is_advert(row["filename"]) else None).fields()}
        for _, row in sorted(fetches_by_key.items())
    ]
    salaries = evaluate_column_function(
        spark, salary_gbp, [row["salary_text"] for row in rows]
    )
    return [
        {
            **row,
            "salary": salary,
            "is_good": None not in (row["job_title"], row["job_year"]),
        }
        for row, salary in zip(rows, salaries)
    ]
