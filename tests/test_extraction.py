"""Test the page queries against a reference DOM built in Python, and single pages against hand-computed values."""

import hashlib
import html
import random
import re
import time
from collections import Counter, defaultdict
from datetime import date
from functools import cache
from html.entities import html5

import duckdb
import pytest

from tests.support.dom import Page, is_advert
from tests.support.odd_tables import ROLE_BOX_TAG
from tests.support.tables import (
    assert_same_rows,
    evaluate_column_function,
    make_df,
    job,
    get_physical_plan,
    read_rows,
)
from vacancylens.functions import fields
from vacancylens.functions.cells import label_value_pairs, table_cells
from vacancylens.functions.dates import parse_mixed_date, strip_ordinals
from vacancylens.functions.markup import text_of
from vacancylens.functions.salary import SalaryLimits, salary_gbp
from vacancylens.functions.text import WHITE_SPACE
from vacancylens.functions.titles import SOFTWARE_JOBS
from vacancylens.operators import extraction
from vacancylens.operators.demand import date_histogram
from vacancylens.operators.pay import compare_salaries
from vacancylens.queries import pages, quality
from vacancylens.queries.demand import YEARLY_INDICATORS_SQL
from vacancylens.queries.sql_parts import select_complete_jobs
from vacancylens.schemas import JOB_COLUMNS
from vacancylens.sources.tables import read_table

ROLE_INPUT = f'{ROLE_BOX_TAG}<input value="Clerical"></div>'


@cache
def files_in(folder):
    """Return each file with its DOM and extracted fields, treating non-advert files as empty pages."""
    files = []
    for row in read_rows(folder, "adverts"):
        page = Page(row["html"] if is_advert(row["filename"]) else None)
        files.append({**row, **page.fields(), "page": page})
    return files


def read_advert_files(folder):
    return [row for row in files_in(folder) if is_advert(row["filename"])]


def parse_pages(spark, **html_by_name):
    rows = [{"filename": name, "html": page} for name, page in html_by_name.items()]
    return extraction.parse_adverts(make_df(spark, "adverts", rows))


@pytest.mark.parametrize(
    "query",
    [
        pages.extract_title,
        pages.extract_date,
        pages.extract_role,
        pages.extract_organisation,
        pages.extract_location,
        pages.extract_salary_text,
    ],
)
def test_extracted_fields_match_reference(spark, folder, query):
    actual_df = query(spark, folder)
    assert_same_rows(
        actual_df,
        [
            [row[name] for name in actual_df.columns]
            for row in read_advert_files(folder)
        ],
    )


@pytest.mark.parametrize(
    "query", [pages.parse_adverts, pages.ingest_advert_folder, pages.ingest_new_files]
)
def test_parsed_rows_match_reference(spark, folder, query):
    files = files_in(folder)
    salaries = evaluate_column_function(
        spark, salary_gbp, [row["salary_text"] for row in files]
    )
    expected = [
        [{**row, "salary": salary}[name] for name in JOB_COLUMNS]
        for row, salary in zip(files, salaries)
    ]
    assert_same_rows(query(spark, folder).select(*JOB_COLUMNS), expected)


def test_first_run_ingests_files_saved_before_2023(spark, folder):
    expected = [
        (row["filename"], 1 if row["saved_at"].year < 2023 else 2)
        for row in files_in(folder)
    ]
    assert_same_rows(
        pages.ingest_new_files(spark, folder).select("filename", "run_no"), expected
    )


def test_end_to_end_indicators_match_duckdb(spark, sample_folder):
    conn = duckdb.connect()
    conn.register("parsed", pages.parse_adverts(spark, sample_folder).toArrow())
    conn.read_parquet(f"{sample_folder}/jobs.parquet").create_view("archive")
    parsed_sql = select_complete_jobs("parsed")
    archive_sql = select_complete_jobs("archive")
    conn.sql(
        f"{parsed_sql} UNION ALL FROM {archive_sql} ANTI JOIN {parsed_sql} USING (filename)"
    ).create_view("jobs")
    assert_same_rows(
        pages.adverts_to_indicators(spark, sample_folder),
        conn.sql(YEARLY_INDICATORS_SQL).fetchall(),
    )


def test_restated_analysis_matches_full_recompute(spark, sample_folder):
    expected = []
    for settings, limits, bin_days in (
        ("old", SalaryLimits(), 28),
        ("new", SalaryLimits(20_000, 150_000), 7),
    ):
        jobs_df = extraction.parse_adverts(
            read_table(spark, sample_folder, "adverts"), limits=limits
        )
        for row in compare_salaries(jobs_df).collect():
            expected += [
                (settings, row.cohort, name, row.job_year, row[name])
                for name in row.__fields__[2:]
            ]
        bins = date_histogram(jobs_df, bin_days=bin_days).collect()
        expected += [
            (settings, row.cohort, "job_count", row.bin_no, float(row.job_count))
            for row in bins
        ]
    assert_same_rows(pages.restate_analysis(spark, sample_folder), expected)


def test_open_vacancies_by_day(spark, folder):
    def get_closing_text(page):
        cells = {
            (tag, label): value for tag, label, value in reversed(list(page.cells()))
        }
        return cells.get(("td", "Closes:")) or cells.get(("th", "Closes:"))

    adverts = [row for row in read_advert_files(folder) if row["job_title"] is not None]
    closing_texts = [get_closing_text(row["page"]) for row in adverts]
    spans = zip(
        evaluate_column_function(
            spark, parse_mixed_date, [row["date_text"] for row in adverts]
        ),
        evaluate_column_function(
            spark, lambda text: parse_mixed_date(strip_ordinals(text)), closing_texts
        ),
        evaluate_column_function(
            spark, SOFTWARE_JOBS.matches, [row["job_title"] for row in adverts]
        ),
        [(row["organisation"] or "").strip(WHITE_SPACE) for row in adverts],
    )
    spans = [
        (start.toordinal(), end.toordinal(), *rest)
        for start, end, *rest in spans
        if start and end and start <= end
    ]
    expected = []
    for day in range(
        min((span[0] for span in spans), default=1),
        max((span[1] for span in spans), default=0) + 1,
    ):
        open_spans = [span for span in spans if span[0] <= day <= span[1]]
        employers = [employer for *_, matched, employer in open_spans if matched]
        events = (
            sum(span[endpoint] == day for span in open_spans) for endpoint in (0, 1)
        )
        expected.append(
            (
                date.fromordinal(day),
                *events,
                len(open_spans),
                len(employers),
                len(set(employers) - {""}),
            )
        )
    assert_same_rows(pages.open_vacancies_by_day(spark, folder), expected)


def test_extracts_labelled_cells(spark, folder):
    first_values = {}
    for row in read_advert_files(folder):
        for tag, label, value in row["page"].cells():
            first_values.setdefault((row["filename"], tag, label), value)
    expected = [
        (*key, value)
        for key, value in first_values.items()
        if key[2].endswith(":") and value is not None
    ]
    assert_same_rows(pages.extract_labelled_cells(spark, folder), expected)
    hours = [
        (row["filename"], first_values.get((row["filename"], "th", "Hours:")))
        for row in read_advert_files(folder)
    ]
    assert_same_rows(pages.extract_labelled_cell(spark, folder, "th", "Hours:"), hours)


def test_recovers_missed_cells(spark, folder):
    field_by_label = {
        "salary": "salary_text",
        "placed on": "date_text",
        "location": "job_location",
    }
    recovered = {}
    for row in read_advert_files(folder):
        for _, label, value in row["page"].cells():
            name, value = label.strip(WHITE_SPACE).lower().removesuffix(":"), (
                value or ""
            ).strip(WHITE_SPACE)
            if name in field_by_label and row[field_by_label[name]] is None and value:
                recovered.setdefault((row["filename"], name), value)
    assert_same_rows(
        pages.salvage_missed_cells(spark, folder),
        [(*key, value) for key, value in recovered.items()],
    )


def test_body_search(spark, folder):
    expected = []
    for row in read_advert_files(folder):
        text = re.sub(
            f"[{WHITE_SPACE}]+", " ", row["page"].root.text(skip=["head"]).lower()
        )
        title = row["job_title"] or ""
        expected += [
            (row["filename"], t, text.count(t), t in title)
            for t in SOFTWARE_JOBS.include
            if t in text
        ]
    assert_same_rows(pages.search_advert_bodies(spark, folder), expected)


def test_extracts_headings_from_other_sites(spark, folder):
    rows = read_rows(folder, "pages")
    expected = [
        (row["page_id"], row["url"], Page(row["html"]).fields()["job_title"])
        for row in rows
    ]
    assert_same_rows(pages.extract_page_headings(spark, folder), expected)


def test_parse_audit(spark, folder):
    files = files_in(folder)
    adverts = read_advert_files(folder)
    n_invalid = sum(
        row["job_title"] is None and row["date_text"] is None for row in adverts
    )
    assert_same_rows(
        quality.parse_audit(spark, folder),
        [(len(files), len(files), len(files) - len(adverts), n_invalid)],
    )


def test_quarantine_reasons(spark, folder):
    def get_reasons(row):
        conditions = {
            "not_advert": not is_advert(row["filename"]),
            "no_content": not row["html"],
            "no_title_no_date": not row["job_title"] and not row["date_text"],
            "no_title": not row["job_title"],
            "no_date": not row["date_text"],
            "no_year": row["job_year"] is None,
        }
        return [reason for reason, applies in conditions.items() if applies]

    expected = [
        (row["filename"], row["saved_at"], get_reasons(row)[0])
        for row in files_in(folder)
        if get_reasons(row)
    ]
    assert_same_rows(quality.quarantine_adverts(spark, folder), expected)


def test_layout_drift(spark, folder):
    count_cols = ("filename", "job_title", "job_year", "job_role", "salary_text")
    groups = defaultdict(Counter)
    for row in read_advert_files(folder):
        layout = next(
            (tag for tag, text in fields.DATE_LABELS if row["page"].label(tag, text)),
            "unknown",
        )
        groups[row["saved_at"].date().replace(day=1), layout].update(
            name for name in count_cols if row[name] is not None
        )
    expected = [
        (*key, *(counts[name] for name in count_cols)) for key, counts in groups.items()
    ]
    assert_same_rows(quality.layout_drift_by_month(spark, folder), expected)


def test_compaction_is_lossless(spark, folder):
    def get_size_and_checksum(page):
        return (
            (None, None)
            if page is None
            else (len(page.encode()), hashlib.sha256(page.encode()).hexdigest())
        )

    expected = [
        (
            row["filename"],
            is_advert(row["filename"]),
            row["saved_at"],
            *get_size_and_checksum(row["html"]),
        )
        for row in files_in(folder)
    ]
    assert_same_rows(pages.compact_advert_folder(spark, folder), expected)


def test_parses_old_and_new_layouts(spark):
    old_layout = """<h1>Research Engineer</h1><h3>Velwick College - Physics</h3>
        <table><tr><td>Location:</td><td> Leeds </td></tr><tr><td>Salary:</td><td>£30,000</td></tr>
        <tr><td>Placed on:</td><td>21st August 2015</td></tr></table><p>Type / Role:</p><p>Academic</p>"""
    new_layout = f"""<h1>Data <b>Scientist</b> (R&amp;D)</h1><h3>Stow-on-Sea College</h3>
        <table><tr><th>Location:</th><td>Bath</td></tr><tr><th>Salary:</th><td>&pound;30,000 to &#163;40,000</td></tr>
        <tr><th>Placed On:</th><td>2019-03-04</td></tr></table><div><b>Type / Role:</b>{ROLE_INPUT}</div>"""
    assert_same_rows(
        parse_pages(
            spark,
            ABC123=old_layout,
            DEF456=new_layout,
            GHI789="<p>Expired</p>",
            notes="<h1>Ignored</h1>",
        ),
        [
            (
                "ABC123",
                "research engineer",
                "21 August 2015",
                2015,
                None,
                "academic",
                "velwick college ",
                "leeds",
            ),
            (
                "DEF456",
                "data scientist (r&d)",
                "2019-03-04",
                2019,
                35000.0,
                "clerical",
                "stow",
                "bath",
            ),
            job("GHI789"),
            job("notes"),
        ],
    )


def test_role_layouts_are_tried_in_order(spark):
    cases = {
        "<p>Type / Role:</p><div><a>PhD</a></div>": "phd",
        f"<p>Type / Role:</p>{ROLE_INPUT}": "clerical",
        f"<p>Type / Role:</p>{ROLE_INPUT}<a>Home</a>": "home",
        f"<b>Type / Role:</b>{ROLE_INPUT}<a>Home</a>": "clerical",
        "<p>Type / Role:</p><div><div><p>Inner</p></div></div><p>Sibling</p>": "sibling",
        "<div><p>Type / Role:</p></div><p>Outside</p>": None,
        "<table><tr><td><p>Type / Role:<td><p>Next cell</table>": None,
    }
    assert evaluate_column_function(spark, fields.job_role, list(cases)) == list(
        cases.values()
    )


def test_parses_detail_table_nested_in_layout_table(spark):
    page = "<table><tr><td><table><tr><th>Salary:</th><td>£30k</td></tr></table></td><td>£90k</td></tr></table>"
    assert parse_pages(spark, ABC123=page).first().salary == 30000


@pytest.mark.parametrize("depth", [1, 4, 50, 2_000])
def test_parses_cells_with_nested_tables_of_any_depth(spark, depth):
    def make_row(label, before, inner, after):
        tables = f"{'<table><tr><td>' * depth}{inner}{'</td></tr></table>' * depth}"
        return f"<tr><th>{label}</th><td>{before}{tables}{after}</td></tr>"

    cells = [
        ("Salary:", "from ", "£40,000", " a year"),
        ("Placed On:", "4th ", "May", " 2019"),
        ("Location:", *"Ely"),
    ]
    page = f"<table>{''.join(make_row(*cell) for cell in cells)}</table>"
    expected = job(
        "ABC123", None, 2019, date_text="4 May 2019", salary=40000.0, job_location="ely"
    )
    assert_same_rows(parse_pages(spark, ABC123=page), [expected])


def test_cells_of_random_nested_tables_match_reference(spark):
    rng = random.Random(0)

    def make_content(depth):
        return "".join(
            rng.choice(["a", "&amp;", "<b>b</b>", "", make_table(depth)])
            for _ in range(rng.randint(0, 2))
        )

    def make_table(depth):
        tags = rng.choices(["td", "th", "TD"], k=rng.randint(0, 3) if depth else 0)
        cells = (
            f"<{tag}>{make_content(depth - 1)}{rng.choice(['', f'</{tag}>', '</tr><tr>'])}"
            for tag in tags
        )
        return f"<table><tr>{''.join(cells)}</table>"

    samples = [make_table(5) + make_table(2) for _ in range(60)]
    actual = evaluate_column_function(
        spark, lambda page: label_value_pairs(table_cells(page)), samples
    )
    assert [[cell[:2] for cell in cells] for cells in actual] == [
        [c[:2] for c in Page(page).cells()] for page in samples
    ]


def test_truncated_trailing_tag_is_excluded_from_text(spark):
    # Synthetic pages, deliberately truncated mid-tag.
    truncated_pages = ["<h1>Porter</h", "<h1>Porter<span class='a>b", "<h1 cla"]
    assert evaluate_column_function(spark, fields.job_title, truncated_pages) == [
        "porter",
        "porter",
        None,
    ]


def test_entity_decoding_follows_html5_spec(spark):
    named_refs = [f"a&{name}{suffix}" for name in html5 for suffix in ("", "z;")]
    code_points = [
        0,
        9,
        13,
        16,
        38,
        127,
        128,
        129,
        150,
        233,
        0xD800,
        0xFEFF,
        0x1F600,
        0x110000,
        10**30,
    ]
    numeric_refs = [
        fmt.format(code)
        for code in code_points
        for fmt in ("&#{};", "&#000{}z", "&#x{:x};", "&#X{:X} ")
    ]
    texts = [
        *named_refs,
        *numeric_refs,
        "&",
        "&;",
        "&#;",
        "&#x;",
        "&&amp;",
        "&amp;lt;",
        "&unknown;",
        "R&D",
    ]
    assert evaluate_column_function(spark, text_of, texts) == list(
        map(html.unescape, texts)
    )


def test_description_excludes_headings_menus_and_role(spark):
    page = """<a>Home</a><h1>Title</h1><p>You <b>run</b> our caf&eacute;.<ul><li>Python<li>SQL</ul>
        <p>Type / Role:<p>Technical</p><script>"<p>in a script"</script>"""
    assert evaluate_column_function(spark, fields.description, [page]) == [
        "you run our café. python sql"
    ]


def test_large_malformed_pages_parse_in_linear_time(spark):
    # Synthetic pages, deliberately malformed.
    fillers = "<b>x</b>|<|<a b='|<!--|<script>|&amp;|<td>x:|<th>x:|<table><td>|<div>|<p>|<b>".split(
        "|"
    )
    malformed = {
        f"BAD{i:03d}": f"<h1>Title</h1><p>Type / Role:</p>{filler * 40_000}"
        for i, filler in enumerate(fillers)
    }
    start_time = time.monotonic()
    assert [row.job_title for row in parse_pages(spark, **malformed).collect()] == [
        "title"
    ] * len(fillers)
    many_labels = [
        {
            "filename": "BIG000",
            "html": "".join(f"<tr><th>{i}:<td>x" for i in range(40_000)),
        }
    ]
    assert (
        extraction.labelled_cells(make_df(spark, "adverts", many_labels)).count()
        == 40_000
    )
    assert time.monotonic() - start_time < 60


def test_parsing_plan_has_no_shuffle_or_python_udf(spark, sample_folder):
    plan = get_physical_plan(
        extraction.parse_adverts(read_table(spark, sample_folder, "adverts")).dropna()
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<filename:string,html:string>" in plan
    assert not [
        line
        for line in plan.splitlines()
        if "Filter " in line[:40] and "regexp_extract" in line
    ]
