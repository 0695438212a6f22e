"""Generators for small edge-case tables. All data is synthetic, including the malformed HTML and CSV."""

import csv
import io
import random
from datetime import date, datetime, timedelta

from vacancylens import DEFAULT_RATES
from vacancylens.schemas import TABLE_SCHEMAS
from vacancylens.sources.jobs_csv import JOB_HEADERS

NBSP = "\N{NO-BREAK SPACE}"
ROLE_BOX_TAG = '<div class="j-form-input ie-11-width">'

TITLES = [
    None,
    "",
    " ",
    "n/a",
    "data scientist",
    " data scientist\t",
    "Data Scientist",
    "data scientist / data engineer",
    "research software engineer",
    "software  engineer",
    "professional software developer",
    "bioinformatician",
    "student tutor, data science",
    "research fellow in bioinformatics",
    "librarian",
    "data librarian (2 posts)",
    'the "head" of\nlibrary\\archive',
    "технік",
    "42",
]
DATES = [
    None,
    "",
    "no_data",
    " no_data",
    "soon",
    "4 March 2019",
    "04 mar 2019",
    f"{NBSP}4 MAY 2019\n",
    "2019-3-4",
    "4-Mar-2019",
    "4-March-2019",
    "04/03/2019",
    "13/03/2019",
    "2/30/2019",
    "30 February 2019",
    "29 February 2020",
    "4th March 2019",
    "4  March 2019",
    "4 March 19",
    "2019-03-04 10:00",
    "4 Sept 2019",
    "0000-01-01",
    "٤ March 2019",
]
SALARIES = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    0.0,
    -5.0,
    12000.0,
    12000.5,
    30000.0,
    30000.0,
    30000.0,
    31234.567890123457,
    40000.0,
    45000.0,
    500000.0,
    500000.5,
    12345678.0,
]
EMPLOYERS = [
    None,
    "",
    f" {NBSP}",
    "velwick college",
    "velwick college ",
    "Velwick College",
    "the velwick  college",
    "velwik college",
    "velwik colege",
    "the",
    "the the a",
    "a",
    "b",
    "ab",
    "école 😀",
    "ecole 😀",
    "école 😁",
    "null",
]
SALARY_TEXTS = [
    None,
    "",
    " \n",
    "Competitive",
    "£",
    "££30000",
    "£30,000 - £40,000",
    f"£30,000{NBSP}-{NBSP}£40,000",
    "£30-40k",
    "£30000--40000",
    "£-30000-",
    "£30000-40000-50000",
    "£30000 / 40000",
    "£30000-40000ppaa",
    "£30000ppaa",
    "£3e4",
    "£30000.",
    "£.5e5",
    "£3e-4",
    "£1e999",
    "£30000d",
    "£30_000",
    "£nan",
    "£٣٠٠٠٠",
    "£\r30000\r",
    "£12000",
    "£500000",
    "£500001",
    "(£20k)(£20K)",
    "A$100,000",
    "AUD $ 90000",
    "US$80,000",
    "DKK 400,000",
    "USD 120,000",
    "SEK500K",
    "£500 bonus, €50,000",
    "£15.50 per hour",
    "£7.25  per\thour",
    "40000 EUR",
    "£30000p.a.*;",
    "£30000–£40000",
]

HTML_HEADS = [
    "",
    "<head><title>Data Scientist</title></head><body>",
    "<HEAD><meta charset=utf-8><body>",
    "<script>var a = '<h1>Loading</h1><td>Location:</td><td>x</td>'; if (1<2) {}</script>",
    "<style type='a>b'>h1 > b {}</style >",
    "<!-- <h1>Old</h1> -- <h3>banner</h3> -->",
    "<!DOCTYPE html><?x y?>",
    '<a title="<h1>no</h1>" href=/a/b>Menu</a>',
    "<script>'<!--'</script>",
    "1 < 2 <3 <h10>no</h10><header>x</header>",
]
TITLE_HEADINGS = [
    "",
    "<h1></h1><h1>Second</h1>",
    "<h1> </h1>",
    "<h1>\r\n</h1>",
    "<H1 class='a>b'>Data <b>Scien</b>tist</H1 >",
    "<h1\nid=x>Research\rSoftware Engineer&nbsp;</h1>",
    "<h1>R&amp;amp;D &am<i></i>p; &#10;&#x1F600;&#150;&pound5</h1>",
    "<h1>ΟΔΟΣ İ <!-- </h1> -->Data Engineer<script>x</script></h1>",
    "<h1>N/A</h1>",
    "<h1>Librarian &lt;b&gt;</h1>",
]
EMPLOYER_HEADINGS = [
    "",
    "<h3>Velwick College - Physics</h3>",
    "<h3>- School</h3><h3>Later</h3>",
    "<h3>Stow&#45;on-Sea</h3>",
    "<h3><a href='/e'><b>École</b></a> &ndash; Arts</h3>",
]
CELL_LABELS = [
    "Placed on:",
    "Placed On:",
    "Placed On:",
    "Location:",
    "Salary:",
    "Salary:",
    "<b>Salary</b>:",
    "Salary&#58;",
    " Salary:",
    "SALARY",
    "location :",
    "Location<!-- x -->:",
    "Placed&#32;on:",
    "Hours:",
    "Salary::",
    ":",
]
CELL_VALUES = [
    "",
    " ",
    "th",
    "21st August 2015",
    "2019-03-04",
    "12-Mar-2019",
    "4th March 2019 ",
    f"{NBSP}Leeds,\r\n Hybrid ",
    "&pound;30,000 to &#163;40,000",
    "€50k<br>pro rata",
    "Location:",
    "<p>Bath",
    "<table><tr><td>£20,000</td><td> inner</td></tr></table> outer",
]
ROLE_LABELS = [
    "",
    "<p>Type / Role:</p>",
    "<P class=k><b>Type / Role:</b></P>",
    "<b>Type / Role:</b>",
    "<p>Type / Role: </p>",
    "<p>Type &#47; <a>Role</a>&colon;</p>",
    "<p>Type / Role:<hr>",
    "<div><p>Type / Role:</div>",
]
ROLE_LABEL_SIBLINGS = [
    "",
    "\n",
    "<p>Academic &amp; Research</p>",
    "<p>\n</p>",
    "<p>Open<br>\nended<hr>",
    "<div><p>Nested</p></div>",
    "<div><div><a href=x>PhD</a></div><img src=y></div>",
    "<a>\n</a>",
    "<a></a>",
    "<ul><li><p>One<li>Two</ul>",
    f'{ROLE_BOX_TAG}<input type=submit value="Trades &amp; <Estates>"></div>',
    f"{ROLE_BOX_TAG}</div><INPUT VALUE=Clerical>",
    f'{ROLE_BOX_TAG}<input data-value="no"><input value="Second"></div>',
    "<!-- <p>Hidden</p> -->",
    "<span>text</span>",
    "<div id='r' CLASS = 'j-form-input ie-11-width'><input title='value=no' value='Technical'/></div>",
    '<div class="j-form-input ie-11-width wide"><input value="Other"></div>',
]
PAGE_ENDINGS = [
    "",
    f"<p>SOFTWARE{NBSP}\n Development, data science and data<b> scien</b>ce</p>",
    "<a href='/'>Home</a>",
]


def generate_page(rng):
    def generate_table_row():
        tag = rng.choice(["td", "th", "th", "TH class='key'"])
        end_tag = rng.choice(["</td>", "</TD>", ""])
        label = f"<{tag}>{rng.choice(CELL_LABELS)}</{tag.split()[0]}>"
        separator = rng.choice(["", "", "\n", "<!-- <td>no</td> -->", "<th>note</th>"])
        value = f"<td>{rng.choice(CELL_VALUES)}{end_tag}" if rng.random() < 0.9 else ""
        return f"<tr>{label}{separator}{value}{rng.choice(['</tr>', '</tr>', ''])}"

    table = f"<table>{''.join(generate_table_row() for _ in range(rng.randrange(9)))}</table>"
    role = f"<div>{rng.choice(ROLE_LABELS)}{''.join(rng.choices(ROLE_LABEL_SIBLINGS, k=3))}</div>"
    header = "".join(map(rng.choice, (HTML_HEADS, TITLE_HEADINGS, EMPLOYER_HEADINGS)))
    return header + table + role + rng.choice(PAGE_ENDINGS)


def make_simple_page(title, placed="1st March 2025", salary="£30,000"):
    cells = f"<tr><th>Placed On:</th><td>{placed}</td></tr><tr><th>Salary:</th><td>{salary}</td></tr>"
    return f"<h1>{title}</h1><h3>Velwick College - Physics</h3><table>{cells}</table>"


def generate_adverts(rng):
    pages = [
        None,
        "",
        "<p>Closed</p>",
        "<h1>Cut</h1><script>var a",
        "<h1>Cut</h1><!-- off",
    ]
    pages += [generate_page(rng) for _ in range(900)]
    rows = [{"filename": f"ABC{i:03d}", "html": html} for i, html in enumerate(pages)]
    filenames = [
        "notes.txt",
        "AB-123",
        "ABC12x",
        "é_9١٢٣ (1)",
        "123456.html",
        " ABC123",
        "e\N{COMBINING TILDE}x123",
    ]
    rows += [
        {"filename": filename, "html": make_simple_page("Data Scientist")}
        for filename in filenames
    ]
    return [
        {**row, "saved_at": datetime(2022, 12, 1) + timedelta(days=rng.randrange(62))}
        for row in rows
    ]


def generate_fetches(rng):
    """Generate skewed fetches: about a third are for one advert, and many share a timestamp."""
    pages = [
        None,
        "",
        "<p>Closed</p>",
        make_simple_page("Librarian", placed="soon"),
        make_simple_page("Data Librarian"),
    ]
    pages += [
        make_simple_page("Data Scientist", salary=salary)
        for salary in ("", "£30000", "£30000.0008", "£30000.0016")
    ] * 3
    rows = []
    for fetch_id in rng.sample(range(-50, 1000), 240):
        fetched_at = datetime(2025, 3, 1, 23, 58) + timedelta(minutes=rng.randrange(20))
        delay = timedelta(hours=24, seconds=rng.choice([-9, 0, 1]))
        filename = rng.choice(["AAA000", "notes.txt", f"BBB{rng.randrange(20):03d}"])
        timestamps = {"fetched_at": fetched_at, "arrived_at": fetched_at + delay}
        rows.append(
            {
                "fetch_id": fetch_id,
                "filename": filename,
                **timestamps,
                "html": rng.choice(pages),
            }
        )
    return rows + rng.choices(rows, k=60)


def generate_jobs(rng, n_rows, filenames):
    """Generate skewed job rows: about a third share one filename, and some are exact duplicates."""

    def generate_row():
        placed_on = date(2018, 1, 1) + timedelta(days=rng.randrange(900))
        return {
            "filename": rng.choice(
                [
                    "HOT000",
                    rng.choice(filenames),
                    rng.choice([None, "", "x.txt", *filenames]),
                ]
            ),
            "job_title": rng.choice(TITLES),
            "date_text": rng.choice([rng.choice(DATES), placed_on.isoformat()]),
            "job_year": rng.choice([None, 2015, 2018, 2018, 2018, 2019, 2021, 2022]),
            "salary": rng.choice(
                [rng.choice(SALARIES), float(rng.randrange(20_000, 60_000))]
            ),
            "job_role": rng.choice(
                [None, "", "technical", "technical ", "Clerical", "#N/A"]
            ),
            "organisation": rng.choice(EMPLOYERS),
            "job_location": rng.choice(
                [None, " ", "leeds", "leeds, hybrid", "#bath\r\n"]
            ),
        }

    rows = [generate_row() for _ in range(n_rows)]
    return [*rows, *rng.choices(rows, k=n_rows // 10), dict.fromkeys(JOB_HEADERS)]


def generate_snapshots(rng, jobs):
    def generate_chunk(columns, line_end):
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=line_end,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(JOB_HEADERS.get(name, name) for name in columns)
        for row in rng.sample(jobs, 60):
            fields = [row.get(name) for name in columns]
            writer.writerow(
                rng.choice(
                    [fields] * 9 + [fields[:3], [*fields, ""], [*fields, "", "x"], []]
                )
            )
        return buffer.getvalue().removesuffix(rng.choice(["", line_end]))

    job_columns = list(JOB_HEADERS)
    numeric_texts = [
        "2019.0",
        "2019.",
        "2019.5",
        "+7",
        "99999999999",
        "1e3",
        "0x10",
        "3d",
        "Infinity",
        "1e999",
        "tbc",
        '""',
    ]
    malformed_csv = "filename,job title,year,salary\n"
    malformed_csv += "".join(
        f'NUM{i:03d},5" disk,{number},{number}\n'
        for i, number in enumerate(numeric_texts)
    )
    chunks_by_file = {
        "1_processed_jobs_2021-01-01.csv": [
            generate_chunk(job_columns, "\n"),
            generate_chunk(job_columns[::-1], "\r\n"),
            None,
            "",
        ],
        "1_processed_jobs_2022-01-01.csv": [
            generate_chunk(job_columns, "\n"),
            generate_chunk([*job_columns[:4], "checked"], "\n"),
            malformed_csv,
        ],
        "1_processed_jobs_2023-01-01.csv": ["filename,job title\n"],
        "1_processed_jobs_2023-06-01.csv": [None],
        "1_processed_jobs_2025-01-01.csv": [generate_chunk(job_columns, "\n")],
        "1_processed_merged_jobs_2021-01-01.csv": [generate_chunk(job_columns, "\n")],
        "1_processed_merged_jobs_2022-01-01.csv": [
            generate_chunk(job_columns, "\n"),
            generate_chunk(job_columns, "\r\n"),
        ],
        "1_processed_merged_jobs_2024-02-30.csv": [generate_chunk(job_columns, "\n")],
        "1_processed_merged_jobs_2024-01-01.csv.bak": [
            generate_chunk(job_columns, "\n")
        ],
        "1_processed_merged_jobs_2024-01-01.csv\n": [generate_chunk(job_columns, "\n")],
        "1_Processed_jobs_2024-01-01.csv": [generate_chunk(job_columns, "\n")],
    }
    chunks = [
        {"snapshot_name": name, "csv_text": text}
        for name, texts in chunks_by_file.items()
        for text in texts
    ]
    return [{"chunk_id": chunk_id, **row} for chunk_id, row in enumerate(chunks)]


def generate_cells(rng):
    texts = [
        None,
        "",
        "\n",
        " - ",
        f"{NBSP}Stow-on-Sea\t",
        "Senior\nÉLÈVE \r",
        "A &amp; B – C",
    ]
    placed_texts = [
        None,
        "",
        "th",
        "month",
        "21st August 2015",
        "1sthst 2020",
        "12-Mar-2019",
        "2019-03-04",
        "2019 ",
        "019",
    ]
    return [
        {
            "filename": f"CEL{i:03d}",
            **{
                name: rng.choice(texts)
                for name in ("title_text", "employer_text", "location_text")
            },
            "placed_text": rng.choice(placed_texts),
            "salary_text": salary_text,
        }
        for i, salary_text in enumerate(
            SALARY_TEXTS + [_generate_salary_text(rng) for _ in range(900)]
        )
    ]


def _generate_salary_text(rng):
    tokens = [
        *"£££$€ --/(,.k+\n",
        NBSP,
        "AUD",
        "SEK",
        "USD",
        "pa",
        "per",
        "30",
        "25000",
        "400000",
        "e",
    ]
    return "".join(rng.choices(tokens, k=rng.randrange(2, 12)))


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    filenames = [f"ABC{i:03d}" for i in range(400)]
    jobs = generate_jobs(rng, 900, filenames[:300])
    terms_by_topic = {
        "data": (["data", "data", "scien", "."], ["student", "tutor", "tutor"]),
        "Libraries": (["librar", "(2"], []),
        "only exclusions": ([], ["data"]),
        "étrange": (["nothing"], ["fellow"]),
    }
    return {
        "adverts": generate_adverts(rng),
        "advert_fetches": generate_fetches(rng),
        "advert_cells": generate_cells(rng),
        "jobs": jobs,
        "jobs_second": generate_jobs(rng, 400, filenames[150:]) + jobs[:40],
        "snapshot_files": generate_snapshots(rng, jobs[:150]),
        "title_reviews": [
            {
                "review_id": review_id,
                "job_title": rng.choice(TITLES),
                "is_software": rng.choice([None, True, False]),
            }
            for review_id in range(-20, 200)
        ],
        "currency_rates": [rate._asdict() for rate in reversed(DEFAULT_RATES)],
        "search_terms": [
            {"topic": topic, "term_kind": kind, "term": term}
            for topic, term_lists in terms_by_topic.items()
            for kind, terms in zip(("include", "exclude"), term_lists)
            for term in terms
        ],
        "pages": [
            {
                "page_id": page_id,
                "url": None,
                "html": generate_page(rng) if page_id else None,
            }
            for page_id in range(60)
        ],
    }


def empty_tables():
    return {name: [] for name in TABLE_SCHEMAS}
