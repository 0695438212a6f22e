"""Tests for incremental secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, concat_ws, crc32, explode, lit

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.failures import measure_shuffle_write_bytes
from tests.support.tables import assert_same_rows, get_physical_plan, read_rows
from vacancylens.llm import queries, secret_scan
from vacancylens.llm.secret_rules import (
    CORE_RULES,
    DEFAULT_RULES,
    FORMAT_RULES,
    SecretRule,
)
from vacancylens.llm.secret_scan import BlobLedger

ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
PASSWORD = "password = 'made-up'"

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def make_history_df(spark, rows):
    return spark.createDataFrame(rows, "path string, revision int, text string")


def secret_kinds_by_version(scan):
    return {
        (row.path, row.revision): [secret.kind for secret in row.secrets]
        for row in scan.versions.collect()
    }


def assert_no_prefilter_false_negatives(secret):
    """Assert that each rule's prefilter accepts every text it matches, for the secret and its single-character edits."""
    edit_ranges = [
        (i, i + n_replaced) for i in range(len(secret) + 1) for n_replaced in (0, 1)
    ]
    texts = [
        secret[:start] + char + secret[end:]
        for start, end in edit_ranges
        for char in ["", *"aZ0 \n\x00\x0b:/@-_'é🙂"]
    ]
    matches = {
        rule: {i for i, text in enumerate(texts) if any(rule.spans(text))}
        for rule in DEFAULT_RULES
    }
    assert any(matches.values()) and all(
        indices <= set(rule.suspects(pa.array(texts)))
        for rule, indices in matches.items()
    )


@pytest.fixture
def ledger(spark, tmp_path):
    return BlobLedger(spark, str(tmp_path / "ledger"))


def test_edge_cases_match_reference(spark, as_if_large, ledger):
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "🙂",
        "abc",
        "0f" * 6,
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*parts, "AKIA", "A1" * 4, "=", "0f" * 6], k=40))
        for _ in range(300)
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(texts),
        (1, f"{generate_text(30_000, 1)} {ACCESS_KEY}"),
        *[(2, PASSWORD)] * 200,
    ]
    scan = ledger.scan(with_conflicting_columns(documents(spark, rows)), CORE_RULES)
    actual = [
        (row.doc_id, row.version, list(map(tuple, row.secrets)))
        for row in scan.versions.collect()
    ]
    assert_same_rows(
        actual,
        [(doc_id, "mine", reference_secret_spans(text)) for doc_id, text in rows],
    )
    assert {kind for *_, spans in actual for kind, *_ in spans} == set(
        REFERENCE_PATTERNS
    )
    assert scan.blobs_scanned == len({text or "" for _, text in rows})


def test_corpus_matches_reference(spark, sample_folder):
    expected = []
    for row in read_rows(sample_folder, "documents"):
        spans = reference_secret_spans(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_same_rows(queries.secret_spans(spark, sample_folder), expected)


def test_scans_only_new_blobs_and_reports_findings_for_all_paths(
    spark, ledger, tmp_path
):
    initial_rows = [
        ("conf.py", 1, PASSWORD),
        ("conf.py", 2, "removed"),
        ("fork/conf.py", 1, PASSWORD),
    ]
    scan = ledger.scan(make_history_df(spark, initial_rows))
    assert scan[1:] == (2, 2 * len(DEFAULT_RULES))
    assert secret_kinds_by_version(scan) == {
        ("conf.py", 1): ["assign"],
        ("conf.py", 2): [],
        ("fork/conf.py", 1): ["assign"],
    }

    updated_df = make_history_df(
        spark,
        [*initial_rows, ("renamed.py", 3, PASSWORD), ("deploy.sh", 3, ACCESS_KEY)],
    )
    rescan = BlobLedger(spark, str(tmp_path / "ledger")).scan(updated_df)
    assert rescan[1:] == (1, len(DEFAULT_RULES))
    assert secret_kinds_by_version(rescan) == secret_kinds_by_version(scan) | {
        ("renamed.py", 3): ["assign"],
        ("deploy.sh", 3): ["access"],
    }
    assert ledger.scan(updated_df)[1:] == (0, 0)


def test_reruns_only_changed_rule_and_ignores_its_stale_findings(spark, ledger):
    versions_df = make_history_df(
        spark, [("a", 1, f"{PASSWORD} {ACCESS_KEY}"), ("b", 1, "clean")]
    )
    assign_rule, *other_rules = CORE_RULES
    ledger.scan(versions_df, CORE_RULES)
    stricter_scan = ledger.scan(
        versions_df, [replace(assign_rule, min_length=12), *other_rules]
    )
    assert stricter_scan[1:] == (2, 2) and secret_kinds_by_version(stricter_scan)[
        "a", 1
    ] == ["access"]
    reverted_scan = ledger.scan(versions_df, [assign_rule, assign_rule])
    assert reverted_scan[1:] == (0, 0) and secret_kinds_by_version(reverted_scan)[
        "a", 1
    ] == ["assign"]


@pytest.mark.parametrize("most_bits", [0, 8, 28])
def test_scans_each_blob_rule_pair_once_regardless_of_bitset_saturation(
    spark, ledger, monkeypatch, most_bits
):
    monkeypatch.setattr("vacancylens.distributed.membership.MAX_BITS", most_bits)
    rows = [
        (f"{n}.py", revision, f"{n} {PASSWORD} {ACCESS_KEY}")
        for n in range(200)
        for revision in range(1 + (n % 4 == 0))
    ]
    ledger.scan(make_history_df(spark, rows[:60]), CORE_RULES[:1])
    assert secret_kinds_by_version(
        ledger.scan(make_history_df(spark, rows), CORE_RULES)
    ) == {row[:2]: ["assign", "access"] for row in rows}
    expected_pairs = {
        (hashlib.sha256(text.encode()).digest(), rule.version)
        for *_, text in rows
        for rule in CORE_RULES
    }
    assert_same_rows(
        ledger._table.read().select("blob", explode("rule_versions")), expected_pairs
    )


def test_unique_texts_are_not_shuffled_on_first_scan_or_new_rule(spark, ledger):
    rng = random.Random(0)
    rows = [(f"{n}.bin", 1, rng.randbytes(10_000).hex(" ", 8)) for n in range(200)]
    versions_df = make_history_df(spark, [*rows, rows[0]])

    def scan_twice():
        assert [
            ledger.scan(versions_df, CORE_RULES[:n_rules])[1:] for n_rules in (2, 3)
        ] == [(200, 400), (200, 200)]

    assert (
        measure_shuffle_write_bytes(spark, scan_twice)
        < sum(len(text) for *_, text in rows) / 10
    )


def test_incremental_scan_does_not_shuffle_duplicate_or_new_texts(
    spark, configure, ledger, monkeypatch
):
    # One-bit bitsets simulate the saturation of a very large history. Several tasks share each scan assignment file.
    monkeypatch.setattr("vacancylens.distributed.membership.MAX_BITS", 0)
    configure({"spark.sql.shuffle.partitions": "3"})
    rng = random.Random(0)
    texts = [rng.randbytes(10_000).hex(" ", 8) for _ in range(200)]
    initial_df, updated_df = (
        make_history_df(spark, [("a", 1, text) for text in texts[:size] * 3])
        for size in (80, 200)
    )

    def scan_twice():
        assert [ledger.scan(df).blobs_scanned for df in (initial_df, updated_df)] == [
            80,
            120,
        ]

    assert measure_shuffle_write_bytes(spark, scan_twice) < sum(map(len, texts)) / 10


def test_blobs_are_scanned_once_despite_task_id_mismatch(
    spark, configure, ledger, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = [(f"{n}.py", 1, f"{n % 90} {PASSWORD}") for n in range(400)]
    original_unseen = secret_scan._unseen
    shifted_task_id = (col("task") + crc32("blob") % 3 * 5).cast("int")
    monkeypatch.setattr(
        secret_scan,
        "_unseen",
        lambda *args: original_unseen(*args).withColumn("task", shifted_task_id),
    )
    assert secret_kinds_by_version(
        ledger.scan(make_history_df(spark, rows).coalesce(2))
    ) == {row[:2]: ["assign"] for row in rows}
    expected_blobs = {(hashlib.sha256(text.encode()).digest(),) for *_, text in rows}
    assert_same_rows(ledger._table.read().select("blob"), expected_blobs)


def test_small_increment_does_not_shuffle_entire_ledger(spark, configure, ledger):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    n_known = 50_000
    ledger.scan(
        spark.range(n_known).select(concat_ws(" ", "id", lit(PASSWORD)).alias("text"))
    )

    def scan_increment():
        scan = ledger.scan(
            make_history_df(
                spark, [("old", 2, f"7 {PASSWORD}"), ("new", 2, ACCESS_KEY)]
            )
        )
        assert scan.blobs_scanned == 1 and secret_kinds_by_version(scan) == {
            ("old", 2): ["assign"],
            ("new", 2): ["access"],
        }

    assert (
        measure_shuffle_write_bytes(spark, scan_increment)
        < n_known * hashlib.sha256().digest_size / 10
    )


def test_skips_broadcast_when_single_blob_has_too_many_findings(
    spark, as_if_large, ledger
):
    scan = ledger.scan(make_history_df(spark, [("keys.txt", 1, f"{ACCESS_KEY} " * 3)]))
    assert "Broadcast" not in get_physical_plan(
        scan.versions
    ) and secret_kinds_by_version(scan) == {("keys.txt", 1): ["access"] * 3}


def test_findings_with_same_start_offset_follow_rule_order(spark, ledger):
    rules = [SecretRule("z", "abcd"), SecretRule("a", "ab")]
    versions_df = make_history_df(spark, [("a", 1, "abcd")])
    assert [
        secret_kinds_by_version(ledger.scan(versions_df, ordering))["a", 1]
        for ordering in (rules, rules[::-1])
    ] == [["z", "a"], ["a", "z"]]


def test_failed_scan_does_not_mark_blobs_as_scanned(spark, ledger, monkeypatch):
    versions_df = make_history_df(spark, [("a", 1, PASSWORD), ("b", 1, "clean")])
    original_scanned = secret_scan._scanned
    fail_on_findings = assert_true(F.size("findings") == 0, "stopped").isNull()
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="stopped"
    ):
        patch.setattr(
            secret_scan,
            "_scanned",
            lambda *args: original_scanned(*args).filter(fail_on_findings),
        )
        ledger.scan(versions_df)
    scan = ledger.scan(versions_df)
    assert scan.blobs_scanned == 2 and secret_kinds_by_version(scan)["a", 1] == [
        "assign"
    ]


@pytest.mark.parametrize(
    "kind, before, secret, after",
    [
        (
            "private_key",
            "",
            "-----BEGIN {0}-----\nbWFkZS11cA==\n-----END {0}-----".format(
                "EC PRIVATE KEY"
            ),
            "\n",
        ),
        ("github_token", "x=", "ghp_" + "Ex4mple" * 6, ";"),
        ("slack_token", "'", "xoxb-" + "0-example" * 3, "'"),
        ("google_api_key", "key=", "AIza" + "Ex_mple" * 5, "&q"),
        ("stripe_key", "", "sk_live_" + "Ex4mple" * 4, ""),
        ("web_token", "Bearer ", ".".join(["eyJ" + "Ex4mple" * 3] * 3), " "),
        ("url_password", "postgres://", "ada:made-up", "@db.example.com"),
    ],
)
def test_detects_known_secret_formats(kind, before, secret, after):
    text = f"See https://example.com:8080/a@b, ftp://ada:${{PASS}}@host, ghp_short and {before}{secret}{after}"
    assert [
        (rule.kind, text[slice(*span)])
        for rule in FORMAT_RULES
        for span in rule.spans(text)
    ] == [(kind, secret)]
    assert_no_prefilter_false_negatives(f"{before}{secret}{after}")


@pytest.mark.parametrize(
    "secret", [ACCESS_KEY, PASSWORD, 'API_Key"  :made-up', "passwd=made-up", "0f" * 12]
)
def test_core_rule_prefilters_accept_secrets_and_reject_clean_text(secret):
    assert_no_prefilter_false_negatives(secret)
    assert not any(
        len(rule.suspects(pa.array(["", "A token of thanks."])))
        for rule in DEFAULT_RULES
    )


def test_handles_empty_input_and_empty_rule_list(spark, ledger):
    assert ledger.scan(make_history_df(spark, [])).versions.collect() == []
    scan = ledger.scan(make_history_df(spark, [("a", 1, PASSWORD)]).select("text"), [])
    assert scan.versions.collect() == [(hashlib.sha256(PASSWORD.encode()).digest(), [])]
