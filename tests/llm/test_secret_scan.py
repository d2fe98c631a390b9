"""Tests for secret scanning against a Python regex reference. All credentials here are fake test values."""

import hashlib
import random
import re

from barcast.llm.queries import secret_report
from barcast.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpus import collect_by_key, documents, with_clashing_columns

EXAMPLE_KEY = "AKIA" + "MADEUP0000000000"
RANDOM_KEY = "madeUp1forTests2only3x"
ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
FORMATS = {
    "assign": (ASSIGNMENT_PATTERN, 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def expected_spans(text: str | None) -> list[str]:
    spans = [
        (match.start(), format_index, f"{kind}:{match.start()}:{match.end()}")
        for format_index, (kind, (pattern, min_length)) in enumerate(FORMATS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [label for *_, label in sorted(spans)]


def test_spans_match_python_regex_on_random_and_long_texts(spark, tmp_path):
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        ":",
        "=",
        " ",
        '"',
        "\n",
        "😀",
        "é",
    ]
    fragments += ["abc", "0123456789ab", "AKIA", "Q" * 8]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += [
        None,
        "",
        "token: token: abcdefgh",
        f"😀 secret = '{'ab12' * 8}' " * 20_000,
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    reports = collect_by_key(secret_report(spark, str(tmp_path)))
    for key, spans in enumerate(map(expected_spans, texts)):
        assert (
            reports[key]["base_sha256"]
            == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert [
            span
            for span in reports[key]["spans"].split(",")
            if span.partition(":")[0] in FORMATS
        ] == spans
        assert all(
            reports[key][f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind in FORMATS
        )


def test_assignment_is_reported_with_full_span_and_classified_by_value(spark, tmp_path):
    documents(spark, [(1, f"😀 token = '{'ab12' * 6}'")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = secret_report(spark, str(tmp_path)).first()
    assert report.spans == "assign:2:35,hex:11:35,live:11:35"
    assert report.base_sha256 == hashlib.sha256(b"assign:2:35,hex:11:35").hexdigest()


def make_documents_with_owners(spark):
    rows = [
        (key, f"see {EXAMPLE_KEY} and {RANDOM_KEY}0", None, f"owner{key % 6}")
        for key in range(12)
    ]
    rows += [(key, "password=fork-of-one", None, "forker") for key in range(20, 40)]
    rows += [
        (40, "token: between-two", None, "one"),
        (41, "token: between-two", None, None),
    ]
    rows += [(42, f"\N{BOM}😀 {RANDOM_KEY}\N{BOM} token={'a1' * 12}.end é")] * 2
    rows += [(43, None), (None, "secret=no-id-here")]
    return with_clashing_columns(
        documents(spark, rows), "findings", "owner", "repository", "digest"
    )


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    rows = scan_secrets(make_documents_with_owners(spark)).collect()
    findings = {
        row.doc_id: [
            (f.kind, f.verdict, f.owners, f.repositories) for f in row.findings
        ]
        for row in rows
    }
    assert len(rows) == 38 and {row.owner for row in rows} == {"mine"}
    assert findings[0] == [("access", "example", 6, 12)]
    assert findings[20] == [("assign", "live", 1, 20)]
    assert findings[41] == [("assign", "shared", 2, 2)]
    assert findings[42] == [
        ("random", "live", 1, 1),
        ("hex", "live", 1, 1),
        ("assign", "live", 1, 1),
    ]
    assert (findings[43], findings[None]) == ([], [("assign", "live", 1, 1)])


def test_redaction_masks_all_but_examples_and_merges_overlaps(spark):
    texts = {
        row.doc_id: row.text
        for row in redact_secrets(make_documents_with_owners(spark), "#").collect()
    }
    assert texts[0] == f"see {EXAMPLE_KEY} and {RANDOM_KEY}0"
    assert [texts[key] for key in (20, 40, 43, None)] == [
        "password=#",
        "token: #",
        None,
        "secret=#",
    ]
    assert texts[42] == "\N{BOM}😀 #\N{BOM} token=# é"


def test_empty_input_returns_no_rows(spark):
    assert redact_secrets(documents(spark, [])).count() == 0
