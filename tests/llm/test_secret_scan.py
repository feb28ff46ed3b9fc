"""Test secret scanning against a reference regex implementation. All credentials here are fake."""

import hashlib
import random
import re
from collections import Counter

from riskweave.llm import queries, secret_scan
from riskweave.llm.frames import read_table
from riskweave.llm.secret_scan import find_secrets, classify_matches, scan_texts
from riskweave.storage.workspace import stage
from tests.llm.corpus import (
    make_documents,
    make_df,
    uses_python_udf,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_RULES = {
    "assign": (f"(?ai){ASSIGNMENT_PATTERN}", 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
OWNED_DOCUMENT_SCHEMA = "doc_id long, text string, repo string, owner string"


def find_base_spans(text: str) -> list[str]:
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def assert_base_spans_match(spark, data_dir: str) -> None:
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.secret_spans(spark, data_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        expected = find_base_spans(texts[row.doc_id] or "")
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("live")
        ] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert list(row[1:4]) == [
            sum(span.startswith(kind) for span in expected) for kind in SECRET_RULES
        ]


def test_secret_spans_match_reference_on_recorded_texts(spark, recorded_dir):
    assert_base_spans_match(spark, recorded_dir)


def test_secret_spans_match_reference_on_edge_case_texts(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        "token",
        "API_key",
        "PassWd",
        "ſecret",
        ":",
        "=",
        " ",
        '"',
        "😀",
        "\n",
        "AKIA",
        "A1B2C3D4",
        "abc",
        "0f" * 6,
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += [None, "", "token:token:abcdefg", "é token=abcdef " * 20_000]
    make_documents(spark, [*enumerate(texts), (None, "token=abcdef")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_base_spans_match(spark, str(tmp_path))


def test_rows_with_duplicate_ids_are_scanned_independently(spark, tmp_path):
    first_text = "token=abcdef"
    second_text = "and secret: ghijklm"
    rows = [
        (None, first_text),
        (None, second_text),
        (None, None),
        (1, first_text),
        (1, first_text),
        (1, "clean"),
    ]
    rows += [(2, second_text, "en", "web"), (2, second_text, "en", "mail")]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = (
        queries.secret_spans(spark, str(tmp_path))
        .select("doc_id", "n_assign", "spans")
        .collect()
    )
    expected = ((doc_id, find_base_spans(text or "")) for doc_id, text, *_ in rows)
    assert Counter(actual) == Counter(
        (doc_id, len(spans), ",".join(spans)) for doc_id, spans in expected
    )


def test_owner_count_distinguishes_examples_from_live_credentials(spark, as_if_large):
    repo_owners_by_text = {
        "token=q8Zr41mXw7Lp": [(f"r{n}", f"o{n % 3}") for n in range(300)],
        "secret: 'h3Kd92nVb6Ty'": [("a", "solo"), ("b", "solo"), ("b", "solo")],
        "passwd=u5Gc73jQe1Wm": [("a", "one"), ("a", None)],
        "password=changeme123": [(None, None)],
        "see ftp://ada:p4Vn82xRk5Jd@host.example": [("c", "solo")],
        "key zz_9fKq2LmX7vRt4WbN8cYp3HdS6": [("c", "solo")],
    }
    rows = [
        (text, *repo_owner)
        for text, repo_owners in repo_owners_by_text.items()
        for repo_owner in repo_owners
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs = with_conflicting_columns(
        make_df(spark, rows + rows[-1:], OWNED_DOCUMENT_SCHEMA),
        "kind",
        "start",
        "repository",
        "verdict",
    )
    findings = find_secrets(docs, "repo", "owner").collect()
    assert len(findings) == len(rows)
    assert {
        (rows[row.doc_id][1][row.value_start : row.end], *row[-3:]) for row in findings
    } == {
        ("q8Zr41mXw7Lp", 300, 3, "example"),
        ("h3Kd92nVb6Ty", 2, 1, "live"),
        ("u5Gc73jQe1Wm", 2, 2, "shared"),
        ("changeme123", 1, 1, "placeholder"),
        ("p4Vn82xRk5Jd", 1, 1, "live"),
        ("zz_9fKq2LmX7vRt4WbN8cYp3HdS6", 1, 1, "live"),
    }


def test_incremental_scan_reclassifies_live_credential_as_example(spark):
    first_row, *later_rows = [
        (doc_id, "token=q8Zr41mXw7Lp", f"r{doc_id}", f"o{doc_id}")
        for doc_id in range(3)
    ]
    old_matches, new_matches = (
        scan_texts(make_df(spark, rows, OWNED_DOCUMENT_SCHEMA), "repo", "owner")
        for rows in ([first_row], later_rows)
    )
    assert [row.verdict for row in classify_matches(old_matches).collect()] == ["live"]
    assert [
        row.verdict
        for row in classify_matches(old_matches.union(new_matches)).collect()
    ] == ["example"] * 3


def test_scan_writes_no_plaintext_secrets_and_uses_no_python_udfs(spark, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(
        secret_scan, "stage", lambda df: staged_dfs.append(df) or stage(df)
    )
    findings = find_secrets(
        make_df(spark, [(1, "token=q8Zr41mXw7Lp", "r", "o")], OWNED_DOCUMENT_SCHEMA),
        "repo",
        "owner",
    )
    assert not any(
        uses_python_udf(df) or "q8Zr41" in str(df.collect())
        for df in [*staged_dfs, findings]
    )


def test_empty_input_returns_no_findings(spark):
    assert find_secrets(
        make_df(spark, [], OWNED_DOCUMENT_SCHEMA), "repo", "owner"
    ).isEmpty()
