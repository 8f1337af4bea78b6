"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import hashlib

from quotelake.llm.credentials import redact_secrets, scan_secrets
from quotelake.llm.documents import deduplicate_by_key
from tests.llm.corpus import get_texts_by_id, make_documents_df, make_edge_case_rows


def make_fake_secret(seed: int, length: int = 40) -> str:
    return (
        hashlib.sha256(b"%d" % seed)
        .hexdigest()
        .translate(str.maketrans("abc", "QxZ"))[:length]
    )


def run_secret_scan(spark, rows: list[tuple], **options) -> dict[int, list]:
    return dict(scan_secrets(make_documents_df(spark, rows), **options).collect())


def test_distinguishes_examples_from_live_secrets_by_ownership(spark, as_if_large):
    copied_text, single_owner_text, forked_text = (
        f"api_key = '{make_fake_secret(seed)}'" for seed in range(3)
    )
    rows = [
        *(
            (doc_id, copied_text, f"owner{doc_id % 3}/repository{doc_id}")
            for doc_id in range(5)
        ),
        *(
            (doc_id, single_owner_text, f"owner9/repository{doc_id}")
            for doc_id in range(10, 30)
        ),
        *((doc_id, forked_text, f"owner{doc_id % 3}/fork") for doc_id in range(30, 40)),
        (40, "password: changeme", "owner1/a"),
        (41, "password: aaaaaaaaab", None),
    ]
    findings = run_secret_scan(
        spark, rows, repository="source", owner="split_part(source, '/', 1)"
    )
    assert [
        [finding[-3:] for finding in findings[doc_id]] for doc_id in (0, 10, 30, 40, 41)
    ] == [
        [(5, 3, "example")],
        [(20, 1, "live")],
        [(3, 3, "live")],
        [(1, 1, "placeholder")],
        [(1, 1, "placeholder")],
    ]


def test_detects_known_secret_formats(spark):
    texts = {
        "github": "ghp_" + make_fake_secret(1),
        "slack": "xoxb-" + make_fake_secret(2),
        "stripe": "sk_live_" + make_fake_secret(3),
        "google": "AIza" + make_fake_secret(4, 35),
        "jwt": f"eyJ{make_fake_secret(5)}.eyJ{make_fake_secret(6)}.{make_fake_secret(7)}",
        "bearer": "Authorization: Bearer " + make_fake_secret(8),
        "url": f"postgresql://user:{make_fake_secret(9)}@host.example/base",
        "pem": f"-----BEGIN RSA {'PRIVATE'} KEY-----\n{make_fake_secret(10, 64)}\n-----END",
    }
    findings = run_secret_scan(spark, list(enumerate(texts.values())))
    assert [
        [finding.kind for finding in findings[doc_id]] for doc_id in sorted(findings)
    ] == [[kind] for kind in texts]


def test_redacts_only_live_secrets_and_preserves_edge_case_rows(spark):
    digest = hashlib.sha1(b"made up").hexdigest()
    example = f"token={make_fake_secret(1)}"
    rows = [
        *((doc_id, example, f"owner{doc_id}") for doc_id in range(5)),
        (
            5,
            f'😀é token = "{digest}" and {example} and Secret:{make_fake_secret(2)}',
            "owner5",
        ),
        *make_edge_case_rows(),
    ]
    docs_df = deduplicate_by_key(make_documents_df(spark, rows)).selectExpr(
        "*", "-1L AS n_chars"
    )
    redacted_df = redact_secrets(docs_df, scan_secrets(docs_df))
    assert redacted_df.dtypes == docs_df.dtypes
    result = {row.doc_id: row for row in redacted_df.collect()}
    expected = f'😀é token = "<SECRET>" and {example} and Secret:<SECRET>'
    assert {doc_id: row.text for doc_id, row in result.items()} == get_texts_by_id(
        rows
    ) | {5: expected, -1: None}
    assert {
        doc_id: row.n_chars for doc_id, row in result.items() if row.n_chars != -1
    } == {5: len(expected)}


def test_edge_case_rows_and_empty_input_have_no_findings(spark):
    assert run_secret_scan(spark, make_edge_case_rows()) == {
        doc_id: [] for doc_id in get_texts_by_id(make_edge_case_rows())
    }
    assert run_secret_scan(spark, []) == {}
