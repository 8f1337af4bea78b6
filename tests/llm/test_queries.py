"""Test the predefined queries and the pipeline on the sample corpus and on injected test cases."""

import hashlib
import html
import re
import zlib
from importlib import resources

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quotelake.llm import queries
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_words,
)
from tests.llm.test_toxicity import text_of
from tests.support.comparison import assert_same_rows


def read_sample_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.license_scan, "license_names"),
        (queries.nearest_vectors, "nearest_vectors"),
    ],
)
def test_query_matches_reference_sql(spark, sample_export, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_export}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(
            (resources.files("quotelake.llm") / f"sql/{statement}.sql").read_text()
        )
        assert_same_rows(
            query(spark, sample_export).select(expected.columns).toArrow(),
            expected.to_arrow_table(),
        )


def test_extracts_article_text_from_sample_pages(spark, sample_export):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        page["page_id"]: extract_article(page["html"])
        for page in read_sample_rows(sample_export, "pages")
    }
    result = queries.page_main_text(spark, sample_export).collect()
    assert {row.page_id: row.text for row in result} == expected
    assert all(row.n_chars == len(row.text) for row in result)


def test_secret_scan_returns_leftmost_spans_and_drops_short_matches(spark, tmp_path):
    # All credentials in this test are fake.
    access_key = "AKIA" + "0123456789" * 3
    expected = {
        "é PassWD' : 'abc+/_ token=12345 ſecret=123456": "assign:2:19",
        f"apikey={access_key} {access_key[:19]}": "assign:0:41,access:7:41,hex:11:41",
        f"{'a' * 23} {'a' * 24}G": "hex:24:48",
        "token=token=123456": "assign:0:18",
        None: "",
    }
    make_documents_df(spark, list(enumerate(expected))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for row, spans in zip(
        sorted(queries.secret_scan(spark, str(tmp_path)).collect()),
        expected.values(),
        strict=True,
    ):
        assert (row.spans, row.base_sha256) == (
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        assert row[1:4] == tuple(map(spans.count, ("assign", "access", "hex")))


def test_toxicity_meets_per_class_recall_on_held_out_set(spark, large_export):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(large_export, "labels")
    }
    result = queries.toxicity_scores(spark, large_export).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in result
    )
    for label, min_recall in ((0, 0.995), (1, 0.9)):
        is_correct = [
            row.predicted == label
            for row in result
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0


def test_each_pipeline_stage_affects_only_its_target_rows(spark, tmp_path, monkeypatch):
    original = generate_words(1, 200)
    item = " ".join(generate_words(2, 30))
    # The API key is fake.
    secret_text = f"{' '.join(generate_words(3, 50))} api_key={hashlib.sha1(b'made up').hexdigest()}"
    injected = [
        " ".join(original),
        " ".join(original),
        " ".join(replace_words(original, 9)),
        f"As they say: {item}",
        secret_text,
    ]
    rows = [
        *((doc_id, text_of(doc_id)) for doc_id in range(300)),
        *enumerate(injected, 1_000),
        *make_edge_case_rows(),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pa.table({"doc_id": range(300), "toxic": [1, 0, 0, 0, 0] * 60}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [item]}), tmp_path / "benchmark.parquet"
    )

    stage_inputs = []

    def spy_on(stage):
        def wrapper(session, docs_df, folder):
            assert docs_df.dtypes == make_documents_df(spark, []).dtypes
            stage_inputs.append(dict(docs_df.select("doc_id", "text").collect()))
            return stage(session, docs_df, folder)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))

    dropped_ids = [
        before.keys() - after.keys()
        for before, after in zip(stage_inputs, stage_inputs[1:])
    ]
    assert dropped_ids == [{None, *range(0, 300, 5)}, {1_001, 1_002}, {1_003}, set()]
    assert stage_inputs[4] == stage_inputs[3] | {1_004: secret_text[:-40] + "<SECRET>"}
    assert {row.doc_id for row in packed_df.select("doc_id").collect()} == stage_inputs[
        4
    ].keys()


def test_pipeline_handles_empty_tables(spark, tmp_path):
    docs_df = make_documents_df(spark, [])
    tables = {
        "documents": docs_df,
        "labels": docs_df.selectExpr("doc_id", "0 AS toxic"),
    }
    for name, df in (
        tables | {"benchmark": docs_df.selectExpr("doc_id AS item_id", "text")}
    ).items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
