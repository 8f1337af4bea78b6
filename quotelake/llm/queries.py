"""Predefined queries that each apply one operator to a full table in a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.columns import aliased_exprs, is_in
from quotelake.llm.credentials import GENERIC_DETECTORS, scan_secrets
from quotelake.llm.decontamination import find_benchmark_items
from quotelake.llm.jaccard_join import jaccard_components
from quotelake.llm.language_model import score_texts, train_language_model
from quotelake.llm.licenses import scan_licenses
from quotelake.llm.main_text import extract_main_text
from quotelake.llm.packing import pack_documents
from quotelake.llm.repeated_spans import remove_repeats
from quotelake.llm.toxicity import score_toxicity, train_toxicity
from quotelake.llm.vector_search import quantize, top_k_search


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _is_held_out(fold_count: int) -> Column:
    """Return whether a document is in the one fold out of ``fold_count`` that is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % fold_count == 2


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license name matches and their positions, plus all licenses matched by a template."""
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    return scanned.selectExpr(
        "*", "filter(matches, m -> m.kind = 'name') AS names"
    ).select(
        "doc_id",
        "n_words",
        *aliased_exprs(
            n_base="CAST(size(names) AS LONG)",
            first_word="array_min(names.start)",
            last_word="array_max(names.start)",
            base_labels="array_join(sort_array(array_distinct(names.label)), ',')",
            labels="array_join(labels, ',')",
        ),
        "score",
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and the element path it was extracted from."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS LONG) AS n_chars", "path"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbors of every 50th embedding, by inner product after quantization."""
    vectors = quantize(read_table(spark, folder, "embeddings"))
    return top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_components(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs = read_table(spark, folder, "documents")
    model = train_toxicity(
        docs, read_table(spark, folder, "labels").filter(~_is_held_out(4))
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        "score",
        F.col("is_toxic").cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest passage similarity."""
    docs = read_table(spark, folder, "documents")
    matches = find_benchmark_items(
        docs, read_table(spark, folder, "benchmark")
    ).groupBy("doc_id")
    matches = matches.agg(
        *aliased_exprs(
            items="array_join(sort_array(collect_list(item_id)), ',')",
            similarity="max(similarity)",
        )
    )
    return (
        docs.select("doc_id")
        .join(matches, "doc_id", "left")
        .selectExpr(
            "doc_id", "items IS NOT NULL AS contaminated", "similarity", "items"
        )
        .fillna({"similarity": 0.0, "items": ""})
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(read_table(spark, folder, "documents"))
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under unigram and hidden Markov models, with a seventh held out."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.filter(~_is_held_out(7)))
    return score_texts(docs, model).select(
        "doc_id",
        _is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        *aliased_exprs(
            train_tokens=f"{model.vocabulary.token_count}L", base_score="unigram_score"
        ),
        "score",
    )


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all copies of repeated 200-byte substrings and return per-document counts and a digest of the result."""
    return remove_repeats(
        read_table(spark, folder, "documents"), keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        *aliased_exprs(
            n_removed="n_bytes - length(kept)",
            n_spans="CAST(size(spans) AS LONG)",
            kept_sha256="sha2(kept, 256)",
        ),
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts by generic secret kind and verdict, and the spans of generic and live findings."""
    kinds = [detector.kind for detector in GENERIC_DETECTORS]
    is_generic = is_in("f.kind", kinds)

    def count_findings(condition: str) -> str:
        return f"CAST(size(filter(findings, f -> {condition})) AS LONG)"

    def format_spans(condition: str) -> str:
        filtered = f"filter(findings, f -> {condition})"
        return f"array_join(transform({filtered}, f -> concat_ws(':', f.kind, f.start, f.end)), ',')"

    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *aliased_exprs(
            **{f"n_{kind}": count_findings(f"f.kind = '{kind}'") for kind in kinds},
            base_sha256=f"sha2({format_spans(is_generic)}, 256)",
            spans=format_spans(f"{is_generic} OR f.verdict = 'live'"),
            **{
                f"n_{verdict}": count_findings(f"f.verdict = '{verdict}'")
                for verdict in ("live", "example", "placeholder")
            },
            most_owners="coalesce(array_max(findings.n_owners), 0)",
        ),
    )
