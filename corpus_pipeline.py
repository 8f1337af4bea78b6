"""Clean raw documents and pack them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.

Every stage drops rows with a null ``doc_id`` and deduplicates on ``doc_id``, keeping the row with the maximum
text value. Null and empty texts are retained, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.credentials import redact_secrets, scan_secrets
from quotelake.llm.decontamination import find_benchmark_items
from quotelake.llm.documents import drop_documents, deduplicate_by_key
from quotelake.llm.jaccard_join import jaccard_components
from quotelake.llm.packing import assemble_sequences, pack_documents
from quotelake.llm.queries import read_table
from quotelake.llm.toxicity import score_toxicity, train_toxicity
from quotelake.session import build_session, tune_shuffle_partitions
from quotelake.sources.location import Location, materialize, temporary_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    docs = deduplicate_by_key(docs)
    model = train_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_documents(docs, score_toxicity(docs, model).filter("is_toxic"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id of each group of exact and near copies."""
    docs = deduplicate_by_key(docs)
    return drop_documents(
        docs, jaccard_components(docs).filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    docs = deduplicate_by_key(docs)
    return drop_documents(
        docs, find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    )


def redact_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact likely live credentials, skipping widely copied examples. Update ``n_chars`` if the text changes."""
    docs = deduplicate_by_key(docs)
    return redact_secrets(docs, scan_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and their positions in 1,024-token sequences."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_live_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with temporary_scratch(spark, "pipeline") as scratch:
        for name, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), name, scratch)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    parser = ArgumentParser(
        description="Clean a corpus, and pack it into training sequences."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="new folder for the padded sequences, as Parquet"
    )
    options = parser.parse_args()
    spark = build_session("corpus pipeline")
    tune_shuffle_partitions(
        spark, Location(spark, f"{options.corpus}/documents.parquet").size()
    )
    assemble_sequences(run(spark, options.corpus), is_stored=True).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
