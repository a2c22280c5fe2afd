"""Pipeline that converts raw documents into token IDs for training.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns, regardless of their names.

Null text is treated as empty, and long texts are not truncated. The second stage keeps one copy
of duplicate rows. Rows with a null ID are never deduplicated. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from veilspan.llm.byte_bpe import encode_texts
from veilspan.llm.decontamination import drop_contaminated
from veilspan.llm.near_duplicates import drop_near_duplicates
from veilspan.llm.personal_data import redact
from veilspan.llm.queries import fit_classifier, read_table, read_vocabulary
from veilspan.sources import scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on ``labels.quality``. No-op without labels."""
    return fit_classifier(docs, sf_dir).keep_accepted(docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a ``benchmark`` item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII) with placeholders and recompute ``n_chars``."""
    return redact(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and ``text`` decoded from the tokens."""
    encoded_df = encode_texts(docs, read_vocabulary(spark), round_trip=True)
    return encoded_df.selectExpr(
        "doc_id", "n_tokens", "token_ids", "string(decoded) AS text"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for _, stage in STAGES:
        folder = scratch.create_scratch_folder(spark)
        with scratch.scope():
            docs = scratch.save_in(folder, stage(spark, docs, sf_dir))
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return docs
