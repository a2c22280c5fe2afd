"""Predefined jobs that apply each operator to a full table and return per-row results.

Each takes a session and a folder with the Parquet tables ``documents`` (``doc_id``, ``text``),
``labels`` (``doc_id``, ``quality``), ``benchmark`` (``item_id``, ``text``) and ``pages``
(``page_id``, ``url``, ``html``). Long outputs are reduced to digests for comparison across runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from veilspan.llm.byte_bpe import Vocabulary, encode_texts
from veilspan.llm.capture_index import CaptureIndex
from veilspan.llm.decontamination import find_leaks
from veilspan.llm.language_model import score_texts
from veilspan.llm.licenses import scan_licenses
from veilspan.llm.near_duplicates import duplicate_classes
from veilspan.llm.personal_data import DETECTORS, find_personal_data
from veilspan.llm.quality_classifier import QualityClassifier
from veilspan.llm.quality_rules import score_quality
from veilspan.llm.url_filter import ALLOW, BLOCK, UrlFilter
from veilspan.llm.warc import Archive
from veilspan.operators.frames import spread
from veilspan.sources import scratch

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold_sql(fold: int, n_folds: int) -> str:
    """Build a SQL predicate for fold membership, using CRC32 so other tools can reproduce it."""
    return f"crc32(binary(string(doc_id))) % {n_folds} = {fold}"


def fit_classifier(docs: DataFrame, folder: str) -> QualityClassifier:
    """Train on ``labels.quality`` for two thirds of ``docs``, holding out the rest for evaluation."""
    labels = read_table(docs.sparkSession, folder, "labels").filter(
        f"NOT {in_fold_sql(1, 3)}"
    )
    return QualityClassifier.fit(docs, labels.selectExpr("doc_id", "quality AS label"))


def read_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Read the multilingual BPE ranks from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return Vocabulary.read(spark, f"{folder}/{RANKS_FILE}")


def rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's signals, rule-based probability of being good, and filter result."""
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = score_quality(read_table(spark, folder, "documents"))
    return scored.select("doc_id", *signal_cols, "base_failed", "kept", "quality")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 90% of the corpus.

    ``base_score`` is a smoothed unigram baseline. Compare the two on ``held_out`` rows.
    """
    docs = spread(read_table(spark, folder, "documents"))
    scored = score_texts(
        docs, training=f"NOT {in_fold_sql(0, 10)}", deleted=in_fold_sql(1, 10)
    )
    return scored.selectExpr(
        "doc_id",
        f"{in_fold_sql(0, 10)} AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, benchmark matches and minimum edit distance."""
    docs = spread(read_table(spark, folder, "documents"))
    return find_leaks(docs, read_table(spark, folder, "benchmark")).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(transform(leaks, leak -> string(leak.item_id)), ',') AS items",
        "array_min(leaks.distance) AS min_distance",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents and flag all but each cluster's representative."""
    clusters = duplicate_classes(spread(read_table(spark, folder, "documents")))
    return clusters.selectExpr(
        "doc_id", "class_id", "class_id != doc_id AS is_duplicate"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the unobfuscated ones."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    plain_spans = "filter(spans, s -> NOT s.disguised)"
    return find_personal_data(
        spread(read_table(spark, folder, "documents"))
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({plain_spans}, s -> s.kind = '{k}'))) AS n_{k}"
            for k in DETECTORS
        ),
        f"sha2({format_spans_sql(plain_spans)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def classifier_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with the quality classifier, trained without the ``held_out`` labels."""
    docs = read_table(spark, folder, "documents")
    scored = fit_classifier(docs, folder).score(spread(docs))
    return scored.selectExpr(
        "doc_id", f"{in_fold_sql(1, 3)} AS held_out", "score", "predicted"
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licenses. The base columns count plain mentions of four common
    families, whose labels are kept alongside the more specific ones that supersede them.
    """
    mentions = "filter(detections, found -> found.kind = 'phrase')"
    return scan_licenses(spread(read_table(spark, folder, "documents"))).selectExpr(
        "doc_id",
        "n_words",
        f"bigint(size({mentions})) AS n_base",
        f"array_min({mentions}.first_word) AS first_word",
        f"array_max({mentions}.first_word) AS last_word",
        f"array_join(sort_array(array_distinct({mentions}.label)), ',') AS base_labels",
        f"array_join(sort_array(array_union({mentions}.label, licenses)), ',') AS labels",
        "license_score AS score",
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = read_vocabulary(spark, tokenizer_dir)
    docs = spread(read_table(spark, folder, "documents"))
    return encode_texts(docs, vocabulary, round_trip=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def archive_round_trip(
    spark: SparkSession, folder: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive and index all pages, then fetch each by URL and return its record metadata.

    The archive is written to scratch space unless ``archive_dir`` is given.
    """
    pages = read_table(spark, folder, "pages")
    archive = Archive.write(
        spread(pages), archive_dir or scratch.create_scratch_folder(spark).path
    )
    records = CaptureIndex.build(archive).fetch(pages)
    return records.selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def url_verdicts(
    spark: SparkSession, folder: str, rules: DataFrame | None = None
) -> DataFrame:
    """Return each page's URL verdict and matching rule. ``rules`` defaults to ``URL_RULES``."""
    if rules is None:
        rules = spark.createDataFrame(
            URL_RULES, "host string, path string, verdict string"
        )
    url_filter = UrlFilter.build(rules, scratch.create_scratch_folder(spark).path)
    verdicts = url_filter.judge(read_table(spark, folder, "pages"))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")
