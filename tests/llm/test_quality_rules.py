import re
from collections import Counter

import numpy as np
import pytest
import regex

from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_multiset,
    generate_text,
    read_rows,
    split_words,
)
from veilspan.llm import queries
from veilspan.llm.quality_rules import (
    BAD,
    LabelModel,
    score_quality,
    compute_text_signals,
)


def base_counts(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_counts_match_brute_force(spark, corpus_dir, texts):
    scored_df = queries.rule_quality(spark, corpus_dir)
    expected = Counter((doc_id, *base_counts(text)) for doc_id, text in texts)
    assert collect_multiset(scored_df, *scored_df.columns[:7]) == expected
    assert scored_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_symbol_and_uppercase_counts_match_brute_force(frame):
    patterns = {
        "n_words": r"[^ \t-\r]+",
        "n_symbols": r"[#*$%&|<>]",
        "n_signs": r"[^\p{L} \t-\r\p{N}\p{M}]",
        "n_sign_words": r"(?<![^ \t-\r])[^\p{L} \t-\r\p{N}]+(?![^ \t-\r])",
        "n_capitals": r"\p{Lu}",
        "n_exclamations": "!",
        "n_full_stops": r"\.",
    }
    # Generate random strings to cover every pair of adjacent character classes.
    rng, characters = np.random.default_rng(2), list(
        "aabz    \n\x0b\xa0\x85AÉé7.!#-\u0301😀"
    )
    random_texts = ["".join(rng.choice(characters, n % 60)) for n in range(600)]
    expected = Counter(
        (doc_id, *(len(regex.findall(pattern, text)) for pattern in patterns.values()))
        for doc_id, text in enumerate(random_texts)
    )
    signals = compute_text_signals(frame(list(enumerate(random_texts)), DOCS_SCHEMA))
    assert collect_multiset(signals, "doc_id", *patterns) == expected


def test_predictions_agree_with_unseen_labels(spark, clean_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(clean_dir, "labels")}
    scored_rows = (
        queries.rule_quality(spark, clean_dir).where("NOT base_failed").collect()
    )
    for label in (0, 1):
        is_correct = [
            row.kept == label for row in scored_rows if labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.9


def test_label_model_recovers_accuracies_from_votes(frame):
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((30_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((30_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random((30_000, 5)) < 0.8
    model = LabelModel.fit(
        frame([(row,) for row in votes.tolist()], "votes array<int>"), 5
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)


def test_single_bad_vote_does_not_reject_document(spark, clean_dir, frame):
    unpunctuated_df = frame([(-1, generate_text(1, 200).replace(".", ""))], DOCS_SCHEMA)
    docs = queries.read_table(spark, clean_dir, "documents").select("doc_id", "text")
    row = score_quality(docs.union(unpunctuated_df)).where("doc_id = -1").first()
    assert row.votes.count(BAD) == 1 and row.kept


def test_plans_have_no_python_execution_or_shuffle(spark, clean_dir, capsys):
    compute_text_signals(queries.read_table(spark, clean_dir, "documents")).explain()
    queries.rule_quality(spark, clean_dir).explain()
    assert not re.search("Python|Pandas|Arrow|RDD|Exchange", capsys.readouterr().out)
