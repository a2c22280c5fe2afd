"""Weakly supervised quality filtering in pure Spark SQL.

Each rule labels a text as good or bad, or abstains. No ground truth is needed: rule accuracies are
estimated from rule agreement across the corpus by expectation-maximization (Dawid and Skene,
1979). Each text is then scored by its posterior probability of being good, so a single negative
vote from an unreliable rule does not filter it out.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from veilspan.operators.frames import aggregate, with_columns
from veilspan.sources import scratch

GOOD, ABSTAIN, BAD = 1, 0, -1
WINDOW_WORDS = 5

# Bounds the number of vote patterns collected to the driver to fit the model.
MAX_RULES = 12

# Rejects texts regardless of their votes if they are too short to score or highly repetitive.
BASE_FAILURE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Collapses each run of lowercase letters and spaces to one letter. This makes prose much shorter
# while preserving punctuation, symbols and uppercase letters, and whether they are standalone.
_TEXT_SHAPE_SQL = "regexp_replace(text, '[a-z][a-z ]*[a-z]', 'a')"

# Priors and their weight as a pseudo-count of texts. They assume that a rule rarely rejects a good
# text but detects only one type of defect.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.99
_PRIOR_ACCURACY_ON_BAD = 0.3
_PRIOR_TEXTS = 10

# Bounds on a single-defect rule's accuracy on bad texts. Without them the "bad" class would
# collapse to the most common defect, and its rules would mark texts with other defects as good.
SINGLE_DEFECT_BOUNDS = (0.1, 0.6)


@dataclass(frozen=True)
class Rule:
    """Two SQL predicates on ``compute_text_signals`` columns. Abstains if neither holds."""

    name: str
    bad: str
    good: str

    @classmethod
    def at_most(
        cls, name: str, numerator: str, denominator: str, good: float, bad: float
    ) -> Rule:
        """Build a rule for a ratio that is low in good texts, abstaining between the thresholds."""
        ratio = f"try_divide({numerator}, {denominator})"
        return cls(name, f"{ratio} > {bad}", f"{ratio} <= {good}")

    @property
    def vote(self) -> str:
        """SQL expression for this rule's vote."""
        return f"CASE WHEN {self.bad} THEN {BAD} WHEN {self.good} THEN {GOOD} ELSE {ABSTAIN} END"


_MEAN_WORD_LENGTH = "try_divide(word_chars, n_words)"
# Herdan's C, a lexical diversity measure that is nearly independent of text length.
_LEXICAL_DIVERSITY = "try_divide(ln(n_distinct_words), ln(n_words))"

RULES = (
    Rule("length", bad="n_words < 10", good="n_words >= 50"),
    Rule(
        "word_length",
        f"{_MEAN_WORD_LENGTH} NOT BETWEEN 3 AND 12",
        f"{_MEAN_WORD_LENGTH} BETWEEN 4 AND 9",
    ),
    Rule(
        "vocabulary",
        bad=f"{_LEXICAL_DIVERSITY} < 0.75",
        good=f"{_LEXICAL_DIVERSITY} > 0.85",
    ),
    Rule.at_most("symbols", "n_symbols", "n_words", good=0.02, bad=0.1),
    Rule.at_most("signs", "n_signs", "word_chars", good=0.08, bad=0.14),
    Rule.at_most("sign_words", "n_sign_words", "n_words", good=0.05, bad=0.2),
    Rule.at_most("capitals", "n_capitals", "word_chars", good=0.15, bad=0.4),
    Rule.at_most("exclamations", "n_exclamations", "n_words", good=0.05, bad=0.2),
    Rule.at_most("sentence_length", "n_words", "n_full_stops + 1", good=40, bad=80),
    Rule.at_most("repeated_lines", "n_dup_lines", "n_lines - 1", good=0.1, bad=0.3),
    Rule.at_most("repeated_words", "n_repeat_words", "n_words", good=0.05, bad=0.2),
)


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_quality: float = 0.5,
    bad_accuracy_bounds: tuple[float, float] = SINGLE_DEFECT_BOUNDS,
) -> DataFrame:
    """Return ``doc_id``, signals, ``votes``, ``quality``, ``base_failed`` and ``kept`` per row.

    A text is kept if it passes the base check and its quality is at least ``min_quality``. Null and
    empty texts have no words and fail. Duplicate rows and null ids are scored like any other row,
    long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    votes_sql = f"array({', '.join(rule.vote for rule in rules)})"
    votes_df = with_columns(scratch.save(compute_text_signals(docs)), votes=votes_sql)
    model = LabelModel.fit(votes_df, len(rules), bad_accuracy_bounds)
    scored = with_columns(votes_df, quality=model.posterior, base_failed=BASE_FAILURE)
    return with_columns(scored, kept=f"NOT base_failed AND quality >= {min_quality}")


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the counts used by the rules, in a single pass with no shuffle."""
    signals = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(outline, r'[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count_sql("words"),
        "n_lines": "size(lines)",
        "n_distinct_words": "size(array_distinct(words))",
        "n_signs": r"regexp_count(outline, r'[^\p{L}\s\p{N}\p{M}]')",
        "n_sign_words": r"regexp_count(' ' || outline, r'\s[^\p{L}\s\p{N}]++(?!\S)')",
        "n_capitals": r"regexp_count(outline, r'\p{Lu}')",
        "n_exclamations": "octet_length(outline) - octet_length(replace(outline, '!'))",
        "n_full_stops": "octet_length(outline) - octet_length(replace(outline, '.'))",
    }
    words = r"regexp_extract_all(text, r'\S+', 0)"
    lines = r"filter(split(text, '\n'), line -> line RLIKE r'\S')"
    fields = ", ".join(f"bigint({sql}) AS {name}" for name, sql in signals.items())
    signals_sql = f"struct({fields})"
    for name, value in {
        "outline": _TEXT_SHAPE_SQL,
        "lines": lines,
        "words": words,
    }.items():
        signals_sql = _let(name, value, signals_sql)
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    return texts.selectExpr("doc_id", f"inline(array({signals_sql}))")


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model: the fraction of good texts and each rule's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls,
        votes_df: DataFrame,
        n_rules: int,
        bad_accuracy_bounds: tuple[float, float] = (0, 1),
        tolerance: float = 1e-8,
        max_iterations: int = 5000,
    ) -> LabelModel:
        """Fit the model to the ``votes`` of all rows by expectation-maximization.

        The likelihood depends only on the row count per vote pattern, which Spark aggregates.
        There are at most ``3 ** n_rules`` patterns regardless of corpus size.
        """
        patterns = sorted(aggregate(votes_df, ["votes"], n="count(*)").collect())
        votes = np.array([row.votes for row in patterns]).reshape(
            len(patterns), n_rules
        )
        counts = np.array([row.n for row in patterns], float)
        model = cls._maximised(votes, 0 * counts, 0 * counts, bad_accuracy_bounds)
        p_good = model._expected(votes)
        for _ in range(max_iterations):
            model = cls._maximised(
                votes, counts * p_good, counts * (1 - p_good), bad_accuracy_bounds
            )
            prev_p_good = p_good
            p_good = model._expected(votes)
            if np.abs(p_good - prev_p_good).max(initial=0) < tolerance:
                return model
        warnings.warn(
            f"rule accuracies still moved after {max_iterations} steps", stacklevel=2
        )
        return model

    @property
    def posterior(self) -> str:
        """SQL expression for the probability that a text is good given its ``votes``."""
        prior, good_weights, bad_weights = self._log_odds()
        terms = [
            f"CASE votes[{i}] WHEN {GOOD} THEN {w_good}D WHEN {BAD} THEN {w_bad}D ELSE 0D END"
            for i, (w_good, w_bad) in enumerate(
                zip(good_weights, bad_weights, strict=True)
            )
        ]
        return f"1 / (1 + exp(-({' + '.join([f'{prior}D', *terms])})))"

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        acc_good = self.accuracy_on_good
        acc_bad = self.accuracy_on_bad
        prior = np.log(self.good_share / (1 - self.good_share))
        return prior, np.log(acc_good / (1 - acc_bad)), np.log((1 - acc_good) / acc_bad)

    def _expected(self, votes: np.ndarray) -> np.ndarray:
        prior, good_weights, bad_weights = self._log_odds()
        log_odds = prior + (votes == GOOD) @ good_weights + (votes == BAD) @ bad_weights
        return 1 / (1 + np.exp(-log_odds))

    @classmethod
    def _maximised(
        cls,
        votes: np.ndarray,
        good: np.ndarray,
        bad: np.ndarray,
        bounds: tuple[float, float],
    ) -> LabelModel:
        """Run the M-step, given the expected counts of good and bad texts per vote pattern."""

        def smooth_rate(
            count: np.ndarray, total: np.ndarray, prior: float
        ) -> np.ndarray:
            return (count + _PRIOR_TEXTS * prior) / (total + _PRIOR_TEXTS)

        has_vote = votes != ABSTAIN
        good_share = smooth_rate(good.sum(), good.sum() + bad.sum(), _PRIOR_GOOD_SHARE)
        acc_good = smooth_rate(
            good @ (votes == GOOD), good @ has_vote, _PRIOR_ACCURACY_ON_GOOD
        )
        acc_bad = smooth_rate(
            bad @ (votes == BAD), bad @ has_vote, _PRIOR_ACCURACY_ON_BAD
        )
        return cls(good_share, acc_good, acc_bad.clip(*bounds))


def _repeated_word_count_sql(words: str) -> str:
    """Build SQL that counts the words covered by duplicate n-gram windows within a text.

    Sorting makes duplicate windows adjacent, so the cost is O(n log n) for n words.
    """
    window_words = ", ".join(f"{words}[i + {k}]" for k in range(WINDOW_WORDS))
    windows = f"""
        transform(sequence(0, size({words}) - {WINDOW_WORDS}), i -> concat_ws(' ', {window_words}))"""
    sorted_windows = "sort_array(arrays_zip(windows, sequence(0, size(windows) - 1)))"
    sorted_windows = (
        f"CAST({sorted_windows} AS array<struct<content: string, place: int>>)"
    )
    duplicates = """
        filter(ranked, (it, i) ->
            it.content = get(ranked, i - 1).content OR it.content = get(ranked, i + 1).content)"""
    increments = f"transform(places, (place, i) -> least({WINDOW_WORDS}, place - get(places, i - 1)))"
    covered_count = _let(
        "places",
        _let("ranked", sorted_windows, f"sort_array({duplicates}.place)"),
        f"aggregate({increments}, 0, (total, n) -> total + n)",
    )
    guarded_count = (
        f"IF(size(array_distinct(windows)) < size(windows), {covered_count}, 0)"
    )
    return f"IF(size({words}) > {WINDOW_WORDS}, {_let('windows', windows, guarded_count)}, 0)"


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
