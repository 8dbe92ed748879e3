"""Text quality scoring by weak supervision, using only built-in Spark functions.

Each rule is a labelling function that votes good, votes bad or abstains. Expectation-maximisation (Dawid
and Skene, 1979) estimates each rule's accuracy on good and bad text from rule agreement alone. Texts
are then filtered on the posterior probability of being good, so an unreliable rule can be outvoted.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    tanh,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.documents import unpack_rows
from tallyhouse.storage.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once; the planner would otherwise inline it into every loop that uses it."""
    return transform(array(value), func)[0]


def _windows(words: Column, combine: Callable[..., Column]) -> Column:
    """Apply `combine` to each sliding window of `REPEAT_WINDOW` words."""
    first_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    offsets = range(1, REPEAT_WINDOW)
    return transform(
        first_words,
        lambda word, i: combine(word, *(get(words, i + offset) for offset in offsets)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. A cheap hash check short-circuits most texts, which have none."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.text == get(sorted_windows, i - 1).text) | (
                window.text == get(sorted_windows, i + 1).text
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    all_distinct = _evaluate_once(
        _windows(words, xxhash64),
        lambda hashes: size(array_distinct(hashes)) == size(hashes),
    )
    window_texts = _windows(words, lambda *window: concat_ws(" ", *window))
    indexed_windows = transform(
        window_texts,
        lambda text, start: struct(text.alias("text"), start.alias("start")),
    )
    return when(all_distinct, 0).otherwise(
        _evaluate_once(
            _evaluate_once(sort_array(indexed_windows), find_duplicate_starts),
            count_covered_words,
        )
    )


def compute_text_metrics(text: Column) -> Column:
    """Return the metrics available to rules as a struct of longs. Words split on ASCII whitespace; null is treated as empty."""

    def build_metrics(text: Column, words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(f"[{_SYMBOLS}]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_closed_lines": size(
                F.filter(lines, lambda line: _ends_sentence(rtrim(line, lit(" \t\r"))))
            ),
            "n_distinct_words": size(array_distinct(words)),
            "n_capitals": regexp_count(text, lit("[A-Z]")),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    text = coalesce(text, lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    return _evaluate_once(
        words,
        lambda words: _evaluate_once(
            lines, lambda lines: build_metrics(text, words, lines)
        ),
    )


def _ends_sentence(line: Column) -> Column:
    return (
        line.endswith(".")
        | line.endswith("?")
        | line.endswith('"')
        | (line.endswith("!") & ~line.endswith("!!"))
    )


def rule_vote(good: Column | bool = False, bad: Column | bool = False) -> Column:
    """Return `BAD` if `bad` is true, otherwise `GOOD` if `good` is true, otherwise `ABSTAIN`."""
    return when(lit(bad), BAD).when(lit(good), GOOD).otherwise(ABSTAIN)


def default_rules() -> dict[str, Column]:
    """Return rules for prose in any space-delimited language, as expressions over the `compute_text_metrics` fields."""
    mean_word_length = try_divide("word_chars", "n_words")
    symbol_ratio = try_divide("n_symbols", "n_words")
    repeat_ratio = try_divide("n_repeat_words", "n_words")
    terminal_punctuation_ratio = try_divide("n_closed_lines", "n_lines")
    uppercase_ratio = try_divide("n_capitals", "word_chars")
    # Vocabulary size grows roughly with the square root of text length.
    lexical_diversity = try_divide("n_distinct_words", sqrt("n_words"))
    return {
        "length": rule_vote(bad=col("n_words") < MIN_WORDS),
        "word_length": rule_vote(
            good=mean_word_length.between(4, 7), bad=~mean_word_length.between(3, 10)
        ),
        "symbols": rule_vote(good=symbol_ratio < 0.02, bad=symbol_ratio > 0.1),
        "duplicate_lines": rule_vote(bad=try_divide("n_dup_lines", "n_lines") > 0.3),
        "repeated_phrases": rule_vote(
            good=repeat_ratio < 0.05, bad=repeat_ratio > 0.15
        ),
        "closed_lines": rule_vote(
            good=terminal_punctuation_ratio > 0.8, bad=terminal_punctuation_ratio < 0.5
        ),
        "vocabulary": rule_vote(good=lexical_diversity > 5, bad=lexical_diversity < 3),
        "shouting": rule_vote(
            bad=(uppercase_ratio > 0.3)
            | (try_divide("n_exclamations", "n_words") > 0.1)
        ),
        "clutter": rule_vote(
            good=col("n_symbols") + col("n_exclamations") < 0.01 * col("word_chars"),
            bad=col("n_symbols") + col("n_exclamations") > 0.04 * col("word_chars"),
        ),
    }


@dataclass(frozen=True)
class LabelModel:
    """The `prior` probability that a text is good, and each rule's vote probabilities given good and bad text."""

    prior: float
    on_good: Sequence[Mapping[int, float]]
    on_bad: Sequence[Mapping[int, float]]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
    ) -> "LabelModel":
        """Fit the model with EM, given the number of texts for each combination of votes.

        EM is initialised with the labels of an all-must-pass filter, which determines which latent class is the good one.
        """
        posteriors = {
            votes: float(BAD not in votes) for votes in sorted(pattern_counts)
        }
        for _ in range(_MAX_ITERATIONS):
            model = cls._most_likely(pattern_counts, posteriors, n_rules)
            previous, posteriors = posteriors, {
                votes: model.posterior(votes) for votes in posteriors
            }
            if all(
                abs(posteriors[votes] - previous[votes]) < _TOLERANCE
                for votes in posteriors
            ):
                break
        return model

    @classmethod
    def _most_likely(
        cls, pattern_counts: Mapping, posteriors: Mapping, n_rules: int
    ) -> "LabelModel":
        """Run the M-step, with Laplace (add-one) smoothing to avoid zero probabilities."""

        def estimate_vote_probabilities(
            weighted_counts: Mapping[tuple[int, ...], float],
        ) -> list[dict[int, float]]:
            counts_by_rule = [
                dict.fromkeys((GOOD, ABSTAIN, BAD), 1.0) for _ in range(n_rules)
            ]
            for votes, count in weighted_counts.items():
                for vote_counts, vote in zip(counts_by_rule, votes):
                    vote_counts[vote] += count
            return [
                {
                    vote: count / sum(vote_counts.values())
                    for vote, count in vote_counts.items()
                }
                for vote_counts in counts_by_rule
            ]

        good = {
            votes: pattern_counts[votes] * posterior
            for votes, posterior in posteriors.items()
        }
        bad = {votes: pattern_counts[votes] - count for votes, count in good.items()}
        return cls(
            (sum(good.values()) + 1) / (sum(pattern_counts.values()) + 2),
            estimate_vote_probabilities(good),
            estimate_vote_probabilities(bad),
        )

    def accuracy(self, rule_index: int) -> float:
        """Return a rule's estimated accuracy when it does not abstain."""
        good = self.on_good[rule_index]
        bad = self.on_bad[rule_index]
        p_correct = self.prior * good[GOOD] + (1 - self.prior) * bad[BAD]
        return p_correct / (
            p_correct + self.prior * good[BAD] + (1 - self.prior) * bad[GOOD]
        )

    def evidence(self, rule_index: int, vote: int) -> float:
        """Return a vote's log-likelihood ratio, its contribution to the log odds that the text is good."""
        return math.log(self.on_good[rule_index][vote] / self.on_bad[rule_index][vote])

    def posterior(self, votes: Sequence[int]) -> float:
        return 0.5 + 0.5 * math.tanh(
            (self._log_odds + sum(map(self.evidence, range(len(votes)), votes))) / 2
        )

    def posterior_column(self, votes: Sequence[Column]) -> Column:
        log_odds = lit(self._log_odds)
        for rule_index, vote in enumerate(votes):
            log_odds += get(
                lit(
                    [
                        self.evidence(rule_index, vote_value)
                        for vote_value in (BAD, ABSTAIN, GOOD)
                    ]
                ),
                vote - BAD,
            )
        return 0.5 + 0.5 * tanh(log_odds / 2)

    @property
    def _log_odds(self) -> float:
        return math.log(self.prior / (1 - self.prior))


def fit_label_model(metrics_df: DataFrame, rules: Mapping[str, Column]) -> LabelModel:
    """Fit the model on all rows. Only the counts per vote combination are collected, at most 3 ** n for n rules."""
    pattern_counts = (
        metrics_df.groupBy(
            *(rule.alias(f"vote_{name}") for name, rule in rules.items())
        )
        .count()
        .collect()
    )
    return LabelModel.fit(
        {tuple(votes): count for *votes, count in pattern_counts}, len(rules)
    )


def score_quality(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, text metrics, `votes`, posterior `quality`, `base_failed` and `kept`.

    A text fails the base check if it has fewer than 10 words (including null and blank text), or if more than
    20% of its words are in repeated five-word windows. Any other text is kept if its quality is at least
    `threshold`. Every row is scored and used in the fit, including duplicates and rows with a null id.
    """
    rules = rules or default_rules()
    metrics_df = materialize(_select_metrics(docs, col("doc_id")))
    return _with_quality_predictions(
        metrics_df, rules, fit_label_model(metrics_df, rules), threshold
    )


def drop_low_quality(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that `score_quality` marks as kept, unchanged. Texts are scanned twice but never shuffled."""
    rules = rules or default_rules()
    metrics_df = _select_metrics(docs, struct("*").alias("row"))
    return unpack_rows(
        _with_quality_predictions(
            metrics_df, rules, fit_label_model(metrics_df, rules), threshold
        ).where("kept"),
        {},
    )


def _select_metrics(docs: DataFrame, passthrough_column: Column) -> DataFrame:
    # Unlike a projection, a generator is never inlined into downstream filters.
    return docs.select(
        passthrough_column, inline_outer(array(compute_text_metrics(col("text"))))
    )


def _with_quality_predictions(
    metrics_df: DataFrame,
    rules: Mapping[str, Column],
    model: LabelModel,
    threshold: float,
) -> DataFrame:
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return (
        metrics_df.withColumn(
            "votes", struct(*(rule.alias(name) for name, rule in rules.items()))
        )
        .withColumn(
            "quality", model.posterior_column([col("votes")[name] for name in rules])
        )
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~col("base_failed") & (col("quality") >= threshold))
    )
