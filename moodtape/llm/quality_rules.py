"""Quality filtering by weak supervision: rules vote or abstain, and their accuracies are learned without labels.

Uses the Dawid-Skene (1979) label model, fitted by expectation-maximisation. The model depends only on a document's
votes, so the corpus is aggregated to one count per vote pattern, of which there are at most 3 ** len(rules).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from moodtape.llm.rows import row_key
from moodtape.llm.text_statistics import STATISTICS_TYPE, STOP_WORDS, text_statistics
from moodtape.llm.texts import apply_text_udf
from moodtape.sources.workspace import materialize

MAX_RULES = 12
# Prior for each rule: the pseudo-count of votes per class, and the accuracy on good and on bad documents.
_PRIOR_VOTES = 20
_PRIOR_ON_GOOD = 0.95
_PRIOR_ON_BAD = 0.5


class Rule(NamedTuple):
    """A labelling function that votes 1 if ``measure`` is within ``usual``, -1 if outside ``tolerable``, else 0.

    ``measure`` is a SQL expression over ``lang`` and the text statistics. The rule abstains (0) when it is null.
    """

    name: str
    measure: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        value = expr(self.measure)
        return (
            when(value.between(*self.usual), 1)
            .when(~value.between(*self.tolerable), -1)
            .otherwise(0)
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", (0, 0.02), (0, 0.1)),
    Rule("plain_words", "try_divide(n_plain, n_words)", (0.85, 1), (0.7, 1)),
    Rule("capitals", "try_divide(n_upper, n_words)", (0, 0.1), (0, 0.4)),
    Rule(
        "stop_words",
        f"if(lang IN {tuple(STOP_WORDS)}, try_divide(n_stop, n_words), NULL)",
        (0.15, 0.6),
        (0.08, 0.75),
    ),
    Rule("word_length", "try_divide(word_chars, n_words)", (3.5, 7.5), (3, 10)),
    Rule("sentence_length", "n_words / (n_sentences + 1)", (4, 40), (2, 80)),
    Rule("variety", "try_divide(ln(n_distinct), ln(n_words))", (0.8, 1), (0.7, 1)),
    Rule("commonest_word", "try_divide(n_commonest, n_words)", (0, 0.15), (0, 0.25)),
    Rule("echoes", "try_divide(n_echoes, n_words)", (0, 0.05), (0, 0.2)),
    Rule(
        "repeated_phrases", "try_divide(n_repeat_words, n_words)", (0, 0.1), (0, 0.25)
    ),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.3)),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's accuracy on good and bad documents, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_iterations: int = 200
    ) -> Self:
        """Fit the model to vote patterns and their counts, initializing P(good) to 0.5 ** (number of negative votes).

        Rules are constrained to be no worse than chance, so a positive vote never lowers a document's probability.
        """
        pos_votes = (votes > 0).astype(float)
        neg_votes = (votes < 0).astype(float)
        p_good = 0.5 ** neg_votes.sum(axis=1)
        for _ in range(max_iterations):
            n_good = counts * p_good
            n_bad = counts * (1 - p_good)
            good_accuracy = (n_good @ pos_votes + _PRIOR_VOTES * _PRIOR_ON_GOOD) / (
                n_good @ (pos_votes + neg_votes) + _PRIOR_VOTES
            )
            bad_accuracy = (n_bad @ neg_votes + _PRIOR_VOTES * _PRIOR_ON_BAD) / (
                n_bad @ (pos_votes + neg_votes) + _PRIOR_VOTES
            )
            model = cls(
                float((n_good.sum() + 1) / (counts.sum() + 2)),
                good_accuracy,
                np.maximum(bad_accuracy, 1 - good_accuracy),
            )
            prior_log_odds, pos_weights, neg_weights = model.log_odds()
            prev_p_good = p_good
            p_good = 1 / (
                1
                + np.exp(
                    -(
                        prior_log_odds
                        + pos_votes @ pos_weights
                        + neg_votes @ neg_weights
                    )
                )
            )
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-7):
                break
        return model

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good, and the per-rule weights of positive and negative votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        prior_log_odds, pos_weights, neg_weights = self.log_odds()
        vote_weights = (
            when(votes[i] > 0, pos_weight).when(votes[i] < 0, neg_weight).otherwise(0.0)
            for i, (pos_weight, neg_weight) in enumerate(
                zip(pos_weights.tolist(), neg_weights.tolist())
            )
        )
        return 1 / (1 + exp(-sum(vote_weights, lit(prior_log_odds))))


def classify_by_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Classify each row's full ``text`` by the rules' votes, weighted by accuracies estimated from all rows.

    Returns ``doc_id``, the text statistics, ``votes``, ``quality_probability``, ``base_failed``, ``kept`` and
    ``row_key``. A text is always rejected if it has fewer than 20 words or over 30% of its words are in repeated
    8-word windows. Otherwise it is kept if its probability is at least ``min_probability``, regardless of how many
    rules vote against it.

    Null text is treated as empty. The stop-word rule abstains when ``lang`` is null or unknown. Rows with a null or
    duplicate ID each produce a result and contribute to the fit. Other columns are ignored, and empty input produces
    empty output.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"Give 1 to {MAX_RULES} rules, which bounds the number of vote patterns to fetch."
        )
    stats_df = docs.select(
        "doc_id",
        "lang",
        row_key(),
        apply_text_udf(text_statistics, STATISTICS_TYPE).alias("statistics"),
    )
    votes_df = materialize(stats_df).select("*", "statistics.*").drop("statistics")
    votes_df = votes_df.withColumn(
        "votes", array(*(rule.vote().cast("byte") for rule in rules))
    ).drop("lang")

    pattern_counts = votes_df.groupBy("votes").count().toArrow()
    vote_matrix = (
        pattern_counts["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(rules))
    )
    order = np.lexsort(vote_matrix.T)
    model = LabelModel.fit(
        vote_matrix[order], pattern_counts["count"].to_numpy()[order]
    )

    base_failed = expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    scored_df = votes_df.withColumns(
        {
            "quality_probability": model.posterior(col("votes")),
            "base_failed": base_failed,
        }
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("quality_probability") >= min_probability)
    )
