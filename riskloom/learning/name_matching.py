"""Fuzzy company name matching, trained on name pairs labelled by analysts."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import words
from riskloom.learning.common import (
    feature_vector,
    train_binary_classifier,
    with_probability,
)
from riskloom.operators.columns import evaluate_once

# Legal entity suffixes, treated as stop words because they do not identify a company.
LEGAL_FORMS = ["co", "corp", "inc", "limited", "llc", "ltd", "plc", "pvt"]


def _tokenize_name(name_col: str) -> Column:
    return F.array_except(
        words(F.regexp_replace(name_col, r"[\p{M}']", "")), F.lit(LEGAL_FORMS)
    )


def _edit_similarity(left: Column, right: Column) -> Column:
    """Return the normalized Levenshtein similarity: 1 - edit distance / length of the longer string."""
    return 1 - F.levenshtein(left, right) / F.greatest(
        F.length(left), F.length(right), F.lit(1)
    )


def _overlap_coefficient(left: Column, right: Column) -> Column:
    """Return the size of the intersection divided by the size of the smaller set."""
    return F.size(F.array_intersect(left, right)) / F.greatest(
        F.least(F.size(left), F.size(right)), F.lit(1)
    )


def _trigrams(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?=(...))"), 1))


def _first_word_similarity(left: Column, right: Column) -> Column:
    """Return the highest similarity of the first token in `left` (usually the distinctive one) to any in `right`."""
    return F.zeroifnull(
        F.array_max(
            F.transform(right, lambda token: _edit_similarity(token, F.get(left, 0)))
        )
    )


def _with_features(pairs_df: DataFrame) -> DataFrame:
    """Add `features` derived only from the two names and invariant to their case, spacing and order."""
    tokens_a = F.col("words_a")
    tokens_b = F.col("words_b")
    joined_a = F.array_join(tokens_a, "")
    joined_b = F.array_join(tokens_b, "")
    first_word_scores = (
        _first_word_similarity(tokens_a, tokens_b),
        _first_word_similarity(tokens_b, tokens_a),
    )
    features = feature_vector(
        _edit_similarity(joined_a, joined_b),
        _edit_similarity(
            F.array_join(F.sort_array(tokens_a), ""),
            F.array_join(F.sort_array(tokens_b), ""),
        ),
        F.least(*first_word_scores),
        F.greatest(*first_word_scores),
        _overlap_coefficient(tokens_a, tokens_b),
        _overlap_coefficient(_trigrams(joined_a), _trigrams(joined_b)),
        F.abs(F.size(tokens_a) - F.size(tokens_b)),
    )
    tokenized_df = evaluate_once(
        pairs_df, words_a=_tokenize_name("name_a"), words_b=_tokenize_name("name_b")
    )
    return tokenized_df.select(*pairs_df.columns, features.alias("features"))


def train_matcher(
    labelled_pairs_df: DataFrame, output_dir: str
) -> LogisticRegressionModel | None:
    """Train a model to predict `same_company` from `name_a` and `name_b`, and save it to `<output_dir>/model`.

    Returns the saved model, or None if there are no labelled pairs.
    """
    return train_binary_classifier(
        _with_features(labelled_pairs_df), "same_company", output_dir
    )


def with_match_probability(
    pairs_df: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add the `match_probability` of `name_a` and `name_b`, which is null if `model` is None."""
    return with_probability(_with_features(pairs_df), model, "match_probability")
