"""Column expressions for arrays of per-class probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_position,
    array_remove,
    coalesce,
    get,
    greatest,
    least,
    lit,
    log,
    size,
    sort_array,
)

from tabclass.functions.columns import index_in

# Clip probabilities to [EPSILON, 1 - EPSILON] so log loss stays finite for confident errors.
EPSILON = 1e-15


def is_valid_probability_array(probability: Column, class_names: Column) -> Column:
    """Check for one value in [0, 1] per class, with no nulls or NaNs. Never returns null."""
    # NaN sorts above every number, so the array_max check rejects it. For an absent value,
    # array_contains returns null if and only if the array contains a null.
    is_valid = (
        (size(probability) == size(class_names))
        & (array_min(probability) >= 0)
        & (array_max(probability) <= 1)
        & ~array_contains(probability, -1.0)
    )
    return coalesce(is_valid, lit(False))


def argmax_index(probability: Column) -> Column:
    """Return the zero-based index of the highest probability, breaking ties by lowest index."""
    return array_position(probability, array_max(probability)).cast("int") - 1


def label_probability(
    label: Column, probability: Column, class_names: Column
) -> Column:
    """Return the predicted probability of `label`, or 0 for an unseen label."""
    return coalesce(get(probability, index_in(class_names, label)), lit(0.0))


def class_rank(index: Column, probability: Column) -> Column:
    """Return a class's zero-based rank by descending probability, then index. Nulls propagate."""
    class_prob = get(probability, index)
    n_higher = array_position(sort_array(probability, asc=False), class_prob) - 1
    n_tied_before = index - size(
        array_remove(F.slice(probability, lit(1), index), class_prob)
    )
    return n_higher + n_tied_before


def negative_log_likelihood(probability: Column) -> Column:
    """Return the per-row log loss: the negative log of the clipped probability."""
    return -log(greatest(least(probability, lit(1 - EPSILON)), lit(EPSILON)))
