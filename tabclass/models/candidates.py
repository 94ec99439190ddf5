"""Model selection candidates, each pairing a learner with a suitable feature set."""

import dataclasses
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from tabclass.features.automatic import AutoFeatures
from tabclass.features.encoder import FeatureSet
from tabclass.features.explicit import OneHotFeatures, TreeFeatures
from tabclass.models.base import DEFAULT_SEED, Learner
from tabclass.models.forest import RandomForest
from tabclass.models.logistic import LogisticRegression
from tabclass.models.perceptron import Perceptron
from tabclass.operators.preparation import ColumnRoles
from tabclass.serialization import storable


@storable
@dataclass(frozen=True)
class Candidate:
    """A pipeline to evaluate. Its name must be unique within a search."""

    name: str
    features: FeatureSet
    learner: Learner

    @property
    def settings(self) -> str:
        """The learner's hyperparameters as comma-separated `key=value` pairs."""
        return ",".join(
            f"{key}={value}" for key, value in dataclasses.asdict(self.learner).items()
        )


def expand_grid(
    name: str, features: FeatureSet, learner: Learner, **param_grid: Sequence
) -> list[Candidate]:
    """Build one candidate for each distinct hyperparameter combination in the grid.

    `name` is a format string over the hyperparameters, such as `forest_{depth}`. To search several
    model families, concatenate their lists; a shared grid would repeat fits for hyperparameters
    that a family ignores.
    """
    combinations = dict.fromkeys(product(*param_grid.values()))
    param_maps = [
        dict(zip(param_grid, combination, strict=True)) for combination in combinations
    ]
    return [
        Candidate(
            name.format(**params), features, dataclasses.replace(learner, **params)
        )
        for params in param_maps
    ]


def forest(roles: ColumnRoles, **params) -> Candidate:
    """Build a random forest candidate with indexed features."""
    learner = RandomForest(**params)
    return Candidate(f"forest_{learner.depth}", TreeFeatures.for_roles(roles), learner)


def build_perceptron_candidate(roles: ColumnRoles, **params) -> Candidate:
    """Build a neural network candidate with scaled and one-hot encoded features."""
    return Candidate(
        "perceptron", OneHotFeatures.for_roles(roles), Perceptron(**params)
    )


def build_logistic_candidate(roles: ColumnRoles, **params) -> Candidate:
    """Build an elastic-net logistic regression candidate with scaled and one-hot features."""
    return Candidate(
        "logistic", OneHotFeatures.for_roles(roles), LogisticRegression(**params)
    )


def build_wide_logistic_candidate(roles: ColumnRoles, **params) -> Candidate:
    """Like `build_logistic_candidate`, but also one-hot encode the optional columns."""
    features = dataclasses.replace(
        OneHotFeatures.for_roles(roles), optional=roles.optional
    )
    name = "_".join(["logistic", *roles.optional])
    return Candidate(name, features, LogisticRegression(**params))


def build_standard_candidates(
    roles: ColumnRoles, seed: int = DEFAULT_SEED
) -> list[Candidate]:
    """Build candidates for a shallow forest, a deep forest and a gradient descent network."""
    tree_features = TreeFeatures.for_roles(roles)
    return [
        *expand_grid(
            "forest_{depth}", tree_features, RandomForest(seed=seed), depth=(5, 15)
        ),
        build_perceptron_candidate(roles, solver="gd", seed=seed),
    ]


def build_automatic_candidates(features: AutoFeatures, seed: int) -> list[Candidate]:
    """Build the default candidates for the automatic workflow.

    The forest captures feature interactions. The low-L1 regression suits narrow vectors, and the
    sparser one suits wide vectors such as hashed text.
    """
    random_forest = RandomForest(
        trees=20, depth=8, bins=32, min_leaf_rows=10, seed=seed
    )
    regression = LogisticRegression(penalty=0.01, iterations=50, tolerance=1e-4)
    return [
        Candidate("forest", features, random_forest),
        *expand_grid(
            "logistic_l1_{l1_share}", features, regression, l1_share=(0.1, 0.5)
        ),
    ]
