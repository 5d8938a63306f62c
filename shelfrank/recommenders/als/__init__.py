"""Explicit-feedback matrix factorisation recommender using alternating least squares (ALS)."""

from shelfrank.recommenders.als.least_squares import fold_in
from shelfrank.recommenders.als.model import Settings, TasteModel
from shelfrank.recommenders.als.training import TrainingSet, train

__all__ = ["Settings", "TasteModel", "TrainingSet", "fold_in", "train"]
