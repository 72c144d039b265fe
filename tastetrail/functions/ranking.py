"""The one order in which scored items are ranked, for columns and for arrays.

Scores are compared at six decimals, so that floating-point noise cannot reorder a list; ties go to the smaller id.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 6
# Scores further apart than this never tie.
SCORE_STEP = 10.0**-SCORE_DECIMALS


def score_desc_order(score: str, *tie_breakers: Column | str) -> list[Column | str]:
    """Sort keys that put the highest score first."""
    return [F.round(score, SCORE_DECIMALS).desc(), *tie_breakers]


def top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best scores, best first."""
    keys = -scores.round(SCORE_DECIMALS)
    near = (
        np.flatnonzero(keys <= np.partition(keys, k)[k])
        if len(keys) > k
        else np.arange(len(keys))
    )
    return near[np.lexsort([ids[near], keys[near]])[:k]]
