"""Fit the series of an Arrow batch in sub-batches, so that NumPy calls are vectorized across series."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DAYS_PER_BATCH = 1 << 15


def fit_in_batches(
    batch_keys: Mapping[int, tuple],
    fit_fn: Callable[[Sequence[int]], list[dict]],
    result_field: str,
) -> dict:
    """Fit rows in batches and return each row's result under ``result_field``, or its ``fit_error``.

    ``fit_fn`` receives rows with the same batch key. A key starts with the number of days, which limits the
    batch size. Failed batches are split and retried, so a failing row does not affect the others.
    """
    rows_by_key, results = defaultdict(list), {}
    for row, key in batch_keys.items():
        rows_by_key[key].append(row)
    batches = []
    for (n_days, *_), rows in rows_by_key.items():
        batch_size = _DAYS_PER_BATCH // max(n_days, 64) or 1
        batches += [
            rows[start : start + batch_size]
            for start in range(0, len(rows), batch_size)
        ]
    while batches:
        rows = batches.pop()
        try:
            with np.errstate(all="raise", under="ignore"):
                results.update(
                    (row, {result_field: result})
                    for row, result in zip(rows, fit_fn(rows))
                )
        except (FloatingPointError, ValueError) as error:
            if len(rows) > 1:
                batches += [rows[::2], rows[1::2]]
            else:
                results[rows[0]] = {"fit_error": str(error)}
    return results
