"""Long-run band shares of a Markov chain of month-to-month band moves.

Transition counts are aggregated in Spark (one small row per sector, from
band and to band).  Each sector's 5 × 5 matrix is then solved in one pandas
task per sector: the input of that task is at most 25 rows, whatever the
size of the data.

For a stochastic matrix ``P``, the average of ``P, P², ..., Pᵀ`` converges to
the projection ``Q`` onto the fixed vectors of ``P``; the lazy chain
``(I + P) / 2`` has the same fixed vectors and no periodic part, so its powers
converge to the same ``Q``.  ``Q`` is reached by repeated squaring.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

SQUARINGS = 64


def cesaro_limit(p: np.ndarray) -> np.ndarray:
    """``lim (1/T) Σ_{t=1..T} Pᵗ`` of a row-stochastic matrix."""
    lazy = (np.eye(len(p)) + p) / 2
    for _ in range(SQUARINGS):
        lazy = lazy @ lazy
        lazy = lazy / lazy.sum(axis=1, keepdims=True)
    return lazy


def long_run_shares(counts: pd.DataFrame, bands: list[str], group: str) -> pd.DataFrame:
    """From rows (group, from_band, to_band, n) of one group, the long-run
    share of each band starting from equal shares.  A band with no outgoing
    transitions stays put."""
    index = {b: i for i, b in enumerate(bands)}
    p = np.zeros((len(bands), len(bands)))
    for row in counts.itertuples(index=False):
        p[index[row.from_band], index[row.to_band]] += row.n
    totals = p.sum(axis=1)
    for i, total in enumerate(totals):
        if total == 0:
            p[i, i] = 1.0
        else:
            p[i] /= total
    start = np.full(len(bands), 1.0 / len(bands))
    shares = start @ cesaro_limit(p)
    return pd.DataFrame({group: counts[group].iloc[0], "band": bands, "long_run_share": shares})
