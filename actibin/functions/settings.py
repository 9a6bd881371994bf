"""Which processing settings can be used, as codes for the first thing wrong.

``missing_binsize``  bin size null or empty
``bad_binsize``      not a width or calendar rule (see :mod:`actibin.functions.binsize`)
``missing_filter_flag``  apply_filter null
``bad_rate``         sample rate not positive and finite
``bad_cutoff``       (filter on) a cutoff not positive and finite
``cutoff_order``     (filter on) low cutoff not below high cutoff
``above_nyquist``    (filter on) high cutoff not below half the rate
"""

from __future__ import annotations

import math

from .binsize import binsize_problem


def _usable(number: float | None) -> bool:
    return number is not None and 0 < number < math.inf


def band_problem(low: float | None, high: float | None, rate: float | None) -> str | None:
    """What is wrong with a filter band at a sample rate, or None."""
    if not _usable(rate):
        return "bad_rate"
    if not (_usable(low) and _usable(high)):
        return "bad_cutoff"
    if low >= high:
        return "cutoff_order"
    return "above_nyquist" if high >= rate / 2 else None


def settings_problem(binsize: str | None, apply_filter: bool | None, rate: float | None,
                     low: float | None, high: float | None) -> str | None:
    """What is wrong with the settings of a run, or None."""
    problem = binsize_problem(binsize)
    if problem or apply_filter is None:
        return problem or "missing_filter_flag"
    if apply_filter:
        return band_problem(low, high, rate)
    return None if _usable(rate) else "bad_rate"
