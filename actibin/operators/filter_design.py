"""Digital Butterworth band-pass design, in second-order sections.

The classic recipe: analog low-pass prototype poles, pre-warped band edges,
low-pass to band-pass transform, then the bilinear transform.  The filter is
kept as second-order sections (each with numerator ``1, 0, -1``): the same
filter as the expanded ``(b, a)`` polynomials, but numerically stable for
narrow bands and high orders where the polynomial form diverges.

A design also holds the matrices that carry the filter over a short segment of
samples at once: its outputs and the state it ends in are linear in the
segment's inputs and in the state it starts from.  :func:`run_filter` strings
segments together, so the recursion is followed exactly, at any length.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

import numpy as np

from ..functions.settings import band_problem

SEGMENT = 64  # samples that one step of matrix products covers


@dataclass(frozen=True)
class BandpassDesign:
    """A designed filter: ``sos`` rows are ``b0 b1 b2 1 a1 a2``.

    The state holds two numbers per section.  Over a segment of n samples,
    outputs are ``inputs @ input_output + state @ state_output`` and the end
    state is ``inputs @ input_state + state @ powers[n]``.
    """

    sos: np.ndarray
    input_output: np.ndarray
    state_output: np.ndarray
    input_state: np.ndarray
    powers: np.ndarray

    @property
    def state_size(self) -> int:
        return 2 * len(self.sos)

    def carry(self, state: np.ndarray, samples: int) -> np.ndarray:
        """The state after ``samples`` inputs of zero."""
        return state @ np.linalg.matrix_power(self.powers[1], samples)


def butter_bandpass_sos(low: float, high: float, sample_rate: float, order: int = 4) -> np.ndarray:
    """Second-order sections of the order-``order`` digital Butterworth band-pass."""
    problem = band_problem(low, high, sample_rate)
    if problem:
        raise ValueError(f"no filter for {low} to {high} Hz at {sample_rate} Hz: {problem}")
    if order < 1:
        raise ValueError("order must be at least 1.")
    n = int(order)
    # Analog prototype poles on the left half of the unit circle.
    m = np.arange(-n + 1, n, 2)
    proto = -np.exp(1j * np.pi * m / (2 * n))
    # Pre-warped edges for the bilinear transform with 2 * fs = 4 (edges as fractions of Nyquist).
    wl = 4.0 * math.tan(math.pi * low / sample_rate)
    wh = 4.0 * math.tan(math.pi * high / sample_rate)
    bw = wh - wl
    w0sq = wl * wh
    q = proto * bw / 2
    root = np.sqrt(q * q - w0sq + 0j)
    s_poles = np.concatenate([q + root, q - root])
    z_poles = (4.0 + s_poles) / (4.0 - s_poles)
    gain = float(np.real((4.0 * bw) ** n / np.prod(4.0 - s_poles)))
    # Pair poles into sections: conjugate pairs, and the two real poles of an odd order together.
    upper = sorted((p for p in z_poles if p.imag > 1e-12), key=lambda p: abs(p))
    real = sorted((p.real for p in z_poles if abs(p.imag) <= 1e-12))
    sections = []
    for p in upper:
        sections.append([1.0, 0.0, -1.0, 1.0, -2.0 * p.real, abs(p) ** 2])
    for i in range(0, len(real), 2):
        a, b = real[i], real[i + 1]
        sections.append([1.0, 0.0, -1.0, 1.0, -(a + b), a * b])
    sos = np.array(sections, dtype=float)
    sos[0, :3] *= gain
    return sos


def _step(sos: np.ndarray, value: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One sample through all sections (direct form II transposed), for many
    independent signals: their outputs and next states."""
    after = np.empty_like(state)
    for i, (b0, b1, b2, _, a1, a2) in enumerate(sos):
        out = b0 * value + state[:, 2 * i]
        after[:, 2 * i] = b1 * value - a1 * out + state[:, 2 * i + 1]
        after[:, 2 * i + 1] = b2 * value - a2 * out
        value = out
    return value, after


def pole_radius(sos: np.ndarray) -> float:
    radii = [max(abs(r) for r in np.roots([1.0, a1, a2])) for *_, a1, a2 in sos]
    return float(max(radii))


@functools.lru_cache(maxsize=256)
def design(low: float, high: float, sample_rate: float, order: int = 4) -> BandpassDesign:
    """Design (and cache) the band-pass for one setting."""
    sos = butter_bandpass_sos(low, high, sample_rate, order)
    if pole_radius(sos) >= 1.0:
        raise ValueError("band-pass design is unstable")
    size = 2 * len(sos)
    # Follow each unit state, and in the last row a unit input, for one segment.
    state = np.vstack([np.eye(size), np.zeros(size)])
    value = np.append(np.zeros(size), 1.0)
    powers, outputs, pulse_states = [np.eye(size)], [], []
    for _ in range(SEGMENT):
        out, state = _step(sos, value, state)
        value = np.zeros(size + 1)
        outputs.append(out)
        powers.append(state[:size])
        pulse_states.append(state[size])
    outputs = np.array(outputs)
    delay = np.arange(SEGMENT)[None, :] - np.arange(SEGMENT)[:, None]  # output place minus input place
    input_output = np.where(delay >= 0, outputs[np.maximum(delay, 0), size], 0.0)
    return BandpassDesign(sos, input_output, outputs[:, :size].T.copy(), np.array(pulse_states[::-1]), np.array(powers))


def run_filter(d: BandpassDesign, x: np.ndarray, starts: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Filter several signals laid end to end.

    ``x`` is (samples, columns); signal i begins at row ``starts[i]`` in state
    ``states[i]`` (columns, state size).  Returns the outputs and the state in
    which each signal ends.
    """
    lengths = np.diff(np.append(starts, len(x)))
    pieces = -(-lengths // SEGMENT)
    signal = np.repeat(np.arange(len(starts)), pieces)
    piece = np.arange(len(signal)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = starts[signal] + piece * SEGMENT
    size = np.minimum(SEGMENT, starts[signal] + lengths[signal] - begin)
    # Segments end at the last place; leading zeros leave a zero state at zero.
    row = (begin + size)[:, None] - SEGMENT + np.arange(SEGMENT)
    inputs = np.where(row >= begin[:, None], x.T[:, np.maximum(row, 0)], 0.0)  # (columns, segments, SEGMENT)
    gained = (inputs @ d.input_state).transpose(1, 0, 2)
    entry = np.empty(gained.shape)
    ends = np.empty_like(states)
    for i, s in enumerate(signal):
        state = states[s] if piece[i] == 0 else ends[s]
        entry[i] = state
        ends[s] = state @ d.powers[size[i]] + gained[i]
    forced = inputs @ d.input_output
    free = np.ascontiguousarray(entry.transpose(1, 0, 2)) @ d.state_output
    segment = np.repeat(np.arange(len(signal)), size)
    place = np.arange(len(x)) - begin[segment]
    return (forced[:, segment, place + SEGMENT - size[segment]] + free[:, segment, place]).T, ends


def polynomial_coefficients(sos: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expanded ``(b, a)`` of a section cascade."""
    b = np.array([1.0])
    a = np.array([1.0])
    for s in sos:
        b = np.convolve(b, s[:3])
        a = np.convolve(a, s[3:])
    return b, a


def frequency_gain(sos: np.ndarray, freq: float, sample_rate: float) -> float:
    """|H| at ``freq`` Hz."""
    z = np.exp(-1j * 2 * np.pi * freq / sample_rate)
    g = 1.0 + 0j
    for b0, b1, b2, a0, a1, a2 in sos:
        g *= (b0 + b1 * z + b2 * z * z) / (a0 + a1 * z + a2 * z * z)
    return float(abs(g))
