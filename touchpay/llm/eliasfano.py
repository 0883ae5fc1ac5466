"""Elias-Fano coded increasing sequences that stay on disk.

Each value is cut into low bits, stored as they are, and high bits, stored as gaps: one bit per
value and one per step of the high part. That takes about two bits more per value than the low
bits alone. Lookups run for many values at once on memory-mapped arrays.
"""

from __future__ import annotations

import numpy as np

U = np.uint64


def encode(values: np.ndarray, universe: int) -> dict[str, np.ndarray]:
    """Arrays that hold the strictly increasing ``values``, all below ``universe``."""
    n = max(1, len(values))
    width = max(0, (universe // n).bit_length() - 1)
    values = values.astype(U)
    high = (values >> U(width)).astype(np.int64)
    bits = np.zeros(-(-(len(values) + (universe >> width) + 2) // 64) * 64, np.uint8)
    bits[high + np.arange(len(values))] = 1
    upper = np.packbits(bits, bitorder="little").view(U)
    zeros = 64 - np.bitwise_count(upper).astype(np.int64)
    lower = np.zeros(-(-len(values) * width // 64) + 1, U)
    if width:
        low = values & U((1 << width) - 1)
        at = np.arange(len(values), dtype=U) * U(width)
        word, shift = (at >> U(6)).astype(np.int64), at & U(63)
        np.bitwise_or.at(lower, word, low << shift)
        over = shift + U(width) > 64
        np.bitwise_or.at(lower, word[over] + 1, low[over] >> (U(64) - shift[over]))
    return {"upper": upper, "zeros": np.cumsum(zeros) - zeros, "lower": lower, "shape": np.array([len(values), width])}


def _select_zero(code: dict[str, np.ndarray], k: np.ndarray) -> np.ndarray:
    """Place of the k-th zero (from 0) among the upper bits."""
    word = np.searchsorted(code["zeros"], k, side="right") - 1
    left = k - code["zeros"][word]
    rest, place = ~code["upper"][word], np.zeros(len(k), np.int64)
    for step in (32, 16, 8, 4, 2, 1):
        inside = np.bitwise_count(rest & U((1 << step) - 1)).astype(np.int64)
        on = left >= inside
        left -= np.where(on, inside, 0)
        place += np.where(on, step, 0)
        rest = np.where(on, rest >> U(step), rest)
    return word * 64 + place


def _low(code: dict[str, np.ndarray], i: np.ndarray, width: int) -> np.ndarray:
    at = i.astype(U) * U(width)
    word, shift = (at >> U(6)).astype(np.int64), at & U(63)
    found = code["lower"][word] >> shift
    over = np.flatnonzero(shift + U(width) > 64)
    found[over] |= code["lower"][word[over] + 1] << (U(64) - shift[over])
    return found & U((1 << width) - 1)


def find(code: dict[str, np.ndarray], values: np.ndarray) -> np.ndarray:
    """The place of each value in the sequence, or -1: the successor search runs over the
    values that share its high bits."""
    n, width = map(int, code["shape"])
    if not n or not len(values):
        return np.full(len(values), -1)
    high = (values >> U(width)).astype(np.int64)
    start = np.where(high > 0, _select_zero(code, np.maximum(high - 1, 0)) - high + 1, 0)
    end = _select_zero(code, high) - high
    if not width:
        return np.where(end > start, start, -1)
    low, stop = values & U((1 << width) - 1), end.copy()
    open_ = np.flatnonzero(start < end)
    while open_.size:
        middle = (start[open_] + end[open_]) // 2
        less = _low(code, middle, width) < low[open_]
        start[open_] = np.where(less, middle + 1, start[open_])
        end[open_] = np.where(less, end[open_], middle)
        open_ = open_[start[open_] < end[open_]]
    there = np.flatnonzero(start < stop)
    found = np.full(len(values), -1)
    hit = there[_low(code, start[there], width) == low[there]]
    found[hit] = start[hit]
    return found
