"""CRC-32 of many parts of one text, each from two running values.

A CRC is linear over GF(2). So the CRC of the bytes from s to e is that of the first e bytes,
XORed with that of the first s bytes moved on by e - s zero bytes. One scan stores the running
values, and then any part costs a few table lookups, however long it is."""

from __future__ import annotations

from functools import cache
from zlib import crc32

import numpy as np

# Bytes that one lane of a scan takes; lanes advance side by side.
LANE = 128


@cache
def _byte_steps() -> np.ndarray:
    """What each value of the lowest byte becomes when one zero byte follows."""
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = np.where(values & 1, values >> 1 ^ np.uint32(0xEDB88320), values >> 1)
    return values


@cache
def _moves(digit: int) -> np.ndarray:
    """[n, i, b]: what the value b of byte i becomes when n * 256 ** digit zero bytes follow."""
    moves = np.empty((257, 4, 256), np.uint32)
    moves[0] = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for n in range(256):
        moves[n + 1] = (_byte_steps()[moves[n] & 255] ^ moves[n] >> 8 if digit == 0 else
                        _looked_up(_moves(digit - 1), 256, moves[n]))
    return moves


def _looked_up(moves: np.ndarray, n: np.ndarray | int, crcs: np.ndarray) -> np.ndarray:
    return (moves[n, 0, crcs & 255] ^ moves[n, 1, crcs >> 8 & 255]
            ^ moves[n, 2, crcs >> 16 & 255] ^ moves[n, 3, crcs >> 24])


def moved_on(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every value of ``crcs`` after as many zero bytes as ``lengths`` says."""
    digit = 0
    while lengths.any():
        crcs = _looked_up(_moves(digit), lengths & 255, crcs)
        lengths, digit = lengths >> 8, digit + 1
    return crcs


def running_crcs(data: bytes) -> np.ndarray:
    """The CRC-32 of the first 0, 1, 2, ... bytes of ``data``."""
    starts, crc = [], 0
    for at in range(0, len(data), LANE):
        starts.append(crc)
        crc = crc32(data[at:at + LANE], crc)
    lanes = np.frombuffer(data.ljust(len(starts) * LANE, b"\0"), np.uint8).reshape(-1, LANE).T
    found = np.empty((LANE, len(starts)), np.uint32)
    state = ~np.array(starts, np.uint32)
    for i, column in enumerate(np.ascontiguousarray(lanes)):
        state = _byte_steps()[(state ^ column) & 255] ^ state >> 8
        found[i] = ~state
    return np.concatenate([np.zeros(1, np.uint32), found.T.reshape(-1)[:len(data)]])


def part_crcs(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of every part from ``starts`` to ``ends`` (exclusive)."""
    return running[ends] ^ moved_on(running[starts], ends - starts)
