"""Range asymmetric numeral coding of token ids.

Every token takes about as many bits as its frequency calls for. The frequency
table is shared by all blocks; each block stands alone. Within a block many
coders run side by side, token ``i`` going to coder ``i % LANES``, so that one
numpy step handles a token of each. Checkpoints keep the coders' states at fixed
steps, from which decoding can start in the middle.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 1024
#: Steps between two checkpoints.
STRIDE = 512
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
MAGIC = b"RANS"
HEAD = "<4sQIIII"


class Model:
    """Frequencies of all ids, scaled to a sum of ``2 ** bits``, at least 1 for an id that occurs."""

    def __init__(self, counts: np.ndarray):
        seen = np.flatnonzero(counts)
        self.bits = max(12, int(np.ceil(np.log2(max(len(seen), 1)))) + 2)
        total = 1 << self.bits
        share = np.maximum(1, np.floor(counts[seen] * ((total - len(seen)) / max(counts.sum(), 1)))).astype(np.int64)
        if len(seen):
            share[counts[seen].argmax()] += total - share.sum()
        self.freq = np.zeros(len(counts), np.uint64)
        self.freq[seen] = share
        self.start = np.cumsum(self.freq) - self.freq
        self.slots = np.repeat(np.arange(len(counts), dtype=np.uint32), self.freq.astype(np.int64))


def encode(ids: np.ndarray, model: Model) -> bytes:
    """One block: head, checkpoints, then the coders' output. ``ids`` may be empty."""
    steps = -(-len(ids) // LANES)
    padded = np.concatenate([ids, np.full(steps * LANES - len(ids), ids[-1] if len(ids) else 0)]).astype(np.int64)
    bits, states = np.uint64(model.bits), np.full(LANES, LOW, np.uint64)
    limit = model.freq << (np.uint64(63) - bits)
    out, marks, words = [], [], 0
    for step in range(steps - 1, -1, -1):
        now = padded[step * LANES : (step + 1) * LANES]
        freq = model.freq[now]
        over = states >= limit[now]
        out.append(states[over].astype(np.uint32))
        words += len(out[-1])
        states = np.where(over, states >> WORD, states)
        whole = states // freq
        states = (whole << bits) + (states - whole * freq) + model.start[now]
        if step % STRIDE == 0:
            marks.append(struct.pack("<Q", words) + states.tobytes())
    body = b"".join(marks[::-1]) + b"".join(x.tobytes() for x in out[::-1])
    return struct.pack(HEAD, MAGIC, len(ids), LANES, len(marks), zlib.crc32(body), zlib.crc32(ids.astype("<u4").tobytes())) + body


def decode(block: bytes, model: Model, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of a block, or those between two checkpoints (``last`` exclusive).
    Damage anywhere in the block is an error."""
    magic, n, lanes, marks, body_sum, ids_sum = struct.unpack_from(HEAD, block)
    body = memoryview(block)[struct.calcsize(HEAD) :]
    if magic != MAGIC or zlib.crc32(body) != body_sum:
        raise ValueError("damaged token block")
    size, last = 8 + 8 * lanes, marks if last is None else last
    if first >= last:
        return np.zeros(0, np.uint32)
    words = np.frombuffer(body, np.uint32, offset=marks * size)
    left = struct.unpack_from("<Q", body, first * size)[0]
    states, at = np.frombuffer(body, np.uint64, lanes, first * size + 8), len(words) - left
    bits, mask = np.uint64(model.bits), np.uint64((1 << model.bits) - 1)
    steps = min(last * STRIDE, -(-n // lanes)) - first * STRIDE
    out = np.empty((steps, lanes), np.uint32)
    for step in range(steps):
        slot = states & mask
        out[step] = now = model.slots[slot.astype(np.int64)]
        states = model.freq[now] * (states >> bits) + slot - model.start[now]
        under = np.flatnonzero(states < LOW)
        states[under] = (states[under] << WORD) | words[at : at + len(under)]
        at += len(under)
    ids = out.ravel()[: n - first * STRIDE * lanes]
    if first == 0 and last == marks and zlib.crc32(ids.astype("<u4").tobytes()) != ids_sum:
        raise ValueError("decoded ids do not match their checksum")
    return ids
