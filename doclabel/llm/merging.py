"""Byte-pair encoding of many pre-tokens at once, by merging ragged arrays in step.

The texts of a block are cut into pre-tokens with array operations on their bytes, and
equal pre-tokens are merged once.  The symbols of all new ones lie in one array.
In every step each pre-token merges all places of its own lowest-ranked pair at once;
the steps end when no pair is left to merge.  What survives are the token ids.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from pathlib import Path

import numpy as np

from doclabel.llm.words import SpanHashes

BLOCK_BYTES = 1 << 20
# Bytes of pre-tokens and their ids that a worker remembers before it starts afresh.
REMEMBERED_BYTES = 48 << 20
_NONE = np.iinfo(np.int64).max
_SLOTS = 1 << 19

# Kinds of bytes. All others belong to texts that the library itself must cut.
_SPACE, _LETTER, _DIGIT, _MARK, _OTHER = range(5)
_KINDS = np.full(256, _OTHER, dtype=np.uint8)
_KINDS[33:127] = _MARK
_KINDS[[9, 10, 13, 32]] = _SPACE
_KINDS[[*range(65, 91), *range(97, 123)]] = _LETTER
_KINDS[48:58] = _DIGIT
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# The split rule whose cuts are made here; contractions are tokens where no mark stands before them.
SPLIT_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTIONS = re.compile(rb"'(?:[stmd]|re|ve|ll)")


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(45)).astype(np.int64)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for ``size`` places, for each pair."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: printable ones for themselves."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


def _kinds(raw: np.ndarray) -> np.ndarray:
    """Kind of every byte; letters from À to ÿ and common typographic marks are known too.

    Lower-cases the letters in ``raw``.
    """
    kinds = _KINDS[raw]
    raw[:] = _LOWER[raw]
    high = np.flatnonzero(raw >= 128)
    if len(high):
        padded = np.concatenate([raw, np.zeros(2, np.uint8)])
        at = high[padded[high] == 0xC3]
        after = padded[at + 1]
        kinds[at] = kinds[at + 1] = np.where((after == 0x97) | (after == 0xB7), _MARK, _LETTER)
        raw[at[(after < 0x9F) & (after != 0x97)] + 1] += 32
        at = high[(padded[high] == 0xE2) & (padded[high + 1] == 0x80)]
        at = at[(padded[at + 2] >= 0x90) & (padded[at + 2] <= 0xA7)]
        for k in range(3):
            kinds[at + k] = _MARK
    return kinds


class Encoder:
    """Token ids of whole texts under a BPE vocabulary file of the ``tokenizers`` library.

    ``ids(texts)`` takes UTF-8 bytes and gives each text's ids as little-endian unsigned
    32-bit bytes, without begin or end tokens; the vocabulary's special strings inside a
    text become their own id, as the library does by default.  Texts with rare characters
    or special strings are normalised and cut by the library; the merging is always done here.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        library = Tokenizer.from_file(path)
        self._normalize = library.normalizer.normalize_str if library.normalizer else str
        self._split = library.pre_tokenizer.pre_tokenize_str
        rules = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        if rules != [SPLIT_RULE]:
            raise ValueError(f"{path} cuts texts by another rule: {rules}")
        self._special = {t["content"].encode(): t["id"] for t in spec["added_tokens"] if t["special"]}
        self._special_pattern = re.compile(b"(" + b"|".join(map(re.escape, self._special)) + b")")
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        self._size = max(vocabulary.values()) + 1
        self._letters = _byte_letters()
        self._inner, self._last = np.zeros(256, dtype=np.int64), np.zeros(256, dtype=np.int64)
        for letter, byte in self._letters.items():
            self._inner[byte], self._last[byte] = vocabulary[letter], vocabulary[letter + suffix]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self._place_pairs(np.array([vocabulary[a] * self._size + vocabulary[b] for a, b in pairs]))
        self._merged = np.array([vocabulary[a + b] for a, b in pairs])
        self._forget()

    def _forget(self) -> None:
        """Known pre-tokens: their hashes in order, and where in ``_ids`` the ids of each are."""
        self._hashes = np.zeros(0, np.uint64)
        self._places, self._sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _place_pairs(self, keys: np.ndarray) -> None:
        """Put pairs in a hash table: each at the first free slot from its own on."""
        self._slots = np.full(_SLOTS, -1, dtype=np.int64)
        self._slot_ranks = np.zeros(_SLOTS, dtype=np.int64)
        self._probes = 0
        waiting = np.arange(len(keys))
        while len(waiting):
            slot = (_slot(keys[waiting]) + self._probes) & (_SLOTS - 1)
            slot, first = np.unique(slot, return_index=True)
            free = self._slots[slot] < 0
            taken = waiting[first[free]]
            self._slots[slot[free]] = keys[taken]
            self._slot_ranks[slot[free]] = taken
            waiting = np.setdiff1d(waiting, taken)
            self._probes += 1

    def _rank(self, keys: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, or _NONE."""
        ranks = np.full(len(keys), _NONE)
        slot = _slot(keys)
        left = np.arange(len(keys))
        for _ in range(self._probes):
            held = self._slots[slot]
            found = held == keys[left]
            ranks[left[found]] = self._slot_ranks[slot[found]]
            more = ~found & (held >= 0)
            left, slot = left[more], (slot[more] + 1) & (_SLOTS - 1)
            if not len(left):
                break
        return ranks

    def ids(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text, as bytes."""
        return [ids for block in self._encoded(texts, True) for ids in block]

    def counts(self, texts: list[bytes]) -> list[int]:
        """Number of ids of each text."""
        return [n for block in self._encoded(texts, False) for n in block]

    def _encoded(self, texts: list[bytes], written: bool):
        first = 0
        while first < len(texts):
            last, size = first, 0
            while last < len(texts) and (last == first or size + len(texts[last]) < BLOCK_BYTES):
                size += len(texts[last]) + 1
                last += 1
            yield self._block(texts[first:last], written)
            first = last

    def _block(self, texts: list[bytes], written: bool) -> list:
        """Ids, or their number, of each text of a block."""
        raw = np.frombuffer(bytearray(b"\n".join(texts) + b"\n"), dtype=np.uint8)
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        kinds = _kinds(raw)
        rare = set(np.searchsorted(text_ends, np.flatnonzero(kinds == _OTHER), side="right").tolist())
        rare |= {k for k, text in enumerate(texts) if b"<" in text and self._special_pattern.search(text)}
        starts, ends = self._cut(raw, kinds)
        known = self._look_up(raw, starts, ends)
        sizes = self._sizes[known]
        bounds = np.concatenate(([0], np.cumsum(sizes)))[np.searchsorted(starts, np.concatenate(([0], text_ends)))]
        if written:
            data, bounds = self._ids[_ranges(self._places[known], sizes)].tobytes(), (bounds * 4).tolist()
            out = [data[a:b] for a, b in zip(bounds, bounds[1:])]
        else:
            out = np.diff(bounds).tolist()
        for k in rare:
            ids = self._with_library(texts[k])
            out[k] = ids if written else len(ids) // 4
        return out

    @staticmethod
    def _cut(raw: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte ranges of the pre-tokens."""
        edge = np.ones(len(raw), dtype=bool)
        edge[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _DIGIT)
        marks = np.flatnonzero((raw == 39) & edge)
        if len(marks):
            data = raw.tobytes()
            for at in marks.tolist():
                found = _CONTRACTIONS.match(data, at)
                if found:
                    edge[at + 1] = False
                    edge[found.end()] = True
        starts = np.flatnonzero(edge)
        ends = np.append(starts[1:], len(raw))
        held = kinds[starts] != _SPACE
        return starts[held], ends[held]

    def _with_library(self, text: bytes) -> bytes:
        """Ids of a text that the library normalises and cuts."""
        out = []
        for k, part in enumerate(self._special_pattern.split(text)):
            if k % 2:
                out.append(self._special[part].to_bytes(4, "little"))
            elif part:
                tokens = [bytes(map(self._letters.__getitem__, t)) for t, _ in self._split(self._normalize(part.decode()))]
                if tokens:
                    raw = np.frombuffer(b"".join(tokens), dtype=np.uint8)
                    ends = np.cumsum(list(map(len, tokens)))
                    known = self._look_up(raw, np.concatenate(([0], ends[:-1])), ends)
                    out.append(self._ids[_ranges(self._places[known], self._sizes[known])].tobytes())
        return b"".join(out)

    def _look_up(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Place among the known pre-tokens of each of these; new ones are merged and remembered."""
        hashes = SpanHashes(raw.astype(np.uint64) + np.uint64(1)).of(starts, ends)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._hashes) * 24 + len(self._ids) * 4 > REMEMBERED_BYTES:
            self._forget()
        at = np.searchsorted(self._hashes, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = at < len(self._hashes)
        new[inside] = self._hashes[at[inside]] != distinct[inside]
        if new.any():
            ids, bounds = self.merge(raw, starts[first[new]], ends[first[new]])
            self._places = np.insert(self._places, at[new], len(self._ids) + bounds[:-1])
            self._sizes = np.insert(self._sizes, at[new], np.diff(bounds))
            self._hashes = np.insert(self._hashes, at[new], distinct[new])
            self._ids = np.concatenate([self._ids, ids.astype(np.uint32)])
            at = np.searchsorted(self._hashes, distinct)
        return at[which]

    def merge(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pre-tokens at these byte ranges, and the range of each in them."""
        lengths = ends - starts
        symbols = self._inner[raw[_ranges(starts, lengths)]]
        symbols[np.cumsum(lengths) - 1] = self._last[raw[ends - 1]]
        owner = np.repeat(np.arange(len(starts)), lengths)
        done_ids, done_owner = [], []
        while len(symbols):
            ranks = np.full(len(symbols), _NONE)
            pair = np.flatnonzero(owner[1:] == owner[:-1])
            ranks[pair] = self._rank(symbols[pair] * self._size + symbols[pair + 1])
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(ranks, starts)
            lowest = np.repeat(lowest, np.diff(starts, append=len(owner)))
            finished = lowest == _NONE
            done_ids.append(symbols[finished])
            done_owner.append(owner[finished])
            merging = (ranks == lowest) & ~finished
            # In a run such as "aaa", every second place merges, from the left.
            overlap = merging[1:] & merging[:-1]
            if overlap.any():
                places = np.arange(len(merging))
                run_start = np.maximum.accumulate(np.where(merging & ~np.concatenate(([False], overlap)), places, 0))
                merging &= (places - run_start) % 2 == 0
            symbols[merging] = self._merged[ranks[merging]]
            keep = ~finished
            keep[1:] &= ~merging[:-1]
            symbols, owner = symbols[keep], owner[keep]
        ids = np.concatenate(done_ids) if done_ids else np.zeros(0, np.int64)
        owner = np.concatenate(done_owner) if done_owner else np.zeros(0, np.int64)
        order = np.argsort(owner, kind="stable")
        return ids[order], np.searchsorted(owner[order], np.arange(len(lengths) + 1))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file."""
    return Encoder(path)
