"""Byte-pair encoding of many words at once.

Texts repeat their words, so each batch encodes every distinct piece of text
once.  The merges run over all pieces of a batch together: a round finds the
best-ranked pair of every piece and merges it, until no pair is left.  Ids
equal those of the ``tokenizers`` library for the same vocabulary file.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

# The split pattern that byte-level vocabularies of this kind are built with.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_NONE = np.int32(2**31 - 1)


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    moved = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(moved)}


def as_bytes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all words in a row, and how many each has."""
    joined = "".join(words)
    if joined.isascii():
        return np.frombuffer(joined.encode(), np.uint8), np.fromiter(map(len, words), np.int64, len(words))
    coded = [w.encode() for w in words]
    return np.frombuffer(b"".join(coded), np.uint8), np.fromiter(map(len, coded), np.int64, len(coded))


class BytePairEncoder:
    """Encodes texts with a vocabulary file; one per Python process, see :func:`encoder`."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        chars = byte_characters()
        suffix = spec["model"].get("end_of_word_suffix") or ""
        steps = (spec.get("normalizer") or {}).get("normalizers", [spec.get("normalizer") or {}])
        self.lower = any(s.get("type") == "Lowercase" for s in steps)
        splits = [s for s in (spec.get("pre_tokenizer") or {}).get("pretokenizers", []) if s.get("type") == "Split"]
        #: Words don't carry the white space before them.
        self.spaceless = bool(splits)
        self.space = "" if splits else " "
        self.pattern = regex.compile(splits[0]["pattern"]["Regex"] if splits else BYTE_LEVEL_PATTERN)
        #: Special tokens, in small letters where texts are compared in small letters.
        self.specials = [t["content"].lower() if self.lower else t["content"] for t in spec.get("added_tokens", [])]
        self.size = 1 + max([*vocab.values(), *(t["id"] for t in spec.get("added_tokens", []))])
        self.first = np.array([vocab.get(chars[b], 0) for b in range(256)], np.int32)
        self.last = np.array([vocab.get(chars[b] + suffix, 0) for b in range(256)], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        back = {c: b for b, c in chars.items()}
        self.token_bytes = [b""] * self.size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(back[c] for c in token if c in back)
        for t in spec.get("added_tokens", []):
            self.token_bytes[t["id"]] = t["content"].encode()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE)

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        if not words:
            return []
        raw, lengths = as_bytes(words)
        ids, ends = self.first[raw], np.cumsum(lengths) - 1
        ids[ends] = self.last[raw[ends]]
        word = np.repeat(np.arange(len(words)), lengths)
        rank = np.full(len(ids), _NONE)  # of the pair that starts at each place
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self._rank(ids[inner], ids[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(ids)])
            best = np.minimum.reduceat(rank, starts)
            if (over := best == _NONE).any():
                gone = np.repeat(over, sizes)
                done.append((word[gone], ids[gone]))
                ids, word, rank, best, sizes = ids[~gone], word[~gone], rank[~gone], best[~over], sizes[~over]
                if not len(ids):
                    break
            hit = np.flatnonzero(rank == np.repeat(best, sizes))
            # Of overlapping pairs (the same letter three times) every other one merges.
            run = np.r_[True, np.diff(hit) != 1]
            if not run.all():
                hit = hit[(np.arange(len(hit)) - np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))) % 2 == 0]
            ids[hit] = self.merged[rank[hit]]
            keep = np.ones(len(ids), bool)
            keep[hit + 1] = False
            hit = (np.cumsum(keep) - 1)[hit]
            ids, word, rank = ids[keep], word[keep], rank[keep]
            touched = np.zeros(len(ids), bool)
            touched[hit] = touched[np.maximum(hit - 1, 0)] = True
            again = np.flatnonzero(touched)
            pair = np.minimum(again + 1, len(ids) - 1)
            rank[again] = np.where((pair > again) & (word[pair] == word[again]), self._rank(ids[again], ids[pair]), _NONE)
        word, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        flat, cuts = ids[order].astype("<u4").tobytes(), np.r_[0, np.cumsum(np.bincount(word, minlength=len(words)))] * 4
        return [flat[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def words_of(self, piece: str) -> list[str] | None:
        """Words of a piece of text; None if only the library can tell."""
        if self.lower:
            if not piece.isascii() and max(piece) >= _OTHER_SCRIPT:
                return None
            piece = piece.lower()
        if piece[-1:] in _ENDINGS and piece[:-1].removeprefix(self.space).isalpha():
            return [piece[:-1], piece[-1]]
        if self.specials and any(s in piece for s in self.specials):
            return None
        return self.pattern.findall(piece)

    def _is_word(self, piece: str) -> bool:
        if self.lower:
            return piece.isalpha() and piece.islower() and (piece.isascii() or max(piece) < _OTHER_SCRIPT)
        return piece.removeprefix(" ").isalpha()

    def encode_pieces(self, pieces: list[str], lexicon=None) -> dict[str, bytes]:
        """Ids of each distinct piece and of its words; words that ``lexicon`` knows aren't merged again."""
        split = {p: self.words_of(p) for p in pieces if not self._is_word(p)}
        distinct = list(set(pieces).difference(split).union(*[words for words in split.values() if words is not None]))
        known = lexicon.lookup(distinct) if lexicon is not None else {}
        unseen = [w for w in distinct if w not in known] if known else distinct
        known.update(zip(unseen, self.merge_words(unseen)))
        get = known.__getitem__
        joined = [(p, self._whole(p) if words is None else b"".join(map(get, words))) for p, words in split.items()]
        known.update(joined)
        return known

    def _whole(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_stream(self, batches: Iterable[list[str]], lexicon=None, remembered: int = 400_000) -> Iterator[list[bytes]]:
        """Ids of each text, batch by batch; up to ``remembered`` pieces stay known between batches."""
        memory: dict[str, bytes] = {}
        for texts in batches:
            if len(memory) > remembered:
                memory.clear()
            yield self.encode_batch(texts, lexicon, memory)

    def encode_batch(self, texts: list[str], lexicon=None, memory: dict[str, bytes] | None = None) -> list[bytes]:
        """Ids of each text.  ``memory`` keeps pieces between batches; its owner bounds it."""
        known = {} if memory is None else memory
        split = [self._pieces(t) for t in texts]
        unseen = set().union(*[pieces for pieces in split if pieces is not None]).difference(known)
        known.update(self.encode_pieces(list(unseen), lexicon))
        get = known.__getitem__
        return [self._whole(t) if pieces is None else b"".join(map(get, pieces)) for t, pieces in zip(texts, split)]

    def _pieces(self, text: str) -> list[str] | None:
        """Pieces that encode on their own: cut where white space that starts with a space begins.  None if the text has to be encoded whole."""
        if self.spaceless:
            if self.lower and (text.isascii() or max(text) < _OTHER_SCRIPT):
                small = text.lower()  # fewer distinct pieces
                # In capitals a special token's name is plain text, which only the library tells apart.
                text = text if any(s in small for s in self.specials) else small
            return text.replace("\n", " ").split(" ")
        if "\0" in text:
            return None
        marked = text.replace(" ", "\0 ")
        if "  " in text or "\n " in text:  # indented lines; the split pattern looks at a whole run of white space
            marked = marked.replace(" \0", " ").replace("\n\0", "\n")
        if _RARE_SPACE.search(text):
            marked = _INNER_CUT.sub("", marked)
        return marked.split("\0")

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


#: Normal forms and small letters beyond the Latin blocks are left to the library.
_OTHER_SCRIPT = "\u0250"
_ENDINGS = frozenset(".,!?:;")
_RARE_SPACES = "\t\x0b-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RARE_SPACE = re.compile(f"[{_RARE_SPACES}]")
#: A cut between a rare space and a space.
_INNER_CUT = re.compile(f"(?<=[{_RARE_SPACES}])\0")


@lru_cache(maxsize=2)
def encoder(path: str) -> BytePairEncoder:
    """The process's encoder for a vocabulary file."""
    return BytePairEncoder(path)
