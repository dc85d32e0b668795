"""Token ids of whole texts from a tokenizer file, encoded a batch at a time."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from .words import text_bytes

_BYTES = np.arange(256)
_ASCII_SIGN = (_BYTES > 0x20) & (_BYTES < 0x7F)
_LEADS_LETTER = (_BYTES >= 0xC3) & (_BYTES <= 0xDF)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The file's path in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _letter_or_sign(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Whether characters that end in these bytes are surely visible: ASCII signs, two-byte letters."""
    return _ASCII_SIGN[last] | ((last >= 0x80) & _LEADS_LETTER[before])


class Encoder:
    """Encodes texts as the tokenizer would one by one, without special tokens.

    For byte-level tokenizers that split at word boundaries: there, a space after a visible character
    always begins a new unit.  Texts are cut at such spaces, each distinct piece is encoded once and
    remembered, and the ids are put together again - the same ids, several times faster.  Once more
    than ``remember`` pieces are held, those met in one batch only are forgotten.  A special token's
    string in a text is ordinary text.
    """

    def __init__(self, path: str, remember: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocab = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self.token_bytes[list(vocab.values())] = list(map(len, vocab))  # one character stands for each byte
        self.remember = remember
        self.known: dict[bytes, int] = {}
        self.ids, self.begins, self.sizes, self.uses = (np.zeros(0, t) for t in ("u4", "i8", "i8", "i4"))

    def _gather(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these entries one behind the other, and where each entry's end."""
        counts = self.sizes[entries]
        ends = np.cumsum(counts)
        return self.ids[np.repeat(self.begins[entries] - ends + counts, counts) + np.arange(ends[-1])], ends

    def _forget(self) -> None:
        """Keep the pieces met in several batches, unless they alone fill half of the memory."""
        keep = np.flatnonzero(self.uses > 1)
        if not 0 < len(keep) <= self.remember // 2:
            keep = keep[:0]
        names = list(self.known)
        self.known = {names[k]: n for n, k in enumerate(keep)}
        ids, ends = self._gather(keep) if len(keep) else (self.ids[:0], self.begins[:0])
        self.sizes = self.sizes[keep]
        self.ids, self.begins, self.uses = ids, ends - self.sizes, np.ones(len(keep), np.int32)

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode new pieces: those that start and end like a word in one go, each other one by itself."""
        first = np.fromiter((p[0] for p in pieces), np.uint8, len(pieces))
        last = np.fromiter((p[-1] for p in pieces), np.uint8, len(pieces))
        before = np.fromiter((p[-2] if len(p) > 1 else 0 for p in pieces), np.uint8, len(pieces))
        joins = (first == 0x20) & _letter_or_sign(last, before)
        run = [pieces[k] for k in np.flatnonzero(joins)]
        alone = [pieces[k] for k in np.flatnonzero(~joins)]
        texts = [b"".join(run).decode(), *(p.decode() for p in alone)]
        ids = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids[0]]), np.cumsum([len(p) for p in run])) + 1 \
            if run else np.zeros(0, np.int64)
        sizes = np.concatenate([np.diff(ends, prepend=0), [len(i) for i in ids[1:]]]).astype(np.int64)
        self.known.update(zip(run + alone, range(len(self.sizes), len(self.sizes) + len(pieces))))
        self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.uses = np.concatenate([self.uses, np.zeros(len(sizes), np.int32)])
        self.ids = np.concatenate([self.ids, *ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids together and the index at which each text's begin (null counts as empty)."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        cut = data == 0x20
        cut[1:] &= _letter_or_sign(data[:-1], np.append(np.uint8(0), data[:-2]))
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        places = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.binary(), len(places), [
            None, pa.py_buffer(np.append(places, len(data)).astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) > self.remember:
            self._forget()
        if new := [p for p in distinct if p not in self.known]:
            self._learn(new)
        entry = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        self.uses[entry] += 1
        ids, ends = self._gather(entry[pieces.indices.to_numpy()])
        return ids, np.append(0, ends)[np.searchsorted(places, offsets)]
