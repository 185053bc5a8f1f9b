"""Token ids of whole texts with a public word-level BPE tokenizer.

The tokenizer drops white space and never joins characters across it, so a
text's ids are the ids of its white-space separated chunks in order.  Each
chunk is encoded by the tokenizers library once and remembered.
"""

from __future__ import annotations

import functools
import itertools
import os
import string
from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer

from stratum.llm.text import LOWER, Remembered, distinct, find_words

WORD_TOKENIZER = "word_bpe_49k.json"


MARKS = string.punctuation.replace("'", "")
GROUP = 2**18  # bytes encoded together
KNOWN = 1_500_000  # chunks remembered, at most (60 MB)

# Byte-level vocabularies write each byte as one visible character: visible
# Latin-1 characters stand for themselves, the other bytes follow from 256 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
HIDDEN = [byte for byte in range(256) if byte not in VISIBLE]
BYTE_LETTERS = {byte: 256 + place for place, byte in enumerate(HIDDEN)}


def as_byte_letters(text: str) -> str:
    return text.encode().decode("latin-1").translate(BYTE_LETTERS)


def tokenizer_path(folder: str | None = None) -> str:
    """Path of the tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


class TextEncoder:
    """Encodes UTF-8 texts to little-endian ids of the smallest fitting width.

    Known chunks are kept as sorted hashes with the place of their ids in one
    long array, so a megabyte of text is looked up at once.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        model = tokenizer.model
        self.dtype = np.dtype("<u2" if tokenizer.get_vocab_size() <= 2**16 else "<u4")

        def encode(text: str) -> list[int]:
            head = text.rstrip(MARKS)
            if head != text and head[-1:].isalpha() and "<|" not in text:
                # Marks after a letter are a word of their own to the tokenizer,
                # unless they end the name of a special token.
                return self.words[head] + self.words[text[len(head) :]]
            if text.isalpha() and text.islower() and max(text) < "\u0250":
                # Lower-case Latin words need none of the tokenizer's own preparation.
                return [token.id for token in model.tokenize(as_byte_letters(text))]
            return tokenizer.encode(text, add_special_tokens=False).ids

        self.words = Remembered(encode, 100_000)
        self.forget()

    def forget(self) -> None:
        self.hashes = np.empty(0, np.uint64)
        self.starts = self.sizes = np.empty(0, np.int64)
        self.ids = np.empty(0, self.dtype)

    def learn(self, hashes: np.ndarray, chunks: list[bytes]) -> None:
        """Encode chunks that are not known yet."""
        new = [self.words[chunk.decode("utf-8", "replace")] for chunk in chunks]
        sizes = np.fromiter(map(len, new), np.int64, len(new))
        ids = np.fromiter(itertools.chain.from_iterable(new), self.dtype, int(sizes.sum()))
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.starts = np.insert(self.starts, place, starts)
        self.sizes = np.insert(self.sizes, place, sizes)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        group, size = [], 0
        for number, text in enumerate(texts, 1):
            # Case makes no difference except in the names of special tokens.
            group.append(text if b"<|" in text else text.translate(LOWER))
            size += len(text)
            if size >= GROUP or number == len(texts):
                yield from self.encode_group(group)
                group, size = [], 0

    def encode_group(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        joined = b" ".join([b"", *texts, b""])
        hashes, begins, ends = find_words(np.frombuffer(joined, np.uint8))
        kinds = distinct(hashes)
        which = np.searchsorted(kinds, hashes)
        if len(self.hashes) + len(kinds) > KNOWN:
            self.forget()
        new = ~self.knows(kinds)
        if new.any():
            example = np.empty(len(kinds), np.int64)
            example[which] = np.arange(len(hashes))
            some = example[new]
            chunks = [joined[a:b] for a, b in zip(begins[some].tolist(), ends[some].tolist())]
            self.learn(kinds[new], chunks)
        row = np.searchsorted(self.hashes, kinds)[which]
        counts = self.sizes[row]
        after = np.cumsum(counts)
        shift = np.repeat(self.starts[row] - after + counts, counts)
        out = self.ids[np.arange(len(shift)) + shift]
        words = np.searchsorted(begins, np.cumsum([0, *(len(t) + 1 for t in texts)]))
        cuts = np.concatenate(([0], after))[words]
        return (out[a:b] for a, b in itertools.pairwise(cuts.tolist()))

    def knows(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), bool)
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.hashes[place] == hashes


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process, shared by its tasks."""
    return TextEncoder(path)
