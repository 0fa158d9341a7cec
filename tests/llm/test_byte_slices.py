"""Where byte-level BPE cuts texts, against the regular expression that defines the slices."""

import random

import numpy as np
import regex

from bytefam.llm import byte_bpe

SLICES = regex.compile(r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def cut(texts):
    encoded = [text.encode() for text in texts]
    offsets = np.cumsum([0, *map(len, encoded)])
    cuts = byte_bpe.split_texts(np.frombuffer(b"".join(encoded), np.uint8), offsets).tolist()
    whole = b"".join(encoded)
    return [whole[a:b].decode() for a, b in zip(cuts, cuts[1:], strict=False)]


def test_slices_are_those_of_the_regular_expression():
    # Made-up texts, full of apostrophes, white space and empty texts.
    pick = random.Random(4)
    for _ in range(2000):
        texts = ["".join(pick.choices("''''stmdrevlx  \n A1.é中", k=pick.randrange(14))) for _ in range(4)]
        texts.append("'s" * pick.randrange(20))
        assert cut(texts) == [piece for text in texts for piece in SLICES.findall(text)]


def test_only_contractions_depend_on_what_stands_before_them():
    depends = np.flatnonzero(byte_bpe.DEPENDS[: byte_bpe.BEGIN + 1]).tolist()
    assert depends == [byte_bpe.TAKE1, byte_bpe.TAKE2, byte_bpe.HELD]
