"""The printable letters that byte-level vocabularies write bytes with."""

from __future__ import annotations


def letter_table() -> dict[int, int]:
    """Code point for each byte: printable Latin-1 characters stand for themselves, the rest follow from 256 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {b: b for b in own} | {b: 256 + i for i, b in enumerate(others)}


LETTERS = letter_table()


def to_letters(data: bytes) -> str:
    return data.decode("latin-1").translate(LETTERS)
