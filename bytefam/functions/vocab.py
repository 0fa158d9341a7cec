"""The byte vocabulary: the 256 tokens a hex dump can hold for a readable byte."""

from __future__ import annotations

N_BYTES = 256

# Upper-case two-digit hex for byte values 0..255; position equals byte value.
VOCAB: list[str] = [f"{b:02X}" for b in range(N_BYTES)]

# What a dump holds in place of a byte it could not read.
UNREADABLE = "??"
