"""Byte-level BPE vocabularies, read from a tokenizer's JSON file."""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in byte-level vocabularies, as sign to byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """A fast encoder with the ids of the tokenizer file at ``path``, whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        said = json.load(file)
    signs = byte_signs()
    special = {token["content"]: token["id"] for token in said["added_tokens"]}
    ranks = {bytes(signs[c] for c in token): i for token, i in said["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
