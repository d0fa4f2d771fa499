"""Cutting text for byte-level byte-pair tokenizers.

Such a tokenizer first cuts text into pretokens (a word with the space before
it, a number, a run of signs, white space) and merges bytes only within one.
A single space between two visible characters therefore always starts a new
pretoken, and text can be cut there without changing its tokens.
"""

from __future__ import annotations

import json
import re

import regex

# The published split pattern of byte-level byte-pair vocabularies.
PRETOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_BESIDE_SPACE = re.compile(r" (?:\s|(?<=\s ))")
_BETWEEN_WORDS = re.compile(r" (?<=\S )(?=\S)")


def words(text: str) -> list[str]:
    """Cut at single spaces; every part but the first had a space before it."""
    if _BESIDE_SPACE.search(text):
        return _BETWEEN_WORDS.split(text)
    return text.split(" ")


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others take the code
    points from 256 upwards in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def read_model(path: str) -> dict:
    """The tokenizer file; raises ValueError if it isn't plain byte-level BPE."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    pre, model = spec.get("pre_tokenizer") or {}, spec["model"]
    plain = (model["type"] == "BPE" and pre.get("type") == "ByteLevel"
             and pre.get("use_regex", True) and not pre.get("add_prefix_space")
             and not spec.get("normalizer") and not model.get("ignore_merges"))
    odd = [t for t in spec.get("added_tokens", ())
           if t["single_word"] or t["lstrip"] or t["rstrip"]]
    if not plain or odd:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spec


def special_pattern(spec: dict) -> re.Pattern | None:
    """Matches the added tokens that are cut out of a text before anything else."""
    names = sorted((t["content"] for t in spec.get("added_tokens", ())), key=len, reverse=True)
    return re.compile("|".join(map(re.escape, names))) if names else None
