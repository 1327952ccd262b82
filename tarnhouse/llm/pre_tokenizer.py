"""Normalise and pre-tokenize text according to a Hugging Face `tokenizers` config file.

The library tracks the original offset of every character, which makes it several times slower than plain regular
expressions. It is therefore used only as a fallback for texts where its Unicode tables might differ from Python's.
"""

import json
import unicodedata
from collections.abc import Callable
from functools import partial

import regex
import tokenizers

# Default split pattern of the byte-level pre-tokenizer, used unless the config defines its own.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class PreTokenizer:
    """Applies a tokenizer config's added tokens, normaliser and pre-tokenizer. Raises `ValueError` if unsupported."""

    def __init__(self, spec: dict) -> None:
        if any(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ):
            raise ValueError("added tokens must match exactly as they are spelled")
        added_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._added = regex.compile(
            f"({'|'.join(map(regex.escape, added_tokens)) or '(?!)'})"
        )
        self._normalisers = [
            _build_normaliser(step)
            for step in _get_steps(spec["normalizer"], "normalizers")
        ]
        self._pattern = regex.compile(
            _get_split_pattern(_get_steps(spec["pre_tokenizer"], "pretokenizers"))
        )
        spec_without_vocab = spec | {
            "model": spec["model"] | {"vocab": {}, "merges": []}
        }
        self._library = tokenizers.Tokenizer.from_str(json.dumps(spec_without_vocab))

    def split(self, text: str) -> list[str]:
        """Split text into pre-tokens. Each added token becomes a single pre-token and is not normalised."""
        pre_tokens = []
        for index, part in enumerate(self._added.split(text)):
            pre_tokens += [part] if index % 2 else self._split_ordinary(part)
        return pre_tokens

    def _split_ordinary(self, text: str) -> list[str]:
        is_printable = (
            text.replace("\n", "").isprintable() or "".join(text.split()).isprintable()
        )
        if is_printable and unicodedata.is_normalized("NFC", text):
            for normalise in self._normalisers:
                text = normalise(text)
            return self._pattern.findall(text, concurrent=False)
        if self._library.normalizer:
            text = self._library.normalizer.normalize_str(text)
        return [
            text[start:end]
            for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]


def _get_steps(section: dict | None, steps_key: str) -> list[dict]:
    return section.get(steps_key, [section]) if section else []


def _build_normaliser(step: dict) -> Callable[[str], str]:
    """Build the function for a normaliser step, assuming its input is already in NFC."""
    match step:
        case {"type": "NFC"}:
            return str
        case {"type": "Lowercase"}:
            # The library lowercases each character independently, so it does not apply the Greek final sigma rule.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(
                regex.compile(r"\s(?:\s+|(?<! ))").sub, " ", concurrent=False
            )
    raise ValueError(f"the normaliser {step} is not supported")


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"the pre-tokenizer {steps} is not supported")
