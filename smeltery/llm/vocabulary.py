"""Load a byte-level BPE tokenizer file into arrays and pre-tokenize texts with it."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Regex, Tokenizer, pre_tokenizers

from smeltery.llm.arrays import Ragged, lengths_to_offsets
from smeltery.llm.words import byte_class

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Each distinct word in a block is tokenized only once, so large blocks are more efficient.
# Processing a block takes about twelve times its size in memory.
TOKENIZER_BLOCK_BYTES = 2**22

# Default ByteLevel pre-tokenizer pattern, used when the file does not specify one.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Pattern and normalizers for tokenizers that drop whitespace and use an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Lookup table of the bytes that can end a UTF-8 encoded whitespace character.
_IS_WHITESPACE_END_BYTE = np.frombuffer(
    byte_class(rb"[\x09-\x0D\x20\x80-\x8A\x9F\xA0\xA8\xA9\xAF]"), bool
)
# This byte never occurs in UTF-8, so it distinguishes a special token from identical plain text.
_SPECIAL_TOKEN_MARKER = b"\xff"


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file under ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def byte_level_alphabet() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary."""
    fallback_code_points = iter(range(256, 512))
    printable_flags = (chr(byte).isprintable() and byte != 32 for byte in range(256))
    return [
        chr(byte if is_printable else next(fallback_code_points))
        for byte, is_printable in enumerate(printable_flags)
    ]


@dataclass(frozen=True)
class PreTokens:
    """A pre-tokenized block, with words and pre-tokens deduplicated so each is encoded once."""

    words_of_texts: Ragged
    pre_tokens_of_words: Ragged
    symbols_of_pre_tokens: Ragged


class Vocabulary:
    """Tokens and merges loaded from a ``tokenizers`` JSON file.

    Two byte-level BPE variants are supported: the standard one that preserves whitespace, and one
    that lowercases, drops whitespace and uses an end-of-word suffix. Other files are rejected.
    """

    def __init__(self, path: str | None = None):
        tokenizer_json = Path(path or default_tokenizer_path()).read_text(
            encoding="utf-8"
        )
        tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer.to_str())
        pattern = _get_pretokenizer_pattern(spec)
        model = spec["model"]
        vocab = model["vocab"]
        alphabet = byte_level_alphabet()

        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.word_end = model["end_of_word_suffix"] or ""
        self.decodes_bytes = spec["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (vocab | self.special_ids).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        # Token id of each byte within a pre-token (row 0) and at the end of one (row 1).
        self.byte_ids = np.array(
            [
                [vocab[char + suffix] for char in alphabet]
                for suffix in ("", self.word_end)
            ],
            np.int32,
        )
        # One (left, right, merged) row per merge, in rank order.
        merges = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in model["merges"]
        ]
        self.merges = np.array(merges, np.int32).reshape(-1, 3)

        self._normalizer = tokenizer.normalizer
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self._pattern = regex.compile(pattern)
        specials_longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, specials_longest_first)) or '(?!)'})"
        )

    def pre_tokenize(self, texts: pa.Array) -> PreTokens:
        words, word_offsets = _split_before_spaces(Ragged.of_bytes(texts))
        words, word_indices = words.distinct()
        all_pre_tokens, counts = [], []
        for word in words.to_binary().to_pylist():
            word_pre_tokens = self._split(word.decode(errors="replace"))
            all_pre_tokens += word_pre_tokens
            counts.append(len(word_pre_tokens))
        pre_tokens, pre_token_indices = Ragged.of_bytes(
            pa.array(all_pre_tokens, pa.large_binary())
        ).distinct()
        return PreTokens(
            Ragged(word_indices, word_offsets),
            Ragged(pre_token_indices, lengths_to_offsets(np.array(counts, np.int64))),
            self._symbols(pre_tokens),
        )

    def _split(self, word: str) -> list[str | bytes]:
        """Split a word into pre-tokens. Special tokens are matched first, before normalization."""
        if not self._specials.search(word):
            return self._split_ordinary(word)
        pre_tokens = []
        for index, part in enumerate(self._specials.split(word)):
            pre_tokens += (
                [_SPECIAL_TOKEN_MARKER + part.encode()]
                if index % 2
                else self._split_ordinary(part)
            )
        return pre_tokens

    def _split_ordinary(self, text: str) -> list[str]:
        # The Latin blocks are stable across Unicode versions. For other characters, defer to
        # the tokenizers library, whose output depends on its own Unicode tables.
        if max(text, default="") < "\u0250":
            return self._pattern.findall(
                text if self._normalizer is None else text.lower()
            )
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [pre_token for pre_token, _ in self._splitter.pre_tokenize_str(text)]

    def _symbols(self, pre_tokens: Ragged) -> Ragged:
        """Return the initial BPE symbols: one id per byte, or a single id for a special token."""
        data = pre_tokens.values
        offsets = pre_tokens.offsets
        symbols = self.byte_ids[0][data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self.byte_ids[1][data[last_indices]]
        for row in np.flatnonzero(data[offsets[:-1]] == _SPECIAL_TOKEN_MARKER[0]):
            symbols[offsets[row] : last_indices[row]] = -1
            symbols[last_indices[row]] = self.special_ids[
                pre_tokens.row(row)[1:].tobytes().decode()
            ]
        return Ragged(symbols, offsets).where(symbols >= 0)


def _split_before_spaces(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the words, including leading whitespace, and each text's offset into those words.

    No pre-token extends from a non-whitespace character into a space, so splitting here does not
    affect tokenization.
    """
    before_spaces = np.flatnonzero(texts.values[1:] == 32)
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[
        before_spaces[~_IS_WHITESPACE_END_BYTE[texts.values[before_spaces]]] + 1
    ] = True
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(texts.values, boundaries), np.searchsorted(boundaries, texts.offsets)


def _get_pretokenizer_pattern(spec: dict) -> str:
    """The pattern that finds pre-tokens, if the file is of a supported kind."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *leading_steps, last_step = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and not any(
            any(map(t.get, unsupported_flags)) or " " in t["content"]
            for t in spec["added_tokens"]
        )
        and (last_step.get("type"), last_step.get("add_prefix_space"))
        == ("ByteLevel", False)
        and (spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel")
    ):
        if not leading_steps and last_step["use_regex"] and spec["normalizer"] is None:
            return _BYTE_LEVEL_PATTERN
        word_split_step = {"type": "Split", "pattern": {"Regex": _WORD_PATTERN}}
        if (
            leading_steps == [word_split_step | {"behavior": "Removed", "invert": True}]
            and not last_step["use_regex"]
            and (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        ):
            return _WORD_PATTERN
    raise ValueError("the tokenizer file is not of a supported kind of byte-level BPE")
