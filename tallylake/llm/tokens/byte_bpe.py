"""A byte-level BPE tokenizer file, and the places at which its tokens do not depend on the text around them."""

import json
import re
import string
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The ByteLevel pre-tokenizer's split pattern. A token never spans two pre-tokens.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPACES = " \t\r\n"
_PUNCTUATION = string.punctuation + "、。！，：；？"

# Tokenizer files store these bytes as their Latin-1 characters, and map the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class ByteLevelBpe:
    """A byte-level BPE encoder that matches the output of ``tokenizers`` for the same tokenizer file.

    Special tokens in the text are encoded as single tokens, and none are added. Merges are applied by
    ``tiktoken``, which produces the same tokens in under half the time. Tokenizer files that would
    break this equivalence, or the guarantee in ``stable_boundaries``, are rejected.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        if not _is_plain_byte_bpe(config):
            raise ValueError(
                "Only a byte-level BPE with the standard split and no normalizer can be spliced"
            )
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_token_chars = {char for token in self._specials for char in token[1:]}
        whitespace, punctuation = (
            re.escape("".join(sorted(set(x) - special_token_chars)))
            for x in (_SPACES, _PUNCTUATION)
        )
        self._stable = re.compile(
            rf"(?<=\S)(?=[{whitespace}])|(?<=[^\W_])(?=[{punctuation}])"
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of ``text``."""
        try:
            return self._quick.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on about a million consecutive spaces, so fall back to tokenizers.
            return np.array(self._thorough.encode(text, add_special_tokens=False).ids)

    def token_starts(self, text: str) -> np.ndarray:
        """Return the starting byte offset of each token in ``text``."""
        lengths = self._token_lengths[self.encode(text)]
        return lengths.cumsum() - lengths

    def stable_boundaries(self, text: str) -> list[int]:
        """Return byte offsets that are pre-token boundaries regardless of what precedes or follows ``text``.

        No branch of ``PRETOKENIZE_PATTERN`` matches whitespace after non-whitespace, or punctuation after
        a letter or digit, and characters that could split a special token are excluded. The pattern has
        no lookbehind, and uses lookahead only after whitespace. The pre-tokens, and therefore the tokens,
        on either side of such a boundary are the same in every text that contains it.
        """
        return np.cumsum(
            [len(segment.encode()) for segment in self._stable.split(text)[:-1]],
            dtype=int,
        ).tolist()

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        unprintable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        to_latin_1 = dict(enumerate(unprintable, start=0x100))
        vocabulary = json.loads(self._definition)["model"]["vocab"]
        mergeable_tokens = (
            (token, rank)
            for token, rank in vocabulary.items()
            if token not in self._specials
        )
        return {
            token.translate(to_latin_1).encode("latin-1"): rank
            for token, rank in mergeable_tokens
        }

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        token_ids = self._ranks | {
            token.encode(): token_id for token, token_id in self._specials.items()
        }
        return np.bincount(list(token_ids.values()), list(map(len, token_ids))).astype(
            np.int64
        )

    @cached_property
    def _quick(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._specials,
        )

    @cached_property
    def _thorough(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_plain_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    if config.get("normalizer") or model.get("type") != "BPE" or model.get("dropout"):
        return False
    if any(
        token.get(option)
        for token in config["added_tokens"]
        for option in ("lstrip", "rstrip", "single_word")
    ):
        return False
    merged_ids = [
        model["vocab"].get("".join(merge).replace(" ", ""), -1)
        for merge in model["merges"]
    ]
    return -1 not in merged_ids and merged_ids == sorted(set(merged_ids))
