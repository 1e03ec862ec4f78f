"""Executor-side routines for tokenization, bigram keys and interpolated Kneser-Ney probabilities."""

import numpy as np
import pyarrow as pa

from tallylake.llm.arrays import ASCII_WHITESPACE, token_hashes
from tallylake.llm.packed import sum_by_key

# Lookups return zero for a missing key, so zero is the id of all out-of-vocabulary tokens.
UNKNOWN, BOUNDARY, FIRST_WORD = range(3)
DISCOUNT = 0.75

# A token is a run of letters, digits and non-ASCII characters, or a run of punctuation.
_BYTE_CLASSES = np.array(
    [1 if byte > 0x7F or chr(byte).isalnum() else 2 for byte in range(256)], np.uint8
)
_BYTE_CLASSES[ASCII_WHITESPACE] = 0

_ID_BITS = 32


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize ``texts`` with A-Z lower-cased, and return the 64-bit token hashes and each text's offset into them."""
    hashes, _, offsets = token_hashes(texts, _BYTE_CLASSES)
    return hashes.view(np.int64), offsets


def assign_word_ids(counts: np.ndarray, shard: int, n_shards: int) -> np.ndarray:
    """Assign ids to one shard's words such that ``id % n_shards == shard``. More frequent words get smaller ids."""
    if (FIRST_WORD + len(counts)) * n_shards > 1 << _ID_BITS:
        raise OverflowError(f"The vocabulary needs ids of more than {_ID_BITS} bits")
    return (FIRST_WORD + (-counts).argsort(kind="stable").argsort()) * n_shards + shard


def bigram_keys(ids: np.ndarray) -> np.ndarray:
    """Pack each pair of consecutive token ids into a single key."""
    return ids[:-1] << _ID_BITS | ids[1:]


def compute_marginals(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Aggregate distinct bigrams into token ids, context totals, distinct successor and distinct predecessor counts.

    ``counts`` has one row per model, as does each of the three marginals.
    """
    context, token = _unpack_bigram_keys(keys)
    seen = (counts > 0).astype(np.int64)
    left = sum_by_key([np.vstack([context, counts, seen])])
    right = sum_by_key([np.vstack([token, seen])])
    return sum_by_key(
        [
            np.pad(left, ((0, len(counts)), (0, 0))),
            np.insert(right, [1] * 2 * len(counts), 0, axis=0),
        ]
    )


def compute_token_losses(
    marginals: np.ndarray,
    indices: np.ndarray,
    counts: np.ndarray,
    n_bigrams: int,
    n_words: int,
) -> np.ndarray:
    """Return the negative log-likelihood, in bits, of each token except the first.

    ``indices`` locates each token in ``marginals``, and ``counts`` holds the model's count for each consecutive pair.
    The model has ``n_bigrams`` distinct bigrams and a vocabulary of size ``n_words``.
    """
    context, token = indices[:-1], indices[1:]
    totals, n_successors, n_predecessors = marginals
    continuation = (n_predecessors + 1) / (n_bigrams + n_words)
    scale = 1 / np.maximum(totals, 1)
    backoff_weight = np.where(totals > 0, DISCOUNT * n_successors * scale, 1)
    return -np.log2(
        np.maximum(counts - DISCOUNT, 0) * scale[context]
        + backoff_weight[context] * continuation[token]
    )


def _unpack_bigram_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = (1 << _ID_BITS) - 1
    return keys >> _ID_BITS & mask, keys & mask
