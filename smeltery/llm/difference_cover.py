"""Vectorised suffix array construction with the DC3 (difference cover modulo 3) algorithm.

See Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction", 2006.
"""

import numpy as np

from smeltery.llm.arrays import mark_run_starts

# Up to this length, a triple of ranks fits in a 64-bit integer at every recursion depth.
MAX_SYMBOLS = 3_000_000


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. Symbols must be in ``[1, 2 ** 21)``."""
    size = len(text)
    if size > MAX_SYMBOLS:
        raise ValueError(f"cannot sort more than {MAX_SYMBOLS} suffixes at once")
    if size < 2:
        return np.arange(size)
    base = int(text.max()) + 1
    symbols = np.concatenate([text, np.zeros(3, np.int64)])
    pairs = symbols[:-1] * base + symbols[1:]

    # Sort the sample triples. If needed, an all-padding triple terminates the sample's first half.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = pairs[sample] * base + symbols[sample + 2]
    order = np.argsort(triples)

    # Break ties between triples by recursing on the string of their ranks.
    is_run_start = mark_run_starts(triples[order])
    if not is_run_start.all():
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = np.cumsum(is_run_start)
        order = suffix_array(triple_ranks)
    sorted_sample = sample[order][size % 3 == 1 :]
    ranks = np.zeros(size + 2, np.int64)
    ranks[sorted_sample] = np.arange(1, len(sorted_sample) + 1)

    def one_symbol_key(starts: np.ndarray) -> np.ndarray:
        return symbols[starts] * (len(sorted_sample) + 1) + ranks[starts + 1]

    def two_symbol_key(starts: np.ndarray) -> np.ndarray:
        return pairs[starts] * (len(sorted_sample) + 1) + ranks[starts + 2]

    # Merge in the non-sample suffixes. Each comparison reaches two sample ranks within two symbols.
    non_sample = 3 * np.argsort(one_symbol_key(np.arange(0, size, 3)))
    is_mod1 = sorted_sample % 3 == 1
    merge_positions = (
        np.arange(len(non_sample))
        + np.searchsorted(
            one_symbol_key(sorted_sample[is_mod1]), one_symbol_key(non_sample)
        )
        + np.searchsorted(
            two_symbol_key(sorted_sample[~is_mod1]), two_symbol_key(non_sample)
        )
    )
    merged = np.full(size, -1)
    merged[merge_positions] = non_sample
    merged[merged < 0] = sorted_sample
    return merged
