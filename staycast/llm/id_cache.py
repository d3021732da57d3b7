"""A per-worker cache of encoded pre-tokens with vectorised batch lookups."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staycast.llm.batches import Texts
from staycast.llm.words import hash_ranges

MAX_CACHED_PRE_TOKENS = 2**20
MAX_CACHED_BYTES = 64

# Average allocation per entry: (pre-token bytes, token id bytes) and hash table slots.
_BYTES_PER_ENTRY = (12, 16)
_SLOTS_PER_ENTRY = 3


class TokenIdCache:
    """A hash table mapping pre-tokens to packed token ids, backed by flat arrays totalling ``56 * capacity`` bytes.

    Each pre-token has two candidate slots, and each slot stores an entry index. Free slots point to entry 0, the empty
    pre-token. Lookups compare the pre-token bytes, so hash collisions cost time but never return incorrect ids.
    """

    def __init__(self, capacity: int = MAX_CACHED_PRE_TOKENS):
        self._slots = np.zeros(_SLOTS_PER_ENTRY * capacity, np.int32)
        self._pre_tokens, self._ids = (
            Texts(np.zeros(size * capacity, np.uint8), np.zeros(capacity + 1, np.int64))
            for size in _BYTES_PER_ENTRY
        )
        self._n_entries = 1

    def find(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the packed ids for each pre-token, or null on a cache miss."""
        entries = np.full(len(pre_tokens), -1)
        missing = np.arange(len(pre_tokens))
        for slots in self._choices(Texts.of(pre_tokens)):
            candidates = self._slots[slots[missing]]
            is_hit = pc.equal(
                self._filled(self._pre_tokens).take(candidates),
                pre_tokens.take(missing),
            )
            is_hit = is_hit.to_numpy(zero_copy_only=False)
            entries[missing[is_hit]] = candidates[is_hit]
            missing = missing[~is_hit]
        return self._filled(self._ids).take(pa.array(entries, mask=entries < 0))

    def add(self, pre_tokens: pa.Array, ids: pa.Array) -> None:
        """Cache as many pre-tokens as fit, skipping those longer than ``MAX_CACHED_BYTES``."""
        is_cacheable = pc.less_equal(pc.binary_length(pre_tokens), MAX_CACHED_BYTES)
        pre_tokens = Texts.of(pre_tokens.filter(is_cacheable))
        ids = Texts.of(ids.filter(is_cacheable))
        inserts = [(self._pre_tokens, pre_tokens), (self._ids, ids)]
        if self._n_fitting(inserts) < is_cacheable.true_count:
            # Evict the newer half, since frequent pre-tokens tend to be cached early.
            self._n_entries = max(1, self._n_entries // 2)
            self._slots[self._slots >= self._n_entries] = 0

        start = self._n_entries
        n_new = self._n_fitting(inserts)
        for buffer, values in inserts:
            bounds = buffer.bounds[start] + values.bounds[: n_new + 1]
            buffer.data[bounds[0] : bounds[-1]] = values.data[: values.bounds[n_new]]
            buffer.bounds[start : start + n_new + 1] = bounds
        primary, secondary = self._choices(pre_tokens)[:, :n_new]
        self._slots[np.where(self._slots[primary] == 0, primary, secondary)] = (
            np.arange(start, start + n_new)
        )
        self._n_entries += n_new

    def _choices(self, pre_tokens: Texts) -> np.ndarray:
        """Return the two candidate slots for each pre-token, one from each half of its hash."""
        hashes = hash_ranges(
            pre_tokens.data, pre_tokens.bounds[:-1], pre_tokens.bounds[1:]
        )
        return hashes.view(np.uint32).reshape(-1, 2).T % len(self._slots)

    def _filled(self, buffer: Texts) -> pa.Array:
        return Texts(buffer.data, buffer.bounds[: self._n_entries + 1]).to_arrow()

    def _n_fitting(self, inserts: Sequence[tuple[Texts, Texts]]) -> int:
        """Return the number of new entries that fit in both buffers."""
        free_entries = len(self._ids.bounds) - 1 - self._n_entries
        buffer_limits = (
            np.searchsorted(
                values.bounds,
                len(buffer.data) - buffer.bounds[self._n_entries],
                "right",
            )
            - 1
            for buffer, values in inserts
        )
        return int(min(free_entries, *buffer_limits))
