"""Load a pretrained byte-level BPE vocabulary and encode individual words."""

from __future__ import annotations

import hashlib
import os
from base64 import b64decode
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex used by the published 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The vocabulary is broadcast to every executor, so larger files are rejected.
MAX_FILE_BYTES = 32 << 20


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge ranks, which are also the token ids. `version` changes whenever the content does."""

    version: str
    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, path: str | Path | None = None, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Read a local file of base64 tokens and ranks, by default from `$TOKENIZER_DIR`."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary.")
        content = path.read_bytes()
        fields = content.split()
        ranks = dict(
            zip(map(b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        digest = hashlib.sha256(content + pattern.encode()).hexdigest()
        return cls(f"{path.stem}@{digest[:12]}", ranks, pattern)

    def encode_word(self, word: bytes) -> list[int]:
        """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

        A heap keeps this O(n log n), since a "word" may be an entire text without spaces.
        """
        get_rank, n_bytes = self.ranks.get, len(word)
        if (token_id := get_rank(word)) is not None:
            return [token_id]
        # Segments are indexed by start offset. An end of 0 marks one merged into its predecessor.
        ends = list(range(1, n_bytes + 1))
        prev_starts = list(range(-1, n_bytes))
        merge_heap = [
            (rank, start, start + 2)
            for start in range(n_bytes - 1)
            if (rank := get_rank(word[start : start + 2])) is not None
        ]
        heapify(merge_heap)
        while merge_heap:
            _, start, end = heappop(merge_heap)
            middle = ends[start]
            if not 0 < middle < end or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
                heappush(merge_heap, (rank, prev_starts[start], end))
            if (
                end < n_bytes
                and (rank := get_rank(word[start : ends[end]])) is not None
            ):
                heappush(merge_heap, (rank, start, ends[end]))
        return [self.ranks[word[start:end]] for start, end in enumerate(ends) if end]
