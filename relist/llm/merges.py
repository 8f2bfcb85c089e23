"""Vectorized byte-pair encoding (BPE) of many words, using speculation and verification.

A token sequence is the encoding of its word if and only if every adjacent pair is the encoding of
its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A cheap candidate
tokenization can therefore be verified without replaying the merges.

Symbols are single-byte tokens. Result arrays have the same length as the input symbols, with each
token at its start position and -1 elsewhere.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd

from relist.llm.arrays import owners, concat_ranges, run_offsets

# Words run in lockstep, so longer words are proposed in chunks of this size and merged individually.
LONGEST_IN_STEP = 128


class MergeTable:
    """BPE merge rules in rank order, each mapping a `left` and `right` token to a `merged` token."""

    def __init__(
        self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, n_ids: int
    ) -> None:
        self._left = left
        self._right = right
        self._merged = merged
        self._n_ids = n_ids
        self._never = len(merged)
        ranks = np.arange(len(merged))
        self._made_at = np.full(n_ids, -1)
        self._made_at[merged] = ranks
        is_ordered = np.maximum(self._made_at[left], self._made_at[right]) < ranks
        if not (is_ordered & (self._made_at[merged] == ranks)).all():
            raise ValueError(
                "each token must be made by one merge, after those of its parts"
            )
        self._pairs = pd.Index(left * n_ids + right)
        self._edges, self._edge_tokens = self._trie(
            self._stay_apart(left, right, ranks)
        )

    def _trie(self, reachable: np.ndarray) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of tokens that encode to themselves; return its edges and each edge's token.

        A symbol's id is also its initial node id, and edge e leads to node n_ids + e.
        """
        sequences = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._made_at < 0).tolist()
        }
        edges: dict[int, int] = {}
        terminals: dict[int, int] = {}
        merges = np.column_stack((self._left, self._right, self._merged))
        for left, right, token in merges[reachable].tolist():
            if left in sequences and right in sequences:
                node, *suffix = sequences[token] = sequences[left] + sequences[right]
                for symbol in suffix:
                    node = self._n_ids + edges.setdefault(
                        node * self._n_ids + symbol, len(edges)
                    )
                terminals[node - self._n_ids] = token
        tokens = np.full(len(edges), -1)
        tokens[list(terminals)] = list(terminals.values())
        return pd.Index(np.fromiter(edges, np.int64)), tokens

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode a ragged array of non-empty words into tokens."""
        word_ids = owners(offsets)
        tokens = self.propose(symbols, offsets)
        starts = np.flatnonzero(tokens >= 0)
        pairs = np.flatnonzero(word_ids[starts[:-1]] == word_ids[starts[1:]])
        is_valid = self.compatible(tokens[starts[pairs]], tokens[starts[pairs + 1]])
        failed_words = word_ids[starts[pairs[~is_valid]]]
        failed_words = failed_words[run_offsets(failed_words)[:-1]]

        sizes = np.diff(offsets)[failed_words]
        is_short = sizes <= LONGEST_IN_STEP
        positions = concat_ranges(offsets[failed_words[is_short]], sizes[is_short])
        tokens[positions] = self._merge_in_step(symbols[positions], word_ids[positions])
        for long_word in failed_words[~is_short]:
            span = slice(offsets[long_word], offsets[long_word + 1])
            tokens[span] = self._merge_by_heap(symbols[span].tolist())
        return tokens

    def propose(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a candidate tokenization of each word using greedy longest-prefix matching."""
        n_chunks = -(-np.diff(offsets) // LONGEST_IN_STEP)
        chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        start = np.repeat(offsets[:-1], n_chunks) + LONGEST_IN_STEP * chunk_indices
        end = np.append(start[1:], len(symbols))
        tokens = np.full(len(symbols), -1)
        while len(start):
            tokens[start], match_end = self._longest_match(symbols, start, end)
            start = match_end[match_end < end]
            end = end[match_end < end]
        return tokens

    def _longest_match(
        self, symbols: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest token prefixing each [`start`, `end`) range, and its exclusive end."""
        token, match_end = symbols[start], start + 1
        active = np.flatnonzero(match_end < end)
        node, cursor = token[active], match_end[active]
        while len(active):
            edge = self._edges.get_indexer(node * self._n_ids + symbols[cursor])
            found = np.flatnonzero(edge >= 0)
            active = active[found]
            edge = edge[found]
            cursor = cursor[found] + 1
            hits = np.flatnonzero(self._edge_tokens[edge] >= 0)
            token[active[hits]], match_end[active[hits]] = (
                self._edge_tokens[edge[hits]],
                cursor[hits],
            )
            pending = np.flatnonzero(cursor < end[active])
            active = active[pending]
            node = edge[pending] + self._n_ids
            cursor = cursor[pending]
        return token, match_end

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether encoding the bytes of each token pair yields the same two tokens."""
        return self._stay_apart(left, right, np.full(len(left), self._never))

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return whether no merge ranked below `rank_limit` crosses the boundary between two tokens.

        Merges are undone in reverse rank order. The subtokens at the boundary must never have a
        merge that takes priority over the merge that consumed one of them.
        """
        is_separate = np.ones(len(left), bool)
        active = np.arange(len(left))
        while len(active):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_separate[active[crosses_boundary]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            latest = np.maximum(left_rank, right_rank)
            pending = np.flatnonzero(~crosses_boundary & (latest >= 0))
            active = active[pending]
            latest = latest[pending]
            split_right = (right_rank >= left_rank)[pending]
            left = np.where(split_right, left[pending], self._right[latest])
            right = np.where(split_right, self._left[latest], right[pending])
            # Equal-rank merges apply left to right, so a boundary merge precedes the right token's.
            rank_limit = latest + split_right
        return is_separate

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._n_ids + right)
        return np.where(ranks < 0, self._never, ranks)

    def _merge_in_step(self, symbols: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Run exact BPE in lockstep, applying each word's leftmost lowest-rank merge per iteration."""
        result = np.full(len(symbols), -1)
        tokens = symbols.copy()
        positions = np.arange(len(symbols))
        sizes = np.diff(run_offsets(word_ids))
        while len(tokens):
            ends = np.cumsum(sizes)
            ranks = self._ranks(tokens, np.roll(tokens, -1))
            ranks[ends - 1] = self._never
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(tokens)), ends - sizes
            )
            can_merge = best >> 32 < self._never
            rank = best[can_merge] >> 32
            merge_pos = best[can_merge] & 0xFFFFFFFF
            active = np.repeat(can_merge, sizes)
            result[positions[~active]] = tokens[~active]
            tokens[merge_pos], active[merge_pos + 1] = self._merged[rank], False
            tokens = tokens[active]
            positions = positions[active]
            sizes = sizes[can_merge] - 1
        return result

    def _merge_by_heap(self, tokens: list[int]) -> list[int]:
        """Run exact BPE on one long word in O(n log n) using a min-heap."""
        size = len(tokens)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def get_rank(pos: int) -> int | None:
            if pos < 0 or tokens[pos] < 0 or next_pos[pos] == size:
                return None
            pair = tokens[pos] * self._n_ids + tokens[next_pos[pos]]
            return self._pairs.get_loc(pair) if pair in self._pairs else None

        heap = [
            (rank, pos) for pos in range(size) if (rank := get_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return tokens
