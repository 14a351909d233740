"""Speculative BPE (propose, verify, merge), vectorised over the distinct words in a batch."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from gapsignals.llm.batches import RaggedArray, lengths_to_offsets

# Vectorised merging is quadratic in word length, so words longer than this are merged with a heap.
LONG_WORD_BYTES = 64


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class MergeTable:
    """An array-backed BPE vocabulary: a token trie and the merge that produces each token.

    `merges` holds (left, right, result) token ids in rank order.
    """

    def __init__(self, tokens: Sequence[bytes], merges: Sequence[tuple[int, int, int]]):
        self.left, self.right, self.result = np.array(merges, np.int32).reshape(-1, 3).T
        self.no_merge = len(merges)
        self.pairs = pd.Index(_pair_keys(self.left, self.right))
        ranks = np.arange(len(merges))
        self.made_at = np.full(len(tokens), -1)
        self.made_at[self.result] = ranks
        max_input_ranks = np.maximum(self.made_at[self.left], self.made_at[self.right])
        if (self.made_at[self.result] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise ValueError("each merge must make a new token from two earlier ones")

        token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
        self.byte_tokens = np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int32
        )
        # Never propose a token that BPE would not produce from the token's own bytes.
        reachable = set(self.byte_tokens.tolist())
        for (left, right, result), is_compatible in zip(
            merges, self._apart(self.left, self.right, ranks)
        ):
            if is_compatible and left in reachable and right in reachable:
                reachable.add(result)
        self._build_trie({tokens[token_id]: token_id for token_id in reachable})

    def _build_trie(self, token_to_id: dict[bytes, int]) -> None:
        """Build the trie. Edge n leads to node n and is keyed by (parent, byte). The root is -1."""
        prefixes = sorted(
            {token[:end] for token in token_to_id for end in range(1, len(token) + 1)}
        )
        nodes = {b"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self.edges = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self.node_tokens = np.array(
            [token_to_id.get(prefix, -1) for prefix in prefixes], np.int32
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(_pair_keys(left, right))
        return np.where(ranks < 0, self.no_merge, ranks)

    def encode(self, words: RaggedArray) -> RaggedArray:
        """Encode word bytes greedily, falling back to exact BPE where verification fails."""
        proposal = self.propose(words)
        failed_idx = np.flatnonzero(~self.verify(proposal))
        is_long = words.lengths[failed_idx] > LONG_WORD_BYTES
        short_idx = failed_idx[~is_long]
        long_idx = failed_idx[is_long]
        long_words = words.take(long_idx).to_binaries().to_pylist()
        parts = [
            proposal,
            self.merge_together(words.take(short_idx)),
            RaggedArray.of_lists([self.merge_alone(word) for word in long_words]),
        ]
        output_idx = np.arange(len(words))
        output_idx[np.concatenate([short_idx, long_idx])] = len(words) + np.arange(
            len(failed_idx)
        )
        offsets = lengths_to_offsets(np.concatenate([part.lengths for part in parts]))
        return RaggedArray(
            np.concatenate([part.values for part in parts]), offsets
        ).take(output_idx)

    def propose(self, words: RaggedArray) -> RaggedArray:
        """Tokenise each word from left to right by greedy longest match."""
        n_bytes = len(words.values)
        word_ends = np.repeat(words.offsets[1:], words.lengths)
        longest_match = np.full(n_bytes, -1, np.int32)
        match_ends = np.empty(n_bytes, np.int64)

        def match_at(starts: np.ndarray) -> None:
            nodes, depth = np.full(len(starts), -1), 0
            while len(starts):
                nodes = self.edges.get_indexer(
                    nodes * 256 + words.values[starts + depth]
                )
                depth += 1
                starts = starts[nodes >= 0]
                nodes = nodes[nodes >= 0]
                tokens = self.node_tokens[nodes]
                matched = starts[tokens >= 0]
                longest_match[matched], match_ends[matched] = (
                    tokens[tokens >= 0],
                    matched + depth,
                )
                has_next_byte = starts + depth < word_ends[starts]
                starts = starts[has_next_byte]
                nodes = nodes[has_next_byte]

        # Match every position in long words up front to avoid a separate trie search per token.
        match_at(
            np.flatnonzero(np.repeat(words.lengths > LONG_WORD_BYTES, words.lengths))
        )
        is_start = np.zeros(n_bytes, bool)
        starts = words.offsets[:-1][words.lengths > 0]
        while len(starts):
            is_start[starts] = True
            match_at(starts[longest_match[starts] < 0])
            starts = match_ends[starts][match_ends[starts] < word_ends[starts]]
        return RaggedArray(
            longest_match[is_start], lengths_to_offsets(is_start)[words.offsets]
        )

    def verify(self, proposal: RaggedArray) -> np.ndarray:
        """Return whether each row matches exact BPE, i.e. all adjacent tokens are compatible."""
        word_idx = proposal.row_numbers()
        pair_starts = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        left = proposal.values[pair_starts]
        right = proposal.values[pair_starts + 1]
        is_compatible = self._apart(
            left, right, np.full(len(pair_starts), self.no_merge)
        )
        return (
            np.bincount(word_idx[pair_starts[~is_compatible]], minlength=len(proposal))
            == 0
        )

    def _apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return whether each token pair forms with no merge below `rank_limit` across its boundary.

        Undoes the tokens' merges in reverse rank order. At each step, the two subtokens at the
        boundary must have no merge that precedes the one just undone. Rank ties go to the leftmost.
        """
        is_compatible, pending = np.ones(len(left), bool), np.arange(len(left))
        while len(pending):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[pending[crosses_boundary]] = False
            last_rank = np.maximum(self.made_at[left], self.made_at[right])
            is_pending = ~crosses_boundary & (last_rank >= 0)
            pending, left, right, last_rank = (
                x[is_pending] for x in (pending, left, right, last_rank)
            )
            undo_right = self.made_at[right] == last_rank
            left = np.where(undo_right, left, self.right[last_rank])
            right = np.where(undo_right, self.left[last_rank], right)
            rank_limit = last_rank + undo_right
        return is_compatible

    def merge_together(self, words: RaggedArray) -> RaggedArray:
        """Run exact BPE on all words at once, applying each word's lowest-rank merge per pass."""
        tokens = self.byte_tokens[words.values]
        word_idx = words.row_numbers()
        keep_mask = np.ones(len(tokens), bool)
        active = np.arange(len(tokens))
        ranks = np.full(len(tokens), self.no_merge)
        changed = active
        while len(active):
            # ranks[i] is the merge rank of the tokens at active[i] and active[i + 1].
            left_pos = active[changed]
            right_pos = active[np.minimum(changed + 1, len(active) - 1)]
            is_adjacent = (word_idx[left_pos] == word_idx[right_pos]) & (
                left_pos < right_pos
            )
            pair_ranks = self._ranks(tokens[left_pos], tokens[right_pos])
            ranks[changed] = np.where(is_adjacent, pair_ranks, self.no_merge)

            starts = np.flatnonzero(np.diff(word_idx[active], prepend=-1))
            best_idx = (
                np.minimum.reduceat(ranks << 32 | np.arange(len(active)), starts)
                & 0xFFFFFFFF
            )
            can_merge = ranks[best_idx] < self.no_merge
            best_idx = best_idx[can_merge]
            tokens[active[best_idx]] = self.result[ranks[best_idx]]
            keep_mask[active[best_idx + 1]] = False

            is_active = np.repeat(can_merge, np.diff(starts, append=len(active)))
            is_active[best_idx + 1] = False
            merged_idx = np.cumsum(is_active)[best_idx] - 1
            active = active[is_active]
            ranks = ranks[is_active]
            changed = np.concatenate([merged_idx, merged_idx[merged_idx > 0] - 1])
        return RaggedArray(
            tokens[keep_mask], lengths_to_offsets(keep_mask)[words.offsets]
        )

    def merge_alone(self, word: bytes) -> list[int]:
        """Run exact BPE on one long word, using a heap of candidate merges over a linked list."""
        tokens = [*self.byte_tokens[list(word)].tolist(), -1]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens)))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(pos: int) -> None:
            left, right = tokens[pos], tokens[next_pos[pos]]
            if right >= 0 and (key := left << 32 | right) in self.pairs:
                heapq.heappush(heap, (self.pairs.get_loc(key), pos, left, right))

        for pos in range(len(word)):
            push_candidate(pos)
        while heap:
            rank, pos, left, right = heapq.heappop(heap)
            if (tokens[pos], tokens[next_pos[pos]]) == (left, right):
                tokens[pos], tokens[next_pos[pos]] = int(self.result[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(pos)
                if pos:
                    push_candidate(prev_pos[pos])
        return [token for token in tokens if token >= 0]
