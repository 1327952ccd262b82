"""Byte-pair merging as a streaming transducer with bounded lookahead.

Whether two symbols merge can depend on later input, but only through a chain of merges of increasing rank, so a merge
list has a lookahead beyond which no input can change a token (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). The transducer fills a fixed-size buffer from a word, applies merges within it, emits the tokens
that end at least `lookahead` symbols before the end of the buffer, and advances. It is vectorized across words.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

# Buffer capacity in symbols, in addition to the lookahead and the longest token.
STRIDE = 512


class MergeTransducer:
    """Applies ranked merges (left, right, merged), lowest rank first and leftmost first."""

    def __init__(
        self, merges: Sequence[tuple[int, int, int]], stride: int = STRIDE
    ) -> None:
        widths = _compute_token_widths(merges)
        self.lookahead = _compute_lookahead(merges, widths)
        self.buffer_size = self.lookahead + max(widths.values(), default=1) + stride
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)

    def run(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Tokenize the words delimited by consecutive `offsets`.

        Each iteration reads at most one buffer from every unfinished word and yields (start positions, tokens) for
        the tokens that later input can no longer change.
        """
        cursors = offsets[:-1].astype(np.int64)
        word_ends = offsets[1:]
        while (is_active := cursors < word_ends).any():
            cursors = cursors[is_active]
            word_ends = word_ends[is_active]
            buffer_ends = np.minimum(cursors + self.buffer_size, word_ends)
            word_ids = np.repeat(
                np.arange(len(cursors), dtype=np.int32), buffer_ends - cursors
            )
            positions = (
                np.arange(len(word_ids))
                + (buffer_ends - np.cumsum(buffer_ends - cursors))[word_ids]
            )
            tokens = self._merge(symbols[positions], word_ids)

            token_starts = np.flatnonzero(tokens >= 0)
            token_ends = positions[np.append(token_starts[1:], len(word_ids)) - 1] + 1
            is_stable = (
                token_ends
                <= np.where(
                    buffer_ends == word_ends, word_ends, buffer_ends - self.lookahead
                )[word_ids[token_starts]]
            )
            token_starts = token_starts[is_stable]
            np.maximum.at(cursors, word_ids[token_starts], token_ends[is_stable])
            yield positions[token_starts], tokens[token_starts]

    def _merge(self, tokens: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Apply all merges and return the token starting at each buffer position, or -1 if none starts there."""
        result = np.full(len(tokens), -1, np.int32)
        no_merge_rank = len(self._merged)
        positions = np.arange(len(tokens), dtype=np.int32)
        ranks = self._ranks(tokens, word_ids, positions)
        while len(tokens):
            word_starts = np.flatnonzero(np.append(True, word_ids[1:] != word_ids[:-1]))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(tokens)),
            )
            is_active = min_ranks < no_merge_rank
            finished_indices = np.flatnonzero(~is_active)
            result[positions[finished_indices]] = tokens[finished_indices]

            merge_indices = _drop_overlapping_positions(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            tokens[merge_indices] = self._merged[ranks[merge_indices]]
            ranks[merge_indices], is_active[merge_indices + 1] = -1, False
            active_indices = np.flatnonzero(is_active)
            tokens, word_ids, positions, ranks = (
                array.take(active_indices)
                for array in (tokens, word_ids, positions, ranks)
            )
            new_token_indices = np.flatnonzero(ranks < 0)
            for stale_indices in (
                new_token_indices,
                new_token_indices[new_token_indices > 0] - 1,
            ):
                ranks[stale_indices] = self._ranks(tokens, word_ids, stale_indices)
        return result

    def _ranks(
        self, tokens: np.ndarray, word_ids: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Return the rank of merging the token at each index with the next, or the number of merges if none applies."""
        next_indices = np.minimum(indices + 1, len(tokens) - 1)
        ranks = self._pairs.get_indexer(
            tokens[indices].astype(np.int64) << 32 | tokens[next_indices]
        ).astype(np.int32)
        ranks[
            (ranks < 0)
            | (word_ids[indices] != word_ids[next_indices])
            | (indices == next_indices)
        ] = len(self._merged)
        return ranks


def _compute_token_widths(merges: Sequence[tuple[int, int, int]]) -> dict[int, int]:
    """Return the number of symbols in each merged token."""
    widths: dict[int, int] = {}
    pending_tokens = {merged for _, _, merged in merges}
    for left, right, merged in merges:
        if merged in widths or left in pending_tokens or right in pending_tokens:
            raise ValueError(
                "each token must be made by one merge, which ranks before the merges that use it"
            )
        widths[merged] = widths.get(left, 1) + widths.get(right, 1)
        pending_tokens.remove(merged)
    return widths


def _compute_lookahead(
    merges: Sequence[tuple[int, int, int]], widths: dict[int, int]
) -> int:
    """Return the number of symbols at the end of a buffer that later input can affect.

    `depth` tracks how far from the end a token can start and still be unstable. Initially only the next unread symbol
    is unstable, at depth 0. If a merge's right token is unstable, so are its left token and all tokens built from it.
    """
    depth: dict[int, int] = {}
    for left, right, merged in merges:
        depth[left] = depth[merged] = max(
            depth.get(left, 0), depth.get(right, 0) + widths.get(left, 1)
        )
    return max(depth.values(), default=0)


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, starting with the first, so "aaa" merges only its left pair."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]
