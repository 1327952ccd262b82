"""Count tokens under a unigram language model (Kudo, 2018) without materialising them.

A pre-token's count is the length of its best-scoring (Viterbi) segmentation into vocabulary pieces. The forward score
of a prefix does not depend on what follows it, so a batch's distinct pre-tokens are inserted into a trie and each
shared prefix is scored once. The vocabulary and pre-token tries are array-backed; the latter is built level by level.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tarnhouse.llm.batches import apply_per_slice

WORD_START = "▁"
# As in SentencePiece, an out-of-vocabulary character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
# Bytes of text processed per trie.
TRIE_BYTES = 4 << 20

_NO_PIECE, _ROOT = 0, 1
_NUM_CODE_POINTS = 0x110000
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


class UnigramVocabulary:
    """Vocabulary pieces and their log-probabilities.

    An unknown character counts as one token per UTF-8 byte with `byte_fallback`, and as a single token otherwise.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool = True) -> None:
        prefixes = sorted(
            {piece[:end] for piece in scores for end in range(1, len(piece) + 1)}
        )
        state_ids = {
            prefix: state for state, prefix in enumerate(["", *prefixes], _ROOT)
        }
        edges = sorted(
            (state_ids[text[:-1]] * _NUM_CODE_POINTS + ord(text[-1]), state_ids[text])
            for text in prefixes
        )
        self._edges, self._targets = np.array(
            [*edges, (np.iinfo(np.int64).max, _NO_PIECE)]
        ).T.copy()
        self._scores = np.array(
            [
                -math.inf,
                -math.inf,
                *(scores.get(prefix, -math.inf) for prefix in prefixes),
            ]
        )
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load a SentencePiece model on the driver. Executors do not need the model file."""
        return cls(*read_sentencepiece(path))

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token. Ties go to the segmentation with the longest last piece."""
        code_points = np.frombuffer(
            "".join(pre_tokens.to_numpy(zero_copy_only=False)).encode("utf-32-le"),
            "<u4",
        )
        lengths = pc.utf8_length(pre_tokens).to_numpy()
        starts = np.cumsum(lengths) - lengths
        terminal_counts = np.zeros(len(pre_tokens), np.int64)

        pending = np.flatnonzero(lengths)
        nodes = np.zeros(len(pending), np.int64)
        level = np.full((1, 1), _ROOT), np.zeros((1, 1)), np.zeros((1, 1), np.int32)
        depth = 0
        while len(pending):
            edges, nodes = np.unique(
                nodes * _NUM_CODE_POINTS + code_points[starts[pending] + depth],
                return_inverse=True,
            )
            parents, labels = np.divmod(edges, _NUM_CODE_POINTS)
            level = _, _, counts = self._extend(
                *(array[parents] for array in level), labels
            )
            depth += 1
            is_terminal = lengths[pending] == depth
            terminal_counts[pending[is_terminal]] = counts[nodes[is_terminal], -1]
            pending = pending[~is_terminal]
            nodes = nodes[~is_terminal]
        return terminal_counts

    def _extend(
        self,
        states: np.ndarray,
        scores: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Advance each trie node (one per row) to its child along the code point in `labels`.

        Each column represents an ancestor at which the last piece may start, with the node itself last. It holds the
        vocabulary trie state for the characters since that ancestor, and the ancestor's forward score and token count.
        """
        is_active = states != _NO_PIECE
        edge_keys = (states * _NUM_CODE_POINTS + labels[:, None])[is_active]
        positions = np.searchsorted(self._edges, edge_keys)
        states[is_active] = np.where(
            self._edges[positions] == edge_keys, self._targets[positions], _NO_PIECE
        )

        path_scores = scores + self._scores[states]
        path_lengths = counts + 1
        is_unknown = np.isinf(path_scores[:, -1])
        path_scores[is_unknown, -1] = scores[is_unknown, -1] + self._unknown_score
        if self._byte_fallback:
            path_lengths[is_unknown, -1] += np.searchsorted(
                _UTF8_LENGTH_THRESHOLDS, labels[is_unknown], side="right"
            )
        best = np.arange(len(labels)), path_scores.argmax(axis=1)

        active_columns = (states != _NO_PIECE).any(axis=0)
        return (
            np.column_stack([states[:, active_columns], np.full(len(labels), _ROOT)]),
            np.column_stack([scores[:, active_columns], path_scores[best]]),
            np.column_stack([counts[:, active_columns], path_lengths[best]]),
        )


def read_sentencepiece(path: str) -> tuple[dict[str, float], bool]:
    """Return the log-probabilities of a model's non-special pieces, and whether it uses byte fallback.

    A BPE model stores merge ranks instead of probabilities, so its pieces are scored by rank using Zipf's law. Token
    counts then come from a unigram model over the same vocabulary and only approximate the true BPE counts.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(i): model.get_score(i)
        for i in ids
        if not any(check(i) for check in special_checks)
    }
    if all(score.is_integer() for score in scores.values()):
        normaliser = sum(1 / rank for rank in range(1, len(scores) + 1))
        scores = {
            piece: -math.log(rank * normaliser) for rank, piece in enumerate(scores, 1)
        }
    return scores, any(map(model.is_byte, ids))


def count_tokens(
    documents: DataFrame,
    vocabulary: UnigramVocabulary,
    text_column: str = "text",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Add an `n_tokens` column without a shuffle. Null and empty texts have zero tokens.

    As in SentencePiece, a pre-token begins at the start of the text and at every space, which is encoded as U+2581.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count_slice(texts: pa.Array) -> pa.Array:
        words = pc.split_pattern(pc.replace_substring(texts, WORD_START, " "), " ")
        encoded = words.flatten().dictionary_encode()
        counts = broadcast_vocab.value.count(
            pc.binary_replace_slice(encoded.dictionary, 0, 0, WORD_START)
        )
        totals = np.add.reduceat(
            counts[encoded.indices.to_numpy()], words.offsets.to_numpy()[:-1]
        )
        return pc.if_else(pc.equal(texts, ""), 0, totals)

    return documents.withColumn(
        "n_tokens", apply_per_slice(count_slice, text_column, "long", trie_bytes)
    )
