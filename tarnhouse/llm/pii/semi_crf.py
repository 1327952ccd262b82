"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) that jointly predicts entity boundaries and kinds.

A labelling segments a line into entities of bounded length and single non-entity tokens. Its score is the sum of the
entities' feature weights plus a transition weight for each pair of adjacent entities. Non-entity tokens score 0 without
loss of generality, because transitions into and out of an entity are absorbed into that entity's weights.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np

from tarnhouse.llm.pii.patterns import KINDS, Span
from tarnhouse.llm.pii.segments import FEATURE_BUCKETS, TokenizedLines

EPOCHS = 5
LEARNING_RATE = 0.4
# Score of a segment with only unseen features. Strongly negative because entities are rare.
PRIOR_SCORE = -10.0
_LINES_PER_STEP = 50
_TOKENS_PER_BLOCK = 4096


class Example(NamedTuple):
    """A training line and all its labelled entity spans."""

    line: str
    spans: list[Span]


class Segment(NamedTuple):
    """A candidate entity: a token range with its kind index and score."""

    stop: int
    start: int
    kind: int
    score: float


@dataclass(frozen=True)
class SemiCrf:
    """Semi-Markov CRF with `weights` indexed by (feature bucket, kind) and `transitions` by (previous, next) kind."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[Example], epochs: int = EPOCHS) -> "SemiCrf":
        """Maximise the conditional likelihood with AdaGrad. Spans that match no candidate segment are ignored."""
        model = cls(
            np.zeros((FEATURE_BUCKETS, len(KINDS)), np.float32),
            np.zeros((len(KINDS), len(KINDS))),
        )
        weight_sum_sq = np.full_like(model.weights, 0.1)
        transition_sum_sq = np.full_like(model.transitions, 0.1)
        batches = [
            _LabelledBatch(batch) for batch in batched(examples, _LINES_PER_STEP)
        ]
        for batch in batches * epochs:
            weight_grad, transition_grad = batch.gradients(model)
            weight_sum_sq[batch.buckets] += weight_grad**2
            transition_sum_sq += transition_grad**2
            model.weights[batch.buckets] += (
                LEARNING_RATE * weight_grad / np.sqrt(weight_sum_sq[batch.buckets])
            )
            model.transitions[:] += (
                LEARNING_RATE * transition_grad / np.sqrt(transition_sum_sq)
            )
        return model

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the score of each segment for each entity kind."""
        return PRIOR_SCORE + sum(
            self.weights.take(buckets, axis=0) for buckets in features
        )

    def find(self, lines: Sequence[str]) -> list[list[Span]]:
        """Return the entity spans of the highest-scoring labelling of each line."""
        tokens = TokenizedLines(lines)
        # Prune segments that would lower any labelling's score, even with the best transition on both sides.
        min_score = -2 * max(self.transitions.max(), 0)
        segments = []
        for block_start in range(0, len(tokens), _TOKENS_PER_BLOCK):
            starts, stops = tokens.candidates(
                block_start, block_start + _TOKENS_PER_BLOCK
            )
            scores = self.score(tokens.features(starts, stops))
            rows, kinds = np.nonzero(scores > min_score)
            segment_columns = stops[rows], starts[rows], kinds, scores[rows, kinds]
            segments += map(Segment, *(column.tolist() for column in segment_columns))

        spans: list[list[Span]] = [[] for _ in lines]
        for stop, start, kind, _ in viterbi_decode(segments, self.transitions):
            spans[tokens.line[start]].append(
                Span(KINDS[kind], int(tokens.start[start]), int(tokens.end[stop - 1]))
            )
        return spans


class _Labelling(NamedTuple):
    score: float
    last: Segment | None = None
    rest: "_Labelling | None" = None


def viterbi_decode(segments: list[Segment], transitions: np.ndarray) -> list[Segment]:
    """Return the best segment sequence using semi-Markov Viterbi decoding, visiting only segment end positions."""
    stops, best_prefixes = [-1], [_Labelling(0.0)]
    best_by_stop: dict[int, dict[int, _Labelling]] = {}
    for segment in sorted(segments):
        prefix = best_prefixes[bisect_right(stops, segment.start - 1) - 1]
        prefix_score = prefix.score
        for kind, adjacent in best_by_stop.get(segment.start, {}).items():
            if (
                candidate_score := adjacent.score + transitions[kind, segment.kind]
            ) > prefix_score:
                prefix, prefix_score = adjacent, candidate_score
        labelling = _Labelling(prefix_score + segment.score, segment, prefix)
        best_by_kind = best_by_stop.setdefault(segment.stop, {})
        if (
            segment.kind not in best_by_kind
            or labelling.score > best_by_kind[segment.kind].score
        ):
            best_by_kind[segment.kind] = labelling
        if labelling.score > best_prefixes[-1].score:
            stops.append(segment.stop)
            best_prefixes.append(labelling)

    path, labelling = [], best_prefixes[-1]
    while labelling.last:
        path.append(labelling.last)
        labelling = labelling.rest
    return path[::-1]


def compute_marginals(
    line_ids: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of each (segment, kind) pair and the expected count of each transition.

    Uses the forward-backward algorithm and is intended for short lines. The last state in `forward` and `backward` is
    the state after a non-entity token.
    """
    num_lines = line_ids.max(initial=0) + 1
    length = stops.max(initial=0)
    num_kinds = len(transitions)
    factors = np.zeros((num_lines, length + 1, length + 1, num_kinds))
    factors[line_ids, starts, stops] = segment_factors = np.exp(scores, dtype=float)
    transition_factors = np.vstack([np.exp(transitions), np.ones(num_kinds)])

    forward = np.zeros((num_lines, length + 1, num_kinds + 1))
    incoming = np.zeros((num_lines, length + 1, num_kinds))
    forward[:, 0, -1] = 1
    for t in range(length):
        incoming[:, t] = forward[:, t] @ transition_factors
        forward[:, t + 1, :-1] = np.einsum(
            "lsk,lsk->lk", incoming[:, : t + 1], factors[:, : t + 1, t + 1]
        )
        forward[:, t + 1, -1] = forward[:, t].sum(axis=1)

    backward = np.zeros_like(forward)
    outgoing = np.zeros_like(incoming)
    backward[:, length] = 1 / forward[:, length].sum(axis=1, keepdims=True)
    for t in reversed(range(length)):
        outgoing[:, t] = np.einsum(
            "lsk,lsk->lk", factors[:, t, t + 1 :], backward[:, t + 1 :, :-1]
        )
        backward[:, t] = backward[:, t + 1, -1:] + outgoing[:, t] @ transition_factors.T

    marginals = (
        incoming[line_ids, starts] * segment_factors * backward[line_ids, stops, :-1]
    )
    return (
        marginals,
        np.einsum("lsa,lsb->ab", forward[:, :, :-1], outgoing)
        * transition_factors[:-1],
    )


class _LabelledBatch:
    """Candidate segments and ground-truth labels for a mini-batch of examples."""

    def __init__(self, examples: Sequence[Example]) -> None:
        tokens = TokenizedLines([example.line for example in examples])
        starts, stops = tokens.candidates(0, len(tokens))
        self._features = tokens.features(starts, stops)
        self.buckets, self._bucket_numbers = np.unique(
            self._features, return_inverse=True
        )

        line_ids = tokens.line[starts]
        line_offsets = starts[np.searchsorted(line_ids, line_ids)]
        self._places = line_ids, starts - line_offsets, stops - line_offsets
        span_keys = zip(
            line_ids.tolist(),
            tokens.start[starts].tolist(),
            tokens.end[stops - 1].tolist(),
            strict=True,
        )
        row_by_span = {key: row for row, key in enumerate(span_keys)}
        self._truth = np.zeros((len(starts), len(KINDS)))
        for line_id, example in enumerate(examples):
            for kind, start, end in example.spans:
                if (row := row_by_span.get((line_id, start, end))) is not None:
                    self._truth[row, KINDS.index(kind)] = 1
        gold = np.flatnonzero(self._truth.any(axis=1))
        self._true_transitions = (
            self._truth[gold].T
            @ (stops[gold, None] == starts[gold])
            @ self._truth[gold]
        )

    def gradients(self, model: SemiCrf) -> tuple[np.ndarray, np.ndarray]:
        """Return log-likelihood gradients (observed minus expected counts) for `buckets` weights and transitions."""
        marginals, expected_transitions = compute_marginals(
            *self._places, model.score(self._features), model.transitions
        )
        errors = self._truth - marginals
        weight_grad = np.zeros((len(self.buckets), len(KINDS)))
        error_rows = np.flatnonzero(np.abs(errors).max(axis=1) > 1e-4)
        np.add.at(weight_grad, self._bucket_numbers[:, error_rows], errors[error_rows])
        return weight_grad, self._true_transitions - expected_transitions
