"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

Text is split into segments: entities of up to `MAX_SPAN_TOKENS` tokens within a line, and single non-entity tokens. An
entity's score sums the scores of its tokens, its boundary tokens, its context tokens, and span-level features that a
token-level model cannot use: length, digit count and full shape sequence. Label transitions are also scored.

Non-entity tokens score zero, so only a segment that can increase the total can be in the best segmentation. Span-level
weights are never positive, so the remaining terms form an upper bound that is cheap to compute at every position.
Decoding prunes with this bound and fully scores only the few remaining candidates, so the result is still exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from tillhouse.llm.arrays import mix64
from tillhouse.llm.pii.patterns import Span
from tillhouse.llm.pii.tokens import (
    CONTEXT_TOKENS,
    MAX_SPAN_TOKENS,
    NUM_SHAPES,
    CharacterTable,
    Tokens,
)
from tillhouse.llm.training import minimise_with_adam

# Token roles: inside a segment, or at one of these offsets from the segment's first or last token.
_START_CONTEXT_OFFSETS = tuple(range(-CONTEXT_TOKENS, 1))
_END_CONTEXT_OFFSETS = (0, 1)
_NUM_TOKEN_ROLES = 1 + len(_START_CONTEXT_OFFSETS) + len(_END_CONTEXT_OFFSETS)
# Cardinality of each span-level feature: token count, digit count, character count // 4, and hashed shape sequence.
_SPAN_FEATURE_SIZES = (MAX_SPAN_TOKENS, 21, 16, 1 << 13)
_MASKED_SCORE = -1e6
_PREFILTER_BUCKETS = 1 << 16
_WINDOW_TOKENS = 40
_WINDOWS_PER_STEP = 21
_MIN_WORD_COUNT = 5
# Weight for a token or shape sequence that was never seen in an entity.
_UNSEEN_WEIGHT = -2.0
# Real text has far fewer entities than training text, so incorrect segments must score lower by this margin.
_MARGIN = 3.0


@dataclass(frozen=True)
class SemiCrfModel:
    """A trained semi-CRF. `vocabulary` holds sorted word hashes; out-of-vocabulary words differ only by shape."""

    kinds: tuple[str, ...]
    alphabet: CharacterTable
    vocabulary: np.ndarray
    weights: np.ndarray

    def tables(self) -> list[np.ndarray]:
        """Return weight views indexed by (role, token feature, kind), (span feature, kind) and (label, next label)."""
        shapes = _weight_shapes(len(self.kinds), len(self.vocabulary))
        parts = np.split(
            self.weights, np.cumsum([np.prod(shape) for shape in shapes])[:-1]
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)]

    def token_features(self, tokens: Tokens) -> np.ndarray:
        """Return each token's shape and word feature ids. All out-of-vocabulary words share one word id."""
        prefilter = np.zeros(_PREFILTER_BUCKETS, bool)
        prefilter[self.vocabulary.astype(np.uint16)] = True
        hits = np.flatnonzero(prefilter[tokens.words.astype(np.uint16)])
        indices = np.searchsorted(self.vocabulary, tokens.words[hits])
        word_ids = np.full(len(tokens), NUM_SHAPES)
        word_ids[hits] += np.where(
            self.vocabulary.take(indices, mode="clip") == tokens.words[hits],
            indices + 1,
            0,
        )
        return np.stack([tokens.shapes, word_ids])

    def token_scores(
        self, features: np.ndarray, is_masked: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the inside-segment, segment-start and segment-end scores, each indexed by (token, kind)."""
        role_scores = (
            table.take(features[0], axis=0) + table.take(features[1], axis=0)
            for table in self.tables()[0]
        )
        inside_scores = next(role_scores)
        inside_scores[is_masked] = _MASKED_SCORE
        start_scores = np.zeros_like(inside_scores)
        end_scores = np.zeros_like(inside_scores)
        for total, offsets in (
            (start_scores, _START_CONTEXT_OFFSETS),
            (end_scores, _END_CONTEXT_OFFSETS),
        ):
            for offset in offsets:
                base, shifted = _offset_slices(len(total), offset)
                total[base] += next(role_scores)[shifted]
        return inside_scores, start_scores, end_scores

    def span_scores(self, features: np.ndarray) -> np.ndarray:
        """Return the span-level scores per segment and kind: non-positive adjustments to the upper bounds."""
        return self.tables()[1].take(features, axis=0).sum(axis=0)

    def _candidates(
        self, tokens: Tokens, is_masked: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield candidate segments as (start, end, kind, score), ordered by start.

        A candidate must outscore labelling its tokens as non-entities, assuming the best-case transitions.
        """
        transitions = self.tables()[2]
        max_gain = (transitions[:, 1:] - transitions[:, :1]).max(axis=0) + (
            transitions[1:] - transitions[:1]
        ).max(axis=1)
        inside_scores, start_scores, end_scores = token_scores = self.token_scores(
            self.token_features(tokens), is_masked
        )
        best_suffix = inside_scores + end_scores
        for _ in range(MAX_SPAN_TOKENS - 1):
            best_suffix[:-1] = inside_scores[:-1] + np.maximum(
                end_scores[:-1], best_suffix[1:]
            )
        candidate_starts = np.unique(
            np.flatnonzero(start_scores + best_suffix > -max_gain) // len(self.kinds)
        )
        for starts in np.array_split(
            candidate_starts, len(candidate_starts) // 4096 + 1
        ):
            scores = segment_token_scores(token_scores, starts) + self.span_scores(
                span_features(tokens, starts)
            )
            index, offset, kind = np.nonzero(scores > -max_gain)
            columns = (
                starts[index],
                starts[index] + offset + 1,
                kind,
                scores[index, offset, kind],
            )
            yield from zip(*(column.tolist() for column in columns), strict=True)

    def _best_segmentation(
        self, candidates: Iterator[tuple[int, int, int, float]]
    ) -> list[tuple[int, int, int]]:
        """Run Viterbi over the candidates. Each path holds a score and a linked list of segments in reverse order."""
        transitions = self.tables()[2].tolist()
        best_closed, pending, adjacent, position = (0.0, ()), [], [], -1
        for start, end, kind, score in [*candidates, (np.inf, np.inf, 0, 0.0)]:
            if start > position:
                ended, position = adjacent, start
                while pending and pending[0][0] <= start:
                    ended.append(heapq.heappop(pending))
                adjacent = [path for path in ended if path[0] == start]
                closed = (
                    (total + transitions[label][0], backptr)
                    for stop, total, label, backptr in ended
                    if stop < start
                )
                best_closed = max([best_closed, *closed], key=lambda path: path[0])
            predecessors = [
                (0, *best_closed),
                *((label, total, backptr) for _, total, label, backptr in adjacent),
            ]
            label, total, backptr = max(
                predecessors, key=lambda path: path[1] + transitions[path[0]][kind + 1]
            )
            total += transitions[label][kind + 1] + score
            heapq.heappush(
                pending, (end, total, kind + 1, ((start, end, kind), backptr))
            )
        segments, backptr = [], best_closed[1]
        while backptr:
            segment, backptr = backptr
            segments.append(segment)
        return segments[::-1]

    def find(
        self, texts: Sequence[str], excluded_spans: Sequence[Sequence[Span]]
    ) -> list[list[Span]]:
        """Return the entities in each text's best segmentation that does not overlap `excluded_spans`."""
        entities = [[] for _ in texts]
        if not self.kinds:
            return entities
        tokens = Tokens(texts, self.alphabet)
        is_masked = tokens.is_break.copy()
        for text_index, spans in enumerate(excluded_spans):
            for _, start, end in spans:
                is_masked[slice(*tokens.covering(text_index, start, end))] = True
        for first, end, kind in self._best_segmentation(
            self._candidates(tokens, is_masked)
        ):
            text_index = (
                np.searchsorted(tokens.text_starts, tokens.starts[first], "right") - 1
            )
            char_offsets = (
                np.array([tokens.starts[first], tokens.ends[end - 1]])
                - tokens.text_starts[text_index]
            )
            entities[text_index].append((self.kinds[kind], *char_offsets.tolist()))
        return entities


def _weight_shapes(num_kinds: int, vocab_size: int) -> list[tuple[int, ...]]:
    return [
        (_NUM_TOKEN_ROLES, NUM_SHAPES + 1 + vocab_size, num_kinds),
        (sum(_SPAN_FEATURE_SIZES), num_kinds),
        (num_kinds + 1, num_kinds + 1),
    ]


def _offset_slices(size: int, offset: int) -> tuple[slice, slice]:
    """Return aligned slices for positions `i` and `i + offset`, where both are in bounds."""
    return slice(max(0, -offset), size - max(0, offset)), slice(
        max(0, offset), size - max(0, -offset)
    )


def segment_token_scores(
    token_scores: Sequence[np.ndarray], starts: np.ndarray
) -> np.ndarray:
    """Sum the token scores of every segment beginning at one of `starts`, indexed by (start, length - 1, kind)."""
    inside_scores, start_scores, end_scores = token_scores
    indices = np.minimum(
        starts[:, None] + np.arange(MAX_SPAN_TOKENS), len(inside_scores) - 1
    )
    return (
        start_scores[starts, None]
        + np.cumsum(inside_scores.take(indices, axis=0), axis=1)
        + end_scores.take(indices, axis=0)
    )


def span_features(tokens: Tokens, starts: np.ndarray) -> np.ndarray:
    """Return the span-level features of segments beginning at `starts`, indexed by (feature, start, length - 1)."""
    offsets = np.arange(MAX_SPAN_TOKENS)
    indices = np.minimum(starts[:, None] + offsets, len(tokens) - 1)
    # Ignore whether the first token is adjacent to the previous one, as that is not a property of the span.
    shapes = tokens.shapes[indices] | (offsets == 0)
    shape_hashes = np.cumsum(
        mix64((shapes + NUM_SHAPES * offsets).astype(np.uint64)), axis=1
    ) % np.uint64(_SPAN_FEATURE_SIZES[-1])
    char_counts = tokens.ends[indices] - tokens.starts[indices[:, :1]]
    values = np.broadcast_arrays(
        offsets,
        np.cumsum(tokens.digits[indices], axis=1),
        char_counts // 4,
        shape_hashes,
    )
    bounds = np.cumsum([0, *_SPAN_FEATURE_SIZES])
    return np.stack(
        [
            np.minimum(x.astype(int) + low, high - 1)
            for x, (low, high) in zip(values, pairwise(bounds))
        ]
    )


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis)
    return max_values + np.log(
        np.exp(values - np.expand_dims(max_values, axis)).sum(axis=axis)
    )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward over windows and return the segment marginals and expected transition counts.

    `scores` is indexed by (window, start, length - 1, kind). Label 0 is the non-entity label, which is assumed before
    and after every window.
    """
    num_windows, size, max_length, num_kinds = scores.shape
    alpha_end = np.full((num_windows, size + max_length, num_kinds + 1), _MASKED_SCORE)
    alpha_start = np.empty((num_windows, size, num_kinds + 1))
    alpha_end[:, 0, 0] = 0
    for t in range(size):
        alpha_start[:, t] = _logsumexp(alpha_end[:, t, :, None] + transitions, 1)
        starts = np.arange(max(0, t + 1 - max_length), t + 1)
        alpha_end[:, t + 1, 0] = alpha_start[:, t, 0]
        alpha_end[:, t + 1, 1:] = _logsumexp(
            alpha_start[:, starts, 1:] + scores[:, starts, t - starts], 1
        )

    beta_end = np.full_like(alpha_end, _MASKED_SCORE)
    beta_start = np.full((num_windows, size + 1, num_kinds + 1), _MASKED_SCORE)
    beta_segment = np.empty_like(scores)
    beta_start[:, size, 0], beta_end[:, size] = 0, transitions[:, 0]
    for t in reversed(range(size)):
        beta_segment[:, t] = scores[:, t] + beta_end[:, t + 1 : t + 1 + max_length, 1:]
        beta_start[:, t, 0], beta_start[:, t, 1:] = beta_end[:, t + 1, 0], _logsumexp(
            beta_segment[:, t], 1
        )
        beta_end[:, t] = _logsumexp(transitions + beta_start[:, t, None], 2)

    log_z = beta_end[:, 0, 0, None, None, None]
    transition_counts = np.exp(
        alpha_end[:, : size + 1, :, None] + transitions + beta_start[:, :, None] - log_z
    ).sum(axis=(0, 1))
    return np.exp(alpha_start[:, :, None, 1:] + beta_segment - log_z), transition_counts


def _scatter_add(table: np.ndarray, indices: np.ndarray, updates: np.ndarray) -> None:
    """Add each row of `updates` to the `table` row given by `indices`, which may have extra leading axes."""
    for kind in range(table.shape[1]):
        table[:, kind] += np.bincount(
            indices.ravel(),
            np.broadcast_to(updates[..., kind], indices.shape).ravel(),
            len(table),
        )


class _TrainingWindows:
    """Annotated tokens, grouped into windows that never split an entity."""

    def __init__(
        self, model: SemiCrfModel, tokens: Tokens, spans: Sequence[Sequence[Span]]
    ):
        self.tokens = tokens
        self.features = model.token_features(tokens)
        self.labels = np.zeros(len(tokens), int)
        self.lengths = np.zeros(len(tokens), int)
        for text_index, entities in enumerate(spans):
            for kind, *char_offsets in entities:
                first, end = tokens.covering(text_index, *char_offsets)
                is_available = not (
                    self.labels[first:end] | tokens.is_break[first:end]
                ).any()
                if 0 < end - first <= MAX_SPAN_TOKENS and is_available:
                    self.labels[first:end], self.lengths[first] = (
                        1 + model.kinds.index(kind),
                        end - first,
                    )
        self.is_border = (self.labels == 0) | (self.lengths > 0)
        boundaries = np.flatnonzero(self.is_border)
        splits = [CONTEXT_TOKENS]
        while splits[-1] < boundaries[-1]:
            splits.append(
                boundaries[
                    np.searchsorted(boundaries, splits[-1] + _WINDOW_TOKENS, "right")
                    - 1
                ]
            )
        self.windows = np.array(list(pairwise(splits)))

    def gradient(self, model: SemiCrfModel, windows: np.ndarray) -> np.ndarray:
        """Return expected minus observed feature counts, averaged over `windows`, with a margin on incorrect segments.

        Every third window omits the span-level features and negates the margin, which trains the upper bound to reject
        obvious non-entities on its own.
        """
        grid = windows[:, :1] + np.arange(-CONTEXT_TOKENS, _WINDOW_TOKENS + 1)
        in_window = ((grid >= windows[:, :1]) & (grid < windows[:, 1:])).ravel()
        indices = np.minimum(grid, len(self.tokens) - 1).ravel()
        positions = np.arange(grid.size)
        token_feats = self.features[:, indices]
        span_feats = span_features(self.tokens, indices)
        use_span_feats = positions // grid.shape[1] % 3 > 0
        scores = segment_token_scores(
            model.token_scores(token_feats, ~in_window | self.tokens.is_break[indices]),
            positions,
        )
        scores[use_span_feats] += model.span_scores(span_feats[:, use_span_feats])

        labels = self.labels[indices] * in_window
        starts = np.flatnonzero(self.lengths[indices] * in_window)
        observed = np.zeros_like(scores)
        observed[starts, self.lengths[indices[starts]] - 1, labels[starts] - 1] = 1
        scores += np.where(use_span_feats, _MARGIN, -_MARGIN)[:, None, None] * (
            1 - observed
        )
        expected, transition_counts = forward_backward(
            scores.reshape(*grid.shape, *scores.shape[1:]), model.tables()[2]
        )
        residuals = expected.reshape(scores.shape) - observed
        boundaries = np.flatnonzero(self.is_border[indices] | ~in_window)
        np.subtract.at(
            transition_counts, (labels[boundaries - 1], labels[boundaries]), 1
        )
        transition_counts[0, 0] = 0

        grad = replace(model, weights=np.zeros_like(model.weights))
        role_grads, span_grad, transition_grad = grad.tables()
        transition_grad += transition_counts
        _scatter_add(
            span_grad, span_feats[:, use_span_feats], residuals[use_span_feats]
        )
        inside_grad, end_grad = np.zeros((2, len(positions), len(model.kinds)))
        suffix_sums = np.cumsum(residuals[:, ::-1], axis=1)[:, ::-1]
        for span_offset in range(MAX_SPAN_TOKENS):
            base, shifted = _offset_slices(len(positions), span_offset)
            inside_grad[shifted] += suffix_sums[base, span_offset]
            end_grad[shifted] += residuals[base, span_offset]
        roles = [
            (inside_grad, 0),
            *((suffix_sums[:, 0], offset) for offset in _START_CONTEXT_OFFSETS),
            *((end_grad, offset) for offset in _END_CONTEXT_OFFSETS),
        ]
        for table, (updates, role_offset) in zip(role_grads, roles, strict=True):
            base, shifted = _offset_slices(len(positions), role_offset)
            _scatter_add(table, token_feats[:, shifted], updates[base])
        return grad.weights / len(windows)


def train(
    examples: Sequence[tuple[str, Sequence[Span]]], steps: int = 300, seed: int = 0
) -> SemiCrfModel:
    """Maximise the conditional likelihood of annotated texts, using one mini-batch of windows per step.

    Entities that are too long, cross a line break or overlap an earlier entity are skipped.
    """
    texts = [text for text, _ in examples]
    spans = [entities for _, entities in examples]
    kinds = tuple(sorted({kind for entities in spans for kind, _, _ in entities}))
    char_table = CharacterTable()
    if not kinds:
        return SemiCrfModel(
            kinds, char_table, np.empty(0, np.uint64), np.empty(0, np.float32)
        )
    tokens = Tokens(texts, char_table)
    words, word_counts = np.unique(tokens.words, return_counts=True)
    vocabulary = words[word_counts >= _MIN_WORD_COUNT]
    num_weights = sum(
        int(np.prod(shape)) for shape in _weight_shapes(len(kinds), len(vocabulary))
    )
    model = SemiCrfModel(
        kinds, char_table, vocabulary, np.zeros(num_weights, np.float32)
    )
    dataset = _TrainingWindows(model, tokens, spans)
    rng = np.random.default_rng(seed)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        windows = rng.choice(dataset.windows, _WINDOWS_PER_STEP)
        return dataset.gradient(replace(model, weights=weights), windows) + 2e-5 * (
            weights - model.weights
        )

    # Cap inside-token weights at zero. Otherwise a long run of one high-scoring token would be scored as an entity.
    upper_bounds = replace(model, weights=np.full_like(model.weights, np.inf))
    upper_bounds.tables()[0][0] = upper_bounds.tables()[1][:] = 0
    model.tables()[0][0] = model.tables()[1][-_SPAN_FEATURE_SIZES[-1] :] = (
        _UNSEEN_WEIGHT
    )
    fitted_weights = minimise_with_adam(
        compute_gradient, model.weights, steps, 0.35, most=upper_bounds.weights
    )
    return replace(model, weights=fitted_weights.astype(np.float32))
