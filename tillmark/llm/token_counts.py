"""Count tokens under a unigram model, using a trie to share Viterbi computation across common prefixes.

The best segmentation of a prefix does not depend on what follows it. The distinct pre-tokens in a batch of texts
are therefore inserted into a trie, the Viterbi forward score is computed once per node, and each pre-token's
terminal node holds its token count. These counts are summed per text, which needs no shuffle.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillmark.frames import repartition_if_skewed
from tillmark.llm.arrays import (
    MIB,
    split_batches,
    run_start_mask,
    distinct_words,
    to_byte_buffer,
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
)
from tillmark.llm.documents import select_texts
from tillmark.llm.sharing import broadcast_model

PRE_TOKEN_BYTES = 512

_COUNT_SCHEMA = "doc_id bigint, n_words bigint, n_tokens bigint, log_probability double"
_PRE_TOKENS_PER_TRIE = 65_536
_FALLBACK_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """A byte-level automaton of pieces. State 0 is the start; edge i, `256 * state + byte`, leads to state i + 1."""

    edges: np.ndarray
    scores: np.ndarray
    fallback_score: float

    @classmethod
    def from_scores(cls, piece_scores: Mapping[str, float]) -> "UnigramVocabulary":
        """Build a vocabulary from natural log probabilities. A leading space marks a word-initial piece.

        Byte fallback ensures that any text can be segmented: each byte is also a token, scored below every piece.
        """
        encoded_scores = {
            piece.encode(): score for piece, score in piece_scores.items()
        }
        prefixes = {
            piece[:end] for piece in encoded_scores for end in range(len(piece) + 1)
        }
        by_depth = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        states = {prefix: state for state, prefix in enumerate(by_depth)}
        edges = np.array(
            [256 * states[prefix[:-1]] + prefix[-1] for prefix in states if prefix]
        )
        scores = np.array([encoded_scores.get(prefix, -np.inf) for prefix in states])
        return cls(edges, scores, min(piece_scores.values()) - _FALLBACK_PENALTY)

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each state and symbol, or 0 if there is no such transition."""
        edge_keys = 256 * states + symbols
        indices = np.minimum(
            np.searchsorted(self.edges, edge_keys), len(self.edges) - 1
        )
        return np.where(self.edges[indices] == edge_keys, indices + 1, 0)


def read_piece_scores(model_path: str) -> dict[str, float]:
    """Read the log probability of each piece from a SentencePiece model file.

    Unigram models store these directly. BPE models only rank their pieces, so probabilities are assigned by Zipf's
    law. Token counts then reflect the most likely segmentation, which may differ from the one BPE merges produce.
    """
    model = SentencePieceProcessor(model_file=model_path)
    special_checks = model.is_control, model.is_unknown, model.is_byte, model.is_unused
    ids = [
        piece
        for piece in range(model.get_piece_size())
        if not any(check(piece) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece) for piece in ids])
    if (scores == np.rint(scores)).all():
        frequencies = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(frequencies / frequencies.sum())
    return {
        model.id_to_piece(piece).replace("▁", " "): score
        for piece, score in zip(ids, scores.tolist())
    }


@dataclass(frozen=True)
class _Level:
    """The trie nodes at one depth, with the partial piece matches active at each node.

    A match is a vocabulary state, plus the forward score and token count of the node where the match started.
    """

    scores: np.ndarray
    counts: np.ndarray
    match_offsets: np.ndarray
    match_states: np.ndarray
    match_scores: np.ndarray
    match_counts: np.ndarray

    @classmethod
    def root(cls) -> "_Level":
        return cls(
            np.zeros(1),
            np.zeros(1, int),
            np.arange(2),
            np.zeros(1, int),
            np.zeros(1),
            np.zeros(1, int),
        )

    def children(
        self, parents: np.ndarray, symbols: np.ndarray, vocabulary: UnigramVocabulary
    ) -> "_Level":
        """Build the next level by extending `parents` with `symbols`. Score ties are broken by fewest tokens."""
        num_parent_matches = np.diff(self.match_offsets)[parents]
        matches = concat_ranges(self.match_offsets[parents], num_parent_matches)
        nodes = np.repeat(np.arange(len(parents)), num_parent_matches)
        states = vocabulary.step(self.match_states[matches], symbols[nodes])
        active = np.flatnonzero(states)
        nodes = nodes[active]
        states = states[active]
        matches = matches[active]
        start_scores = self.match_scores[matches]
        start_counts = self.match_counts[matches]

        fallback_scores = self.scores[parents] + vocabulary.fallback_score
        candidate_scores = start_scores + vocabulary.scores[states]
        scores = fallback_scores.copy()
        np.maximum.at(scores, nodes, candidate_scores)
        counts = np.where(
            scores == fallback_scores, self.counts[parents] + 1, np.iinfo(int).max
        )
        is_best = candidate_scores == scores[nodes]
        np.minimum.at(counts, nodes[is_best], start_counts[is_best] + 1)

        num_active_matches = np.bincount(nodes, minlength=len(parents))
        ends = np.cumsum(num_active_matches)
        pairs = (states, 0), (start_scores, scores), (start_counts, counts)
        match_arrays = (
            np.insert(active_values, ends, new_values)
            for active_values, new_values in pairs
        )
        return _Level(
            scores, counts, lengths_to_offsets(num_active_matches + 1), *match_arrays
        )


def _score_pre_tokens(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    vocabulary: UnigramVocabulary,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pre-token's token count and score. Expects sorted input, so that shared prefixes are adjacent."""
    counts = np.zeros(len(starts), int)
    scores = np.zeros(len(starts))
    level = _Level.root()
    pending = np.arange(len(starts))
    nodes = np.zeros(len(starts), int)
    while len(pending):
        symbols = data[starts]
        is_new = run_start_mask(256 * nodes + symbols)
        level = level.children(nodes[is_new], symbols[is_new], vocabulary)
        nodes, starts = np.cumsum(is_new) - 1, starts + 1
        done = starts == ends[pending]
        counts[pending[done]], scores[pending[done]] = (
            level.counts[nodes[done]],
            level.scores[nodes[done]],
        )
        pending = pending[~done]
        nodes = nodes[~done]
        starts = starts[~done]
    return counts, scores


def segment_words(
    words: pa.Array, vocabulary: UnigramVocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and log probability of each word's best segmentation."""
    order = pc.sort_indices(words).to_numpy()
    data, offsets = to_byte_buffer(
        pc.binary_replace_slice(words.take(order), 0, 0, " ")
    )
    pre_token_counts = -(-np.diff(offsets) // PRE_TOKEN_BYTES)
    starts = (
        np.repeat(offsets[:-1], pre_token_counts)
        + concat_ranges(0, pre_token_counts) * PRE_TOKEN_BYTES
    )
    for _ in range(3):
        starts -= (data[starts] & 0xC0) == 0x80
    ends = np.append(starts[1:], len(data))
    counts = np.zeros(len(starts), int)
    scores = np.zeros(len(starts))
    for chunk_start in range(0, len(starts), _PRE_TOKENS_PER_TRIE):
        chunk = slice(chunk_start, chunk_start + _PRE_TOKENS_PER_TRIE)
        counts[chunk], scores[chunk] = _score_pre_tokens(
            data, starts[chunk], ends[chunk], vocabulary
        )
    word_idx = np.repeat(order.astype(int), pre_token_counts)
    return np.bincount(word_idx, counts, len(words)).astype(int), np.bincount(
        word_idx, scores, len(words)
    )


def count_tokens(docs: DataFrame, piece_scores: Mapping[str, float]) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and the tokens' natural `log_probability` for each input row.

    A pre-token is a word with a leading space. Pre-tokens longer than PRE_TOKEN_BYTES are split at character
    boundaries. Text that is null or has no words gets a count of 0. Duplicate rows and null ids are processed like
    any other row, other columns are ignored, and empty input gives an empty result.
    """
    vocabulary = broadcast_model(
        docs.sparkSession, UnigramVocabulary.from_scores(piece_scores)
    )

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 16 * MIB):
            words, indices, offsets = distinct_words(batch["text"])
            counts, scores = segment_words(words, vocabulary.value)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(offsets).astype(np.int64),
                    "n_tokens": segment_sums(counts[indices], offsets),
                    "log_probability": segment_sums(scores[indices], offsets, float),
                }
            )

    return repartition_if_skewed(select_texts(docs)).mapInArrow(
        count_partition_tokens, _COUNT_SCHEMA
    )
