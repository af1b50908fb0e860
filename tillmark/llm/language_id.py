"""Language identification with one interpolated Kneser-Ney character model per language (Chen and Goodman 1998).

The models are fitted on a bounded sample, stored as sorted arrays of n-gram hashes and broadcast to the executors.
Each text is assigned the language with the lowest cross-entropy in bits per character. It is rejected if that
approaches the typical cross-entropy under a wrong language, using a threshold calibrated on all labelled texts.
The rejection check picks the best language per segment, so a text mixing two known languages is retained.

A model overrates its own training text, even if it is low-quality or mislabelled. To avoid this leakage, texts are
hashed into two folds, and each fold is scored by models fitted on the other.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from tillmark.frames import (
    collect_bounded,
    require_columns,
    create_small_df,
    repartition_if_skewed,
)
from tillmark.llm.arrays import (
    GOLDEN_GAMMA,
    MIB,
    to_binary_array,
    split_batches,
    to_byte_buffer,
    numbers,
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
    iter_slices,
)
from tillmark.llm.documents import (
    row_key,
    materialize_in_small_batches,
    select_unicode_texts,
    anti_join_keys,
)
from tillmark.llm.sharing import broadcast_model

UNDETERMINED = "und"
ORDER = 4
SAMPLE_BYTES = 4 * MIB
MAX_LANGUAGES = 1024
TOLERANCE = 0.9

# A text must exceed the threshold by this many bits in total, so one unusual word cannot get a short text rejected.
MIN_EVIDENCE_BITS = 64

# Cap the margin to the runner-up language. For other scripts it is so large that any text would pass.
MAX_MARGIN_BITS = 10

_NUM_CODE_POINTS = 0x110000
_FOLDS = 2
_STRETCH = 128
_ENTRY_DTYPE = np.dtype([("hash", "<u8"), ("value", "<f4")])
_MODEL_SCHEMA = (
    "label string, judged_fold int, grams array<binary>, contexts array<binary>"
)
_SCORE_SCHEMA = """doc_id bigint, key string, label string, characters int,
    lang_pred string, score double, bits double, mixed_bits double, rival_bits double"""


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= GOLDEN_GAMMA
    return hashes


class _SortedHashLookup:
    """A hash-to-value lookup table that uses binary search over sorted hashes."""

    def __init__(self, packed: bytes) -> None:
        entries = np.frombuffer(packed, _ENTRY_DTYPE)
        self._hashes = entries["hash"].copy()
        self._values = entries["value"].copy()

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(
            np.searchsorted(self._hashes, hashes), len(self._hashes) - 1
        )
        return np.where(self._hashes[indices] == hashes, self._values[indices], default)


def build_kneser_ney_tables(ngrams: np.ndarray) -> list[tuple[bytes, bytes]]:
    """Build the discounted n-gram probabilities and context backoff weights for each order, starting at 1.

    The highest order uses raw counts. Lower orders use continuation counts (distinct preceding characters).
    """
    tables = []
    while ngrams.shape[1]:
        hashes, first_indices, counts = np.unique(
            _hash_ngrams(ngrams), return_index=True, return_counts=True
        )
        ngrams = ngrams[first_indices]
        contexts, context_ids, num_successors = np.unique(
            _hash_ngrams(ngrams[:, :-1]), return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_ids, counts)
        n1 = np.sum(counts == 1) + 1
        n2 = np.sum(counts == 2) + 1
        discount = n1 / (n1 + 2 * n2)
        discounted = np.rec.fromarrays(
            [hashes, (counts - discount) / totals[context_ids]], _ENTRY_DTYPE
        )
        backoff = np.rec.fromarrays(
            [contexts, discount * num_successors / totals], _ENTRY_DTYPE
        )
        tables.insert(0, (discounted.tobytes(), backoff.tobytes()))
        ngrams = ngrams[:, 1:]
    return tables


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lower-case the texts and collapse each run of ASCII non-letters to one space, dropping leading runs."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    is_separator = (data < ord("a")) | ((data > ord("z")) & (data < 0x80))
    follows_separator = np.append(True, is_separator)
    follows_separator[offsets] = True
    mask = ~(is_separator & follows_separator[:-1])
    return to_binary_array(
        np.where(is_separator, ord(" "), data)[mask],
        lengths_to_offsets(segment_sums(mask, offsets)),
    ).view(pa.string())


def extract_char_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalised texts' n-grams as rows of code points, a validity mask, and the text offsets.

    Each text is left-padded with spaces. The mask excludes n-grams that end in the padding.
    """
    padded = pc.binary_replace_slice(_normalise_texts(texts), 0, 0, " " * order)
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    characters = " " * (order - 1) + str(to_byte_buffer(padded)[0].data, "utf-8")
    is_valid = np.ones(offsets[-1], bool)
    is_valid[concat_ranges(offsets[:-1], np.full(len(texts), order))] = False
    return (
        sliding_window_view(
            np.frombuffer(characters.encode("utf-32-le"), "<u4"), order
        ),
        is_valid,
        offsets,
    )


class LanguageModels:
    """Per-language character n-gram models, backed by tables from `build_kneser_ney_tables`."""

    def __init__(
        self, tables: Mapping[str, Sequence[tuple[bytes, bytes]]], order: int
    ) -> None:
        self.languages, self.order = sorted(tables), order
        self._tables = [
            [tuple(map(_SortedHashLookup, pair)) for pair in tables[language]]
            for language in self.languages
        ]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context, per language."""
        result = np.full((len(self.languages), len(ngrams)), 1 / _NUM_CODE_POINTS)
        for length in range(1, self.order + 1):
            ngram_ids, unique_hashes = pd.factorize(
                _hash_ngrams(ngrams[:, -length:]), sort=True
            )
            context_ids, contexts = pd.factorize(
                _hash_ngrams(ngrams[:, -length:-1]), sort=True
            )
            for language_probs, tables in zip(result, self._tables):
                discounted, backoff = tables[length - 1]
                language_probs *= backoff.get(contexts, 1)[context_ids]
                language_probs += discounted.get(unique_hashes, 0)[ngram_ids]
        return result

    def bits_per_character(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the cross-entropy of each full text (rows) under each language (columns), and under their mixture.

        The mixture scores each segment of a text with the language that has the lowest cross-entropy on it.
        """
        ngrams, is_valid, offsets = extract_char_ngrams(texts, self.order)
        num_segments = -(-np.diff(offsets) // _STRETCH)
        starts = (
            np.repeat(offsets[:-1], num_segments)
            + concat_ranges(0, num_segments) * _STRETCH
        )
        bits = np.zeros((len(starts), len(self.languages)))
        for start, end, batch_offsets in iter_slices(
            np.append(starts, offsets[-1]), MIB
        ):
            ngram_ids, unique_hashes = pd.factorize(
                _hash_ngrams(ngrams[start:end]), size_hint=2**16
            )
            unique_indices = np.empty(len(unique_hashes), int)
            unique_indices[ngram_ids] = np.arange(start, end)
            ngram_ids[~is_valid[start:end]] = len(unique_hashes)
            for language_idx, costs in enumerate(
                -np.log2(self.probabilities(ngrams[unique_indices]))
            ):
                bits[:, language_idx] += segment_sums(
                    np.append(costs, 0).take(ngram_ids), batch_offsets, float
                )
        totals = np.add.reduceat(
            np.column_stack([bits, bits.min(axis=1)]),
            lengths_to_offsets(num_segments)[:-1],
        )
        totals /= np.maximum(np.diff(offsets) - self.order, 1)[:, None]
        return totals[:, :-1], totals[:, -1]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Trains language models on a DataFrame's `lang` labels and classifies all of its texts.

    `sample_bytes` limits the training sample, and therefore the model size. This budget is split equally across
    languages and folds, and whole texts within that budget are sampled by hash. Each language's shortest text is
    used in both folds, truncated if needed, so even the rarest language gets models. `tolerance` interpolates the
    rejection threshold between the median cross-entropy under the correct language (0) and the runner-up (1).
    """

    order: int = ORDER
    sample_bytes: int = SAMPLE_BYTES
    tolerance: float = TOLERANCE

    def identify(self, docs: DataFrame, learn_from: Column | None = None) -> DataFrame:
        """Return `doc_id`, `lang_pred`, `score`, `bits_per_char` and `rejected` for each input row.

        Training uses the rows that match `learn_from` (all by default), have a `lang` and contain a letter.
        Predictions depend only on the text, with ties going to the first language in code point order. `score` is
        the best language's per-character likelihood, normalised across languages. Texts that are null or have no
        letters are labelled `und`, score 0 and are rejected. Without training data, all texts are labelled `und`,
        but only null or letterless ones are rejected. Duplicate rows and null IDs get no special treatment, other
        columns are ignored, and empty input gives an empty result.
        """
        return self._judge(docs, learn_from).drop("key")

    def drop_rejected(
        self, docs: DataFrame, learn_from: Column | None = None
    ) -> DataFrame:
        """Drop the rows that `identify` rejects, preserving all columns."""
        return anti_join_keys(
            docs,
            row_key(),
            self._judge(docs, learn_from).where("rejected").select("key"),
        )

    def _judge(self, docs: DataFrame, learn_from: Column | None) -> DataFrame:
        require_columns(docs, ["lang"], "documents")
        label = when(
            lit(True) if learn_from is None else learn_from, col("lang").cast("string")
        )
        texts = select_unicode_texts(docs, key=row_key(), label=label).withColumn(
            "lettered", col("text").rlike(r"\p{L}")
        )
        texts = texts.withColumns(
            {"label": expr("if(lettered, label, NULL)"), "fold": expr("hash(text) & 1")}
        )
        scored = materialize_in_small_batches(
            _score_languages(texts, self._fit(texts.where("label IS NOT NULL")))
        )
        joined = scored.join(broadcast(self._limits(scored)), "lang_pred", "left")
        exceeds_threshold = (
            f"(mixed_bits - most_bits) * characters > {MIN_EVIDENCE_BITS}"
        )
        rejected = expr(f"bits IS NULL OR ({exceeds_threshold}) IS TRUE AS rejected")
        return joined.select(
            "doc_id",
            "lang_pred",
            "score",
            col("bits").alias("bits_per_char"),
            rejected,
            "key",
        )

    def _fit(self, labelled: DataFrame) -> list[LanguageModels]:
        """Fit the models used to score each fold."""
        sample_key = f"pmod(xxhash64(text), {2**52}) / {2**52} AS draw"
        labelled = labelled.selectExpr("*", sample_key, "octet_length(text) size")
        totals = labelled.groupBy("label").agg(
            F.sum("size").alias("bytes"), expr("min_by(draw, (size, draw)) sure")
        )
        languages = collect_bounded(totals, MAX_LANGUAGES, "languages")
        budget = self.sample_bytes // (_FOLDS * max(len(languages), 1))
        order = self.order
        rates = [
            (row.label, _FOLDS * budget / row.bytes, row.sure) for row in languages
        ]
        rates = create_small_df(
            labelled.sparkSession, rates, "label string, rate double, sure double"
        )
        sample = labelled.join(broadcast(rates), "label").where(
            f"draw = sure OR draw < rate AND size <= {budget}"
        )
        scoring_fold = (
            "explode(if(draw = sure, array(0, 1), array(1 - fold))) AS judged_fold"
        )

        def fit(texts: pa.Table) -> pa.Table:
            sorted_texts = texts.sort_by("draw")["text"].combine_chunks()
            cutoff = np.searchsorted(
                to_byte_buffer(sorted_texts)[1], budget, side="right"
            )
            ngrams, is_valid, _ = extract_char_ngrams(sorted_texts[:cutoff], order)
            discounted, backoff = zip(
                *build_kneser_ney_tables(ngrams[np.flatnonzero(is_valid)[:budget]])
            )
            group_keys = {name: texts[name][:1] for name in ("label", "judged_fold")}
            return pa.table(
                {**group_keys, "grams": [discounted], "contexts": [backoff]}
            )

        # The sample is small but expensive to fit, so repartition to keep it from being coalesced into one task.
        training = sample.selectExpr("label", "text", "draw", scoring_fold).distinct()
        training = training.repartition(
            8 * max(len(languages), 1), "label", "judged_fold"
        )
        tables: list[dict] = [{} for _ in range(_FOLDS)]
        for row in (
            training.groupBy("label", "judged_fold")
            .applyInArrow(fit, _MODEL_SCHEMA)
            .toArrow()
            .to_pylist()
        ):
            tables[row["judged_fold"]][row["label"]] = list(
                zip(row["grams"], row["contexts"])
            )
        return [LanguageModels(fold_tables, order) for fold_tables in tables]

    def _limits(self, scored: DataFrame) -> DataFrame:
        """Compute rejection thresholds in bits per character, with at most one row per language."""
        median, runner_up_median = (
            percentile_approx(F.round(name, 2), 0.5) for name in ("bits", "rival_bits")
        )
        threshold = median + self.tolerance * least(
            runner_up_median - median, lit(MAX_MARGIN_BITS)
        )
        # Related languages have small margins, so set a floor to avoid rejecting their valid texts.
        floor = 2 * percentile_approx(F.round("bits", 2), 0.9) - median + 0.5
        return (
            scored.where("label = lang_pred")
            .groupBy("lang_pred")
            .agg(greatest(threshold, floor).alias("most_bits"))
        )


def _score_languages(texts: DataFrame, models: Sequence[LanguageModels]) -> DataFrame:
    models_bc = broadcast_model(texts.sparkSession, models)
    languages = models[0].languages

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = np.array(languages or [UNDETERMINED], object)
        for batch in split_batches(batches, 4 * MIB):
            has_letter, folds = numbers(batch, "lettered", "fold")
            bits = np.zeros((len(batch), len(labels)))
            mixed_bits = np.zeros(len(batch))
            for fold in np.unique(folds) if languages else ():
                mask = folds == fold
                bits[mask], mixed_bits[mask] = models_bc.value[fold].bits_per_character(
                    batch["text"].filter(mask)
                )
            best_bits = bits.min(axis=1)
            # With only one language, use a uniform distribution over code points as the runner-up.
            runner_up_bits = (
                np.partition(bits, 1)[:, 1]
                if len(labels) > 1
                else np.full(len(batch), np.log2(_NUM_CODE_POINTS))
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("doc_id", "key", "label")},
                    "characters": pc.utf8_length(batch["text"]),
                    "lang_pred": pa.array(
                        np.where(has_letter, labels[bits.argmin(axis=1)], UNDETERMINED),
                        pa.string(),
                    ),
                    "score": (has_letter & bool(languages))
                    / np.exp2(best_bits[:, None] - bits).sum(axis=1),
                    "bits": pa.array(best_bits, mask=~has_letter),
                    "mixed_bits": mixed_bits,
                    "rival_bits": runner_up_bits,
                }
            )

    return repartition_if_skewed(texts).mapInArrow(score, _SCORE_SCHEMA)
