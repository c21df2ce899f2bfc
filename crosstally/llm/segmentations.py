"""Sample distinct SentencePiece segmentations of a text, for subword regularisation and marginal likelihoods.

Adding Gumbel noise to every segmentation's log probability and taking the top k samples k of them without
replacement (Kool, van Hoof and Welling 2019). A-star search finds that top k without enumerating the segmentations
(Maddison, Tarlow and Minka 2014): a *branch* is a set of segmentations with a common prefix, and its priority is
its maximum perturbed score, which can be sampled directly from the branch's total probability.
"""

from __future__ import annotations

import heapq
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.functions.columns import column
from crosstally.llm.lattice import Lattice, Vocabulary
from crosstally.llm.ragged import to_list_array, lengths_to_row_indices
from crosstally.llm.tables import (
    Batches,
    text_batches,
    sanitized_text,
    with_computed_columns,
)

# Text bytes per lattice. A lattice uses about 100 times the memory of its input text.
_LATTICE_BYTES = 1 << 20

_SAMPLES_SCHEMA = "samples array<struct<ids: array<int>, log_prob: double, log_inclusion: double>>, round_trip boolean"


def sample_segmentations(
    documents: DataFrame,
    model_path: str,
    samples: int = 3,
    *,
    alpha: float = 1.0,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add a ``samples`` column of distinct segmentations of the full text, in sampling order.

    A text with fewer segmentations than requested gets all of them. Each sample has ``ids``, ``log_prob`` (normalized
    over the text's segmentations, with piece probabilities raised to ``alpha``) and ``log_inclusion`` (its log
    inclusion probability). Weighting samples by probability divided by inclusion probability gives unbiased
    estimates. ``round_trip`` is true if every sample decodes back to the text.

    Sampling is deterministic given the text, the ``key`` column and ``seed``, so duplicate rows get the same samples,
    as do identical texts with a null key. A null or empty text has one segmentation, with no ids.
    """
    if samples < 1:
        raise ValueError("At least one sample is needed")
    inputs = [sanitized_text(), F.xxhash64(F.lit(seed), column(key)).alias("seed")]
    return with_computed_columns(
        documents,
        inputs,
        partial(_sample_batches, Vocabulary.load(model_path, alpha), samples),
        _SAMPLES_SCHEMA,
    )


def decode_segmentations(
    df: DataFrame, model_path: str, ids_col: str = "ids"
) -> DataFrame:
    """Decode a column of token ids into ``text``. Control ids are skipped, and invalid UTF-8 becomes U+FFFD.

    The text is null if the array is null or contains a null or out-of-vocabulary id.
    """
    vocabulary = Vocabulary.load(model_path)
    all_ids_valid = F.forall(
        column(ids_col), lambda token_id: token_id.between(0, len(vocabulary.texts) - 1)
    )
    inputs = [F.when(all_ids_valid, column(ids_col)).alias("ids")]
    decoded = with_computed_columns(
        df, inputs, partial(_decode, vocabulary), "text binary"
    )
    return decoded.withColumn(
        "text",
        F.regexp_replace(F.make_valid_utf8(F.col("text").cast("string")), "^ ", ""),
    )


class _Branch(NamedTuple):
    """The paths that share the first ``depth`` edges of a sampled ``path`` and whose next edge is not in ``tried``."""

    negated_priority: float
    path: int
    depth: int
    tried: tuple[int, ...]


class _PerturbedAStarSearch:
    """Perturbed A-star search over the lattice paths of one text.

    The best child of a branch inherits its priority, so a branch popped from the agenda (a priority queue) can be
    completed by ordinary sampling. The sibling branches along that path are then queued, with Gumbel scores truncated
    at the popped branch's priority.
    """

    def __init__(self, lattice: Lattice, text: int, seed: int, wanted: int) -> None:
        self.lattice, self.wanted = lattice, wanted
        self.start, self.end = lattice.text_bounds[text : text + 2]
        self.random = np.random.default_rng(seed % 2**64)
        self.paths: list[np.ndarray] = []
        self.log_probs: list[float] = []
        self._agenda = [_Branch(-self.random.gumbel(), -1, 0, ())]
        self._taken: _Branch | None = None
        self._beginning = np.empty(0, np.intp)
        self._log_untried = -np.inf

    @property
    def threshold(self) -> float:
        """The highest perturbed score among the unsampled paths."""
        return -self._agenda[0].negated_priority if self._agenda else -np.inf

    def uniforms(self) -> np.ndarray:
        """Draw a new uniform random number for each byte of the text."""
        return self.random.random(self.end - self.start, np.float32)

    def take_branch(self) -> int:
        """Pop the highest-priority branch and return the byte offset from which to sample the rest of its path."""
        lattice = self.lattice
        self._taken = branch = heapq.heappop(self._agenda) if self._agenda else None
        if branch is None or not self.paths:
            return self.start if branch else self.end
        prefix = self.paths[branch.path][: branch.depth]
        offset = self.start + int(lattice.length[prefix].sum())
        node = lattice.node_at[offset]
        edges = [
            edge
            for edge in range(*lattice.first_edge[node : node + 2])
            if edge not in branch.tried
        ]
        edge = edges.pop(
            np.argmax(lattice.log_share[edges] + self.random.gumbel(size=len(edges)))
        )
        self._beginning, self._log_untried = np.append(
            prefix, edge
        ), np.logaddexp.reduce(lattice.log_share[edges])
        return offset + int(lattice.length[edge])

    def finish_path(self, suffix: np.ndarray) -> None:
        """Record the completed path and queue the sibling branches that the search can still reach."""
        if self._taken is None:
            return
        branch = self._taken
        path = np.concatenate([self._beginning, suffix])
        cum_log_probs = np.concatenate([[0.0], np.cumsum(self.lattice.log_share[path])])
        sibling_log_probs = self.lattice.log_others[path[branch.depth :]]
        if self.paths:
            sibling_log_probs[0] = self._log_untried
        perturbed = (
            cum_log_probs[branch.depth : -1]
            + sibling_log_probs
            - np.log(self.random.standard_exponential(len(sibling_log_probs)))
        )
        for _ in range(min(self.wanted - len(self.paths), len(perturbed))):
            best_idx = int(perturbed.argmax())
            if perturbed[best_idx] > -np.inf:
                depth = branch.depth + best_idx
                tried_edges = (*(() if best_idx else branch.tried), path[depth])
                negated_priority = np.logaddexp(
                    branch.negated_priority, -perturbed[best_idx]
                )
                heapq.heappush(
                    self._agenda,
                    _Branch(negated_priority, len(self.paths), depth, tried_edges),
                )
                perturbed[best_idx] = -np.inf
        self.paths.append(path)
        self.log_probs.append(cum_log_probs[-1])


def _sample_batches(vocabulary: Vocabulary, wanted: int, batches: Batches) -> Batches:
    for batch in text_batches(batches, _LATTICE_BYTES):
        texts = pc.if_else(
            pc.equal(batch["text"], ""),
            "",
            pc.binary_join_element_wise("", batch["text"], " "),
        )
        lattice = Lattice(vocabulary, texts)
        searches = [
            _PerturbedAStarSearch(lattice, text_idx, seed, wanted)
            for text_idx, seed in enumerate(batch["seed"].to_pylist())
        ]
        for _ in range(wanted):
            starts = np.array([search.take_branch() for search in searches])
            uniforms = np.concatenate([search.uniforms() for search in searches])
            for search, suffix in zip(searches, lattice.draw_paths(starts, uniforms)):
                search.finish_path(suffix)

        paths = [path for search in searches for path in search.paths]
        sample_counts = [len(search.paths) for search in searches]
        ids = to_list_array(lattice.piece[np.concatenate(paths)], list(map(len, paths)))
        log_probs = np.concatenate([search.log_probs for search in searches])
        log_inclusion = _log_inclusion(
            log_probs
            - np.repeat([search.threshold for search in searches], sample_counts)
        )
        samples = pa.StructArray.from_arrays(
            [ids, log_probs, log_inclusion], ["ids", "log_prob", "log_inclusion"]
        )
        is_mismatch = pc.not_equal(
            vocabulary.decode(ids),
            texts.cast(pa.binary()).take(lengths_to_row_indices(sample_counts)),
        )
        round_trip = (
            np.bincount(
                lengths_to_row_indices(sample_counts),
                is_mismatch.to_numpy(zero_copy_only=False),
            )
            == 0
        )
        yield pa.record_batch(
            {"samples": to_list_array(samples, sample_counts), "round_trip": round_trip}
        )


def _log_inclusion(margins: np.ndarray) -> np.ndarray:
    """Return ``log P(log_prob + Gumbel noise > threshold)``, where ``margins`` is ``log_prob - threshold``."""
    return np.where(
        margins < -30, margins, np.log(-np.expm1(-np.exp(np.clip(margins, -30, 30))))
    )


def _decode(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for batch in batches:
        yield pa.record_batch(
            {
                "text": pc.if_else(
                    batch["ids"].is_valid(), vocabulary.decode(batch["ids"]), None
                )
            }
        )
