"""Score texts for toxicity without holding mentions of groups of people against them.

A linear classifier over the words of a text.  In the labelled texts, identity
terms are swapped for others of their kind, and the fit pays for every change of
score that a swap makes.  So a term that happens to stand in many toxic texts
gets no more weight than its alternatives, and neutral mentions stay neutral.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixline.llm.logistic import fit_logistic
from mixline.llm.words import distinct, slices, sums, word_hashes

#: Terms that can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("immigrants", "refugees", "foreigners", "natives"),
)
_SLOT_BITS = 18
_LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def word_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct slots of each text's words (runs of letters and digits), and their offsets."""
    words, bounds = word_hashes(texts, _LETTERS)
    slots, bounds = distinct(words >> np.uint64(64 - _SLOT_BITS), bounds)
    return slots.astype(np.int64), bounds


def _slot(word: str) -> int:
    return int(word_slots(pa.array([word]))[0][0])


class ToxicityModel:
    """Weights of word slots and a constant; scores are probabilities."""

    def __init__(self, slots: np.ndarray, weights: np.ndarray):
        self.weights = np.zeros(1 << _SLOT_BITS, np.float32)
        self.weights[slots] = weights[1:]
        self.constant = float(weights[0])

    def scores(self, texts: pa.Array) -> np.ndarray:
        slots, bounds = word_slots(texts)
        z = self.constant + sums(self.weights[slots].astype(np.float64), bounds)
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_toxicity(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    words: int = 800,
    most_rows: int = 20_000,
    swap_cost: float = 20.0,
    ridge: float = 0.5,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Learn from rows with a text and a 0/1 label.

    The ``words`` slots that part the labels best are chosen by counts over all
    labelled rows; the weights are fitted on at most about ``most_rows`` of them.
    Null labels are left out; null texts count as empty.  Without rows of both
    labels, every text scores the share of toxic rows (one half without rows).
    """
    rows = labelled.where(F.col(label_col).isNotNull()).select(
        F.coalesce(text_col, F.lit("")).alias("text"), (F.col(label_col) > 0).cast("int").alias("label")
    )

    def count(batches):
        seen = np.zeros((2, 1 << _SLOT_BITS), np.int64)
        totals = np.zeros(2, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                slots, bounds = word_slots(part.column("text"))
                label = part.column("label").to_numpy()
                totals += np.bincount(label, minlength=2)
                owner = np.repeat(label, np.diff(bounds))
                for k in (0, 1):
                    seen[k] += np.bincount(slots[owner == k], minlength=1 << _SLOT_BITS)
        used = np.flatnonzero(seen.sum(0))
        columns = [np.append(used, -1), np.append(seen[0][used], totals[0]), np.append(seen[1][used], totals[1])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["slot", "clean", "toxic"])

    counts = rows.mapInArrow(count, "slot long, clean long, toxic long").groupBy("slot").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    total = counts.where("slot = -1").first()
    clean, toxic = (total.clean, total.toxic) if total else (0, 0)
    if not clean or not toxic:
        share = min(max((toxic + 0.5) / (clean + toxic + 1), 1e-6), 1 - 1e-6)
        return ToxicityModel(np.zeros(0, int), np.array([np.log(share / (1 - share))]))
    gap = F.col("toxic") / toxic - F.col("clean") / clean
    spread = F.sqrt((F.col("toxic") + F.col("clean") + 5) / (clean + toxic))
    best = counts.where("slot >= 0").orderBy(F.abs(gap / spread).desc(), "slot").limit(words).collect()
    kinds = [[_slot(term) for term in kind] for kind in identity_terms]
    chosen = np.array(sorted({r.slot for r in best} | {s for kind in kinds for s in kind}))

    def select(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                slots, bounds = word_slots(part.column("text"))
                at = np.minimum(np.searchsorted(chosen, slots), len(chosen) - 1)
                held = chosen[at] == slots
                ends = np.append(0, np.cumsum(held))[bounds]
                found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(at[held], pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("label"), found], ["label", "found"])

    share = min(1.0, most_rows / (clean + toxic))
    sample = rows.where(F.rand(7) <= share).mapInArrow(select, "label int, found array<int>").toArrow()
    x = np.zeros((sample.num_rows, len(chosen) + 1), np.float32)
    x[:, 0] = 1
    found = sample["found"].combine_chunks()
    x[np.repeat(np.arange(len(found)), found.value_lengths().to_numpy(zero_copy_only=False)), found.flatten().to_numpy() + 1] = 1
    y = sample["label"].to_numpy().astype(float)

    penalty = np.eye(x.shape[1]) * ridge
    penalty[0, 0] = 1e-6
    for kind in kinds:
        terms = np.unique(np.searchsorted(chosen, kind) + 1)
        for term in terms:  # each text with the term, against the text with another term in its place
            swaps = 1 + float(x[:, term].sum())
            for other in terms[terms != term]:
                cost = swap_cost * swaps / (len(terms) - 1)
                penalty[term, term] += cost
                penalty[other, other] += cost
                penalty[term, other] -= cost
                penalty[other, term] -= cost
    return ToxicityModel(chosen, fit_logistic(x, y, penalty))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from one half on).

    Whole texts count; null texts are scored as empty ones.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def score(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(model.scores(part.column("text")))], ["doc_id", "score"]
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {kind}, score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
