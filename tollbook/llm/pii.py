"""Finding and redacting e-mail addresses, IP addresses, payment cards and phone numbers.

Strict formats are always taken. Looser generators add overlapping candidates, boosted trees score them by format and
context, and a threshold per kind selects among them. Detection is one pass over the corpus with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length, xxhash64

from tollbook.llm.boosting import BoostedTrees, fit_calibration, fit_trees, sigmoid
from tollbook.llm.pii_candidates import (
    HINT,
    KINDS,
    N_FEATURES,
    Span,
    describe,
    propose,
    strict_spans,
)
from tollbook.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    readable_text,
    small_batches,
)

_CANDIDATES_AT_ONCE = 4096
_FINDINGS = "array<struct<kind: string, start: int, end: int, strict: boolean, probability: double>>"
_FINDING = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "strict": pa.bool_(),
        "probability": pa.float64(),
    }
)


@dataclass(frozen=True)
class Detector:
    """The trees, the line that calibrates their margins, and the probability that each kind must reach."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """How likely each candidate is to be personal data."""
        slope, intercept = self.calibration
        return sigmoid(slope * self.trees.margins(features) + intercept)


def fit_detector(
    labelled: DataFrame, max_candidates: int = 50_000, precision: float = 0.99
) -> Detector:
    """Learn from rows of ``text`` and its true ``spans``, each a ``kind``, ``start`` and ``end``.

    At most ``max_candidates`` candidates, chosen by hash, are used. Those of a third of the texts are held out, to
    calibrate the scores and to find each kind's threshold: the lowest, from one half up, that gives ``precision``.
    """
    texts = labelled.select(xxhash64("text").alias("origin"), readable_text(), "spans")
    candidates = map_batches(
        texts,
        _label_candidates,
        "origin long, features array<double>, is_personal boolean",
    )
    origins, features, truth = (
        candidates.orderBy(xxhash64("origin", "features"))
        .limit(max_candidates)
        .toArrow()
    )
    rows, labels = (
        pc.list_flatten(features).to_numpy().reshape(-1, N_FEATURES),
        truth.to_numpy(),
    )
    held_out = origins.to_numpy() % 3 == 0
    if held_out.all() or not held_out.any():
        raise ValueError("The labelled texts hold too few candidates to learn from")

    trees = fit_trees(rows[~held_out], labels[~held_out])
    rows, labels = rows[held_out], labels[held_out]
    calibrated = Detector(
        trees, fit_calibration(trees.margins(rows), labels), thresholds={}
    )
    chances = calibrated.probabilities(rows)
    kinds = np.array(KINDS)[rows[:, 0].astype(int)]
    thresholds = {
        kind: _threshold(chances[kinds == kind], labels[kinds == kind], precision)
        for kind in KINDS
    }
    return replace(calibrated, thresholds=thresholds)


def find_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add ``pii``: the spans of every row's whole text, in code points, ordered by start and then by kind.

    Strict spans have probability 1 and may overlap. The others lie in no strict span and overlap no likelier one; of
    two equally likely, the longer and then the earlier wins. A null or empty text has no spans.
    Ids play no part, so repeated rows each get theirs. Other columns stay, bar an earlier ``pii``; no rows give none.
    """
    return docs.withColumn(
        "pii",
        map_texts(docs.sparkSession, partial(_find_in_texts, detector), _FINDINGS),
    )


def redact_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace the spans of ``find_pii`` in ``text`` by tags such as ``<EMAIL>``. Rows without any stay as they are.

    If the table has ``n_chars``, that follows the new text.
    """
    redacted = map_texts(docs.sparkSession, partial(_redact_texts, detector), "string")
    updates = {"text": redacted, "n_chars": length(redacted)}
    return docs.withColumns(
        {
            name: coalesce(new, name)
            for name, new in updates.items()
            if name in docs.columns
        }
    )


def _label_candidates(batches: Batches) -> Batches:
    for batch in small_batches(batches):
        rows = []
        for origin, text, spans in zip(*batch.to_pydict().values(), strict=True):
            truth = {(span["kind"], span["start"], span["end"]) for span in spans or []}
            rows += [
                {
                    "origin": origin,
                    "features": np.array(describe(text, span), float),
                    "is_personal": span in truth,
                }
                for span in propose(text)
            ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _threshold(chances: np.ndarray, labels: np.ndarray, precision: float) -> float:
    for threshold in [0.5, *np.unique(chances[chances > 0.5])]:
        taken = labels[chances >= threshold]
        if taken.sum() >= precision * len(taken):
            return float(threshold)
    return 1.0


def _likely_spans(detector: Detector, text: str) -> Iterator[tuple[float, Span]]:
    candidates = propose(text)
    while spans := list(islice(candidates, _CANDIDATES_AT_ONCE)):
        chances = detector.probabilities(
            np.array([describe(text, span) for span in spans], float)
        ).tolist()
        yield from (
            pair
            for pair in zip(chances, spans, strict=True)
            if pair[0] >= detector.thresholds[pair[1].kind]
        )


def _find(detector: Detector, text: str) -> list[tuple]:
    found = []
    in_strict = bytearray(len(text))
    in_added = bytearray(len(text))
    for kind, start, end in strict_spans(text):
        found.append((kind, start, end, True, 1.0))
        in_strict[start:end] = b"\1" * (end - start)
    likeliest_first = sorted(
        _likely_spans(detector, text),
        key=lambda pair: (-pair[0], pair[1].start - pair[1].end),
    )
    for chance, (kind, start, end) in likeliest_first:
        if not all(in_strict[start:end]) and not any(in_added[start:end]):
            found.append((kind, start, end, False, chance))
            in_added[start:end] = b"\1" * (end - start)
    return sorted(
        found, key=lambda finding: (finding[1], KINDS.index(finding[0]), finding[2])
    )


def _worth_reading(texts: pa.Array) -> list[str | None]:
    has_hint = np.asarray(pc.match_substring_regex(texts, HINT))
    return texts.take(pa.array(np.arange(len(texts)), mask=~has_hint)).to_pylist()


def _find_in_texts(detector: Detector, texts: pa.Array) -> pa.Array:
    return pa.array(
        [_find(detector, text) if text else [] for text in _worth_reading(texts)],
        pa.list_(_FINDING),
    )


def _redact_texts(detector: Detector, texts: pa.Array) -> pa.Array:
    """The new texts, with null for those that stay as they are."""
    redacted = [
        _redact(text, _find(detector, text)) if text else None
        for text in _worth_reading(texts)
    ]
    return pa.array(redacted, pa.string())


def _redact(text: str, found: list[tuple]) -> str | None:
    parts, done = [], 0
    for kind, start, end, *_ in found:
        if end > done:
            parts += [text[done:start], f"<{kind.upper()}>"]
            done = end
    return "".join(parts) + text[done:] if found else None
