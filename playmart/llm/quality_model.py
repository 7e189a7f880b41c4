"""Document quality classifier: logistic regression on text style features."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from operator import eq
from string import ascii_uppercase, digits, punctuation

import numpy as np
from pyspark.sql import Column, DataFrame

from playmart.llm.texts import map_texts
from playmart.llm.training import fit_logistic, sample_labelled_docs

# Blank text has no training value, regardless of the labels or its site's score.
BLANK_LOG_ODDS = -30.0

_SENTENCE_PUNCTUATION = b".,;:?'\"()-"
_CHARACTER_CLASSES = (
    ascii_uppercase.encode(),
    digits.encode(),
    _SENTENCE_PUNCTUATION,
    punctuation.encode().translate(None, _SENTENCE_PUNCTUATION),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in char_class for byte in range(256)] for char_class in _CHARACTER_CLASSES],
    int,
)


def text_features(text: bytes) -> list[float]:
    """Extract document-level features that apply to any whitespace-delimited language.

    Ratio features, also included as square roots, cover characters (uppercase, digits, sentence
    punctuation, other symbols), words (consecutive repeats, distinct words, the most frequent
    word) and lines (duplicates, terminal punctuation). Length features are the logs of bytes per
    word, words per line and word count.
    """
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    n_bytes, n_words, n_lines = (max(len(part), 1) for part in (text, words, lines))
    ratios = [
        *_BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes,
        sum(map(eq, words, words[1:])) / n_words,
        len(word_counts) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines) / n_lines,
    ]
    lengths = (n_bytes / n_words, n_words / n_lines, n_words)
    return [*ratios, *map(math.sqrt, ratios), *map(math.log, lengths)]


@dataclass(frozen=True)
class QualityModel:
    """Weights for ``text_features``, plus each feature's training range, used for clipping."""

    intercept: float
    weights: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    def log_odds(self) -> Column:
        """Return the log-odds that ``text`` is high quality; ``BLANK_LOG_ODDS`` if null or blank."""

        def score_text(text: bytes) -> float:
            if not text.strip():
                return BLANK_LOG_ODDS
            features = np.clip(text_features(text), self.least, self.greatest)
            return self.intercept + float(features @ self.weights)

        return map_texts(score_text, "double")


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Train on ``docs.text`` and the binary ``labels.quality``, joined on ``doc_id``.

    Samples at most ``max_examples`` documents (see ``sample_labelled_docs``) and excludes blank
    ones. If none remain, the model gives every non-blank text log-odds of 0.
    """
    sample = sample_labelled_docs(docs, labels, "quality", max_examples).where(
        r"text RLIKE r'\S'"
    )
    table = sample.select(
        "label", map_texts(text_features, "array<double>").alias("x")
    ).toArrow()
    zeros = np.zeros(len(text_features(b"")))
    if not len(table):
        return QualityModel(0.0, zeros, zeros, zeros)
    features = table["x"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-6
    coefficients = fit_logistic(
        (features - mean) / std, table["label"].to_numpy(), penalty=1.0
    )
    weights = coefficients[1:] / std
    intercept = float(coefficients[0] - mean @ weights)
    return QualityModel(intercept, weights, features.min(axis=0), features.max(axis=0))
