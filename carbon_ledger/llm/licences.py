"""Detect licence statements with a paragraph classifier and confirm them against licence templates.

A multinomial logistic regression over word n-grams labels each paragraph with a licence family or 'unknown'. Positive
examples are augmented templates embedded in corpus paragraphs, and plain corpus paragraphs serve as 'unknown'. A
holdout set calibrates the confidence and the odds of 'unknown'. A prediction is confirmed if the paragraph contains
nearly all word pairs of one of the family's templates. The matched words are then removed and the remainder is
reclassified, since a paragraph may state several licences. A notice may also wrap across lines, so each line is
classified and confirmed again in a sliding window with the lines that follow it.
"""

import random
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    explode,
    get,
    lit,
    sort_array,
    split,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from carbon_ledger.llm import licence_templates as wording
from carbon_ledger.llm.arrays import (
    iter_chunk_slices,
    enumerate_groups,
    find_hashes,
    sum_by_group,
    build_list_array,
    is_run_start,
)
from carbon_ledger.llm.frames import sample_texts, with_struct_fields
from carbon_ledger.llm.texts import (
    ALPHANUMERIC,
    CHUNK_BYTES,
    Words,
    map_text,
    valid_text,
)

UNKNOWN = "unknown"

_NGRAM_OFFSETS = ((0,), (0, 1), (0, 1, 2))
_LICENCE_MATCH_SCHEMA = "struct<paragraph: long, family: string, probability: double, similarity: double, confirmed: boolean>"
_WORD_PATTERN = re.compile(r"[0-9a-z\x80-\U0010FFFF]+")

_EXAMPLES_PER_FAMILY = 300
_HOLDOUT_INTERVAL = 5
_STEPS = 60
_LEARNING_RATE = 0.3
_MOMENTUM = 0.8
_RIDGE = 1.0

WordPairs = frozenset[tuple[str, str]]


class LicenceMatch(NamedTuple):
    """A paragraph's predicted licence family, with its `similarity` to that family's nearest template."""

    paragraph: int
    family: str
    probability: float
    similarity: float
    confirmed: bool


@dataclass(frozen=True)
class LicenceModel:
    """A licence classifier and its templates. Model size depends on the templates, not on the corpus.

    Attributes:
        classes: 'unknown', followed by the licence families.
        grams: Hashes of the feature n-grams, in ascending order.
        weights: Contribution of each n-gram, when present, to each class's calibrated logit.
        bias: Logits for a paragraph with no feature n-grams.
        templates: Word pairs of each template, by family.
        min_similarity: Minimum fraction of a template's word pairs needed to confirm a prediction.
        separator: Regular expression that separates paragraphs.
    """

    classes: list[str]
    grams: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    templates: dict[str, list[WordPairs]]
    min_similarity: float
    separator: str

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return the class probabilities for each paragraph."""
        return _softmax(
            _Features.of(paragraphs, self.grams).times(self.weights) + self.bias
        )

    def findings(self, paragraphs: pa.Array) -> list[LicenceMatch]:
        """Return licence matches in paragraph order. Only a paragraph's first match may be unconfirmed."""
        matches = {}
        indices = range(len(paragraphs))
        is_first_pass = True
        while indices:
            probabilities = self.probabilities(paragraphs)
            remainders = {}
            for row in np.flatnonzero(probabilities.argmax(axis=1)):
                index = indices[row]
                family = self.classes[probabilities[row].argmax()]
                pairs = _extract_word_pairs(paragraphs[row].as_py())
                similarity, template = _find_nearest_template(
                    pairs, self.templates[family]
                )
                if confirmed := similarity >= self.min_similarity:
                    remainders[index] = _remove_template_match(pairs, template)
                if confirmed or is_first_pass:
                    match = LicenceMatch(
                        index,
                        family,
                        float(probabilities[row].max()),
                        similarity,
                        confirmed,
                    )
                    matches.setdefault((index, family), match)
            indices = list(remainders)
            paragraphs = pa.array(remainders.values(), pa.string())
            is_first_pass = False
        return sorted(matches.values(), key=lambda match: match.paragraph)

    def wrapped_findings(self, texts: pa.ListArray) -> list[LicenceMatch]:
        """Return the matches for every line in `texts`, reporting multi-line notices at their first line."""
        by_line = defaultdict(dict)
        for match in self.findings(texts.flatten()):
            by_line[match.paragraph][match.family] = match
        lookahead = max(
            (
                len(template)
                for templates in self.templates.values()
                for template in templates
            ),
            default=0,
        )
        window_matches = [
            (range(starts[match.paragraph], stops[match.paragraph]), match)
            for starts, stops, windows in _iter_line_windows(texts, lookahead)
            for match in self.findings(windows)
            if match.confirmed
        ]
        # Iterate in reverse so that windows starting on earlier lines do not duplicate a notice.
        for lines, match in reversed(window_matches):
            overlapping = [
                by_line[line] for line in lines if match.family in by_line[line]
            ]
            if not any(
                line_matches[match.family].confirmed for line_matches in overlapping
            ):
                for line_matches in overlapping:
                    del line_matches[match.family]
                by_line[lines.start][match.family] = match._replace(
                    paragraph=lines.start
                )
        return [match for line in sorted(by_line) for match in by_line[line].values()]


def train_licence_model(
    corpus: DataFrame,
    families: Mapping[str, wording.LicenceFamily] = wording.FAMILIES,
    *,
    sample_paragraphs: int = 1000,
    min_similarity: float = 0.85,
    separator: str = r"\n",
) -> LicenceModel:
    """Train a model on the templates of `families` and negative examples sampled from `corpus`.

    Args:
        corpus: DataFrame with a `text` column. May be empty.
        families: Licence families to classify.
        sample_paragraphs: Maximum number of corpus paragraphs to train on, sampled by hash. Paragraphs that match
            a template are excluded.
        min_similarity: See `LicenceModel`.
        separator: Paragraph separator regex. By default each line is a paragraph. Notices may span separators.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1.")
    phrases = {
        name: _build_licence_phrases(family) for name, family in families.items()
    }
    templates = {
        name: [frozenset(_extract_word_pairs(phrase)) for phrase in family_phrases]
        for name, family_phrases in phrases.items()
    }
    paragraphs = corpus.select(
        explode(split(valid_text("text"), separator)).alias("text"), lit(0).alias("all")
    )
    sample = (
        sample_texts(paragraphs.where("text != ''"), "all", sample_paragraphs)
        .toArrow()["text"]
        .sort()
    )
    negatives = [
        paragraph
        for paragraph in sample.to_pylist()
        if all(
            _find_nearest_template(_extract_word_pairs(paragraph), family_templates)[0]
            < min_similarity
            for family_templates in templates.values()
        )
    ]

    # N-grams absent from the synthetic examples could only indicate 'unknown', which the bias already covers.
    synthetic_texts, _ = zip(*_generate_examples(families, phrases, []), strict=True)
    vocabulary = np.unique(
        _tokenize(pa.array(synthetic_texts)).gram_hashes(_NGRAM_OFFSETS)[1]
    )
    texts, labels = zip(*_generate_examples(families, phrases, negatives), strict=True)
    texts, labels = pa.array(texts), np.array(labels)
    is_holdout = np.arange(len(labels)) % _HOLDOUT_INTERVAL == 0
    weights, bias = _fit_logistic_regression(
        _Features.of(texts.filter(~is_holdout), vocabulary),
        labels[~is_holdout],
        len(families) + 1,
    )
    scale, shift = _calibrate(
        _Features.of(texts.filter(is_holdout), vocabulary).times(weights) + bias,
        labels[is_holdout],
    )
    weights = (scale * weights).astype(np.float32)
    bias = (scale * bias + shift).astype(np.float32)
    return LicenceModel(
        [UNKNOWN, *families],
        vocabulary,
        weights,
        bias,
        templates,
        min_similarity,
        separator,
    )


def scan_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Classify every paragraph of each `text` in a single scan without a shuffle.

    Each paragraph gets its most probable class, with ties going to the earlier class. Null and empty texts have no
    matches. Rows are classified independently, so duplicate rows get the same result and empty input gives empty
    output. Other columns are preserved unless their names collide with an output column. A notice may span any number
    of lines, but a line without words ends it.

    Returns:
        `docs` with `findings`, a list of `LicenceMatch` with zero-based paragraph indices; `licences`, the confirmed
        families in alphabetical order; and `licence`, the family of the first confirmed match, or 'unknown'.
    """
    matches_type = to_arrow_type(DataType.fromDDL(f"array<{_LICENCE_MATCH_SCHEMA}>"))

    def scan_batch(texts: pa.Array) -> pa.Array:
        paragraphs = pc.split_pattern_regex(texts, model.separator)
        offsets = paragraphs.offsets.to_numpy()
        matches_by_text = [[] for _ in range(len(texts))]
        for match in model.wrapped_findings(paragraphs):
            text_index = np.searchsorted(offsets, match.paragraph, "right") - 1
            matches_by_text[text_index].append(
                match._replace(paragraph=match.paragraph - offsets[text_index])
            )
        return pa.array(matches_by_text, matches_type)

    scanned = with_struct_fields(
        docs,
        struct(
            map_text("text", scan_batch, f"array<{_LICENCE_MATCH_SCHEMA}>").alias(
                "findings"
            )
        ),
    )
    confirmed_families = F.filter("findings", lambda match: match["confirmed"])[
        "family"
    ]
    licence = coalesce(get(confirmed_families, 0), lit(UNKNOWN))
    return scanned.withColumns(
        {"licences": sort_array(array_distinct(confirmed_families)), "licence": licence}
    )


@dataclass(frozen=True)
class _Features:
    """A sparse binary matrix in coordinate (COO) format, with entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, paragraphs: pa.Array, vocabulary: np.ndarray) -> "_Features":
        paragraph_indices, hashes = _tokenize(paragraphs).gram_hashes(_NGRAM_OFFSETS)
        in_vocabulary, columns = find_hashes(vocabulary, hashes)
        entries = np.sort(paragraph_indices[in_vocabulary] * len(vocabulary) + columns)
        return cls(
            *np.divmod(entries[is_run_start(entries)], len(vocabulary)),
            (len(paragraphs), len(vocabulary)),
        )

    def transposed(self) -> "_Features":
        order = self.columns.argsort(kind="stable")
        return type(self)(self.columns[order], self.rows[order], self.shape[::-1])

    def times(self, dense: np.ndarray) -> np.ndarray:
        return sum_by_group(
            dense[self.columns],
            np.searchsorted(self.rows, np.arange(self.shape[0] + 1)),
        )


def _iter_line_windows(
    texts: pa.ListArray, lookahead: int
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Concatenate each line with the lines that contain the next `lookahead` words.

    A window stops at the end of its text or at a line without words. Yields chunks of start line indices, exclusive
    stop line indices and window texts.
    """
    lines = texts.flatten()
    text_stops = texts.offsets.to_numpy()[1:]
    words = _tokenize(lines)
    blank_lines = np.flatnonzero(words.counts == 0)
    breaks = np.sort(np.concatenate([text_stops, blank_lines, blank_lines + 1]))
    line_indices = np.arange(len(lines))
    stops = np.searchsorted(words.bounds, words.bounds[1:] + lookahead)
    stops = np.minimum(stops, breaks[np.searchsorted(breaks, line_indices, "right")])
    starts = np.flatnonzero(stops > line_indices + 1)
    stops = stops[starts]
    for chunk in iter_chunk_slices(
        words.offsets[stops] - words.offsets[starts], CHUNK_BYTES
    ):
        window_indices, positions = enumerate_groups(stops[chunk] - starts[chunk])
        windows = build_list_array(
            lines.take(starts[chunk][window_indices] + positions),
            window_indices,
            len(starts[chunk]),
        )
        yield starts[chunk], stops[chunk], pc.binary_join(
            windows, pa.scalar(" ", lines.type)
        )


def _build_licence_phrases(family: wording.LicenceFamily) -> list[str]:
    """Return the minimal phrases that declare a licence in `family`."""
    grants = [
        grant.format(name) for grant in wording.GRANT_TEMPLATES for name in family.names
    ]
    return [
        *grants,
        *(
            f"SPDX-License-Identifier: {identifier}"
            for identifier in family.identifiers
        ),
        *family.clauses,
    ]


def _generate_examples(
    families: Mapping[str, wording.LicenceFamily],
    phrases: Mapping[str, list[str]],
    negatives: Sequence[str],
) -> Iterator[tuple[str, int]]:
    """Yield (paragraph, class index) examples. About half of the synthetic ones are embedded between `negatives`."""
    # Separate RNGs keep the synthetic wording independent of the corpus paragraphs.
    phrase_rng = random.Random(0)
    context_rng = random.Random(1)

    def augment(phrase: str) -> str:
        text = f"{phrase_rng.choice(wording.NOTICE_PREFIXES)} {phrase} {phrase_rng.choice(wording.NOTICE_SUFFIXES)}"
        return (
            f" {text} ".join(context_rng.choices(negatives, k=2))
            if negatives and context_rng.random() < 0.5
            else text
        )

    names = [name for family in families.values() for name in family.names]
    mentions = [
        mention.format(name)
        for name in names or ["licence"]
        for mention in wording.MENTION_TEMPLATES
    ]
    for label, base_phrases in [
        (0, mentions),
        (0, ["", *wording.HARD_NEGATIVES]),
        *enumerate(phrases.values(), 1),
    ]:
        for index in range(max(_EXAMPLES_PER_FAMILY, 2 * len(base_phrases))):
            yield augment(base_phrases[index // 2 % len(base_phrases)]), label
    yield from ((paragraph, 0) for paragraph in negatives)


def _fit_logistic_regression(
    features: _Features, labels: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a ridge-penalised multinomial logistic regression using AdaGrad with momentum. Return weights and bias."""
    features_t = features.transposed()
    targets = np.eye(num_classes)[labels]
    # The last row is the bias.
    weights, squared_gradient_sum, velocity = np.zeros(
        (3, features.shape[1] + 1, num_classes)
    )
    for _ in range(_STEPS):
        errors = _softmax(features.times(weights) + weights[-1]) - targets
        gradient = np.vstack(
            [features_t.times(errors) + _RIDGE * weights[:-1], errors.sum(axis=0)]
        )
        squared_gradient_sum += gradient**2
        velocity = _MOMENTUM * velocity + gradient / (1 + np.sqrt(squared_gradient_sum))
        weights -= _LEARNING_RATE * velocity
    return weights[:-1], weights[-1]


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and 'unknown' logit shift with the highest holdout likelihood.

    As in Platt scaling, labels are smoothed with one pseudo-count so that confidence stays finite.
    """
    one_hot = np.eye(logits.shape[1])
    targets = (one_hot[labels] * len(labels) + 1 / len(one_hot)) / (len(labels) + 1)
    grid = [
        (scale, shift * one_hot[0])
        for scale in np.geomspace(0.5, 4, 13)
        for shift in np.linspace(-4, 4, 17)
    ]
    return max(
        grid,
        key=lambda params: (
            targets * _log_softmax(params[0] * logits + params[1])
        ).sum(),
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(_log_softmax(logits))


def _tokenize(paragraphs: pa.Array) -> Words:
    return Words.split(pc.utf8_lower(paragraphs), ALPHANUMERIC)


def _extract_word_pairs(text: str) -> list[tuple[str, str]]:
    return list(pairwise(_WORD_PATTERN.findall(text.lower())))


def _find_nearest_template(
    pairs: list[tuple[str, str]], templates: list[WordPairs]
) -> tuple[float, WordPairs]:
    """Return the highest fraction of a template's pairs found in `pairs`, and that template (the longest on a tie)."""
    pair_set = set(pairs)
    candidates = (
        (len(template & pair_set) / len(template), template)
        for template in templates
        if template
    )
    return max(
        candidates,
        key=lambda candidate: (candidate[0], len(candidate[1])),
        default=(0.0, frozenset()),
    )


def _remove_template_match(pairs: list[tuple[str, str]], template: WordPairs) -> str:
    """Rebuild the text from consecutive `pairs`, omitting the longest span that matches `template`."""
    words = [pairs[0][0], *(second for _, second in pairs)]
    spans = re.finditer(b"\x01+", bytes(pair in template for pair in pairs))
    longest_span = max(spans, key=lambda span: len(span[0]))
    return " ".join(words[: longest_span.start()] + words[longest_span.end() + 1 :])
