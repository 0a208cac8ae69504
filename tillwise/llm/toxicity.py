"""A toxicity classifier regularised by counterfactual logit pairing (Garg et al., 2019).

Toxic text often contains identity terms, so a naive classifier learns that the terms themselves are toxic and flags
neutral mentions. To counter this, every labelled sentence with an identity term is paired with counterfactuals that
substitute another term, and the loss includes the squared difference of their logits.

The model is a sparse logistic regression over binary features: whether a term (a word or word prefix) occurs in a text
and whether it recurs. Weights are non-negative, so benign terms cannot offset toxic ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, length, xxhash64

from tillwise.llm.corpus import select_keyed_texts
from tillwise.llm.tasks import checkpoint_to_storage, map_partitions, map_slices
from tillwise.llm.words import (
    to_list_array,
    letter_words,
    list_parent_indices,
    positions_in,
    lengths_to_offsets,
)
from tillwise.operators.ranking import top_per_group

# Groups of identity terms that are interchangeable in a sentence, in English, German, French and Spanish.
IDENTITY_TERMS = (
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    ("male", "female", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "american",
        "arab",
        "hispanic",
        "mexican",
        "indian",
        "chinese",
    ),
    ("immigrants", "refugees", "foreigners", "locals", "citizens"),
    ("young", "old", "elderly", "blind", "deaf", "disabled"),
    (
        "männer",
        "frauen",
        "christen",
        "muslime",
        "juden",
        "schwule",
        "lesben",
        "ausländer",
        "deutsche",
    ),
    (
        "hommes",
        "femmes",
        "chrétiens",
        "musulmans",
        "juifs",
        "homosexuels",
        "immigrés",
        "noirs",
        "blancs",
    ),
    (
        "hombres",
        "mujeres",
        "cristianos",
        "musulmanes",
        "judíos",
        "homosexuales",
        "inmigrantes",
        "gitanos",
    ),
)

# Word prefixes of these lengths are also used as terms, so that inflected forms share features.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)

# A term is recurring if it occurs at least twice and in at least this fraction of a text's words.
RECURRING_SHARE = 0.004

# Minimum ratio of a candidate feature's frequency in toxic examples to its frequency in non-toxic ones.
MIN_LIFT = 3.0

MAX_TERM_LENGTH = 64
PAIRS_PER_BATCH = 2000
COORDINATE_DESCENT_SWEEPS = 60

# Sentences longer than 100 words are split into several matches.
SENTENCE_PATTERN = re.compile(r"(?:[^\S\n]?[^\s.!?]+){1,100}")
LETTERS_PATTERN = re.compile(r"[^\W\d_]+")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _extract_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary (all terms unless given) and parallel arrays of text indices and codes, sorted by text.

    Code ``2 * i`` means that vocabulary term ``i`` occurs in the text, and ``2 * i + 1`` that it recurs.
    """
    words, text_indices, word_indices = letter_words(texts)
    words = words.cast(pa.string())
    stems = [
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, size), "*", "")
        for size in STEM_LENGTHS
    ]
    terms = pa.concat_arrays([words, *stems])
    length_mask = (
        pc.utf8_length(words).to_numpy() >= np.array([0, *STEM_LENGTHS])[:, None]
    ).ravel()
    terms = terms.filter(length_mask)
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    vocab_indices = np.full(len(length_mask), -1, np.int32)
    vocab_indices[length_mask] = positions_in(vocabulary, terms)
    term_ids = vocab_indices.reshape(1 + len(stems), len(words))[:, word_indices]
    pairs, counts = np.unique(
        (text_indices << 32 | 2 * term_ids)[term_ids >= 0], return_counts=True
    )
    is_recurring = (
        counts
        >= np.maximum(RECURRING_SHARE * np.bincount(text_indices), 2)[pairs >> 32]
    )
    pairs = np.sort(np.append(pairs, pairs[is_recurring] + 1))
    return vocabulary, pairs >> 32, pairs & 0xFFFFFFFF


def _active_features(texts: pa.Array, features: pa.Table) -> pa.ListArray:
    """Return the indices of the ``features`` active in each text. A feature is a ``term`` and a ``recurring`` flag."""
    terms = features["term"].combine_chunks().dictionary_encode()
    code_to_row = np.full(2 * len(terms.dictionary), -1, np.int32)
    code_to_row[2 * terms.indices.to_numpy() + features["recurring"].to_numpy()] = (
        np.arange(len(features))
    )
    _, text_indices, codes = _extract_terms(texts, terms.dictionary)
    rows = code_to_row[codes]
    return to_list_array(
        lengths_to_offsets(np.bincount(text_indices[rows >= 0], minlength=len(texts))),
        rows[rows >= 0],
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model. A text's logit is ``bias`` plus the ``weights`` of its active ``features``."""

    features: pa.Table
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        active = _active_features(texts, self.features)
        weight_sums = np.bincount(
            list_parent_indices(active),
            self.weights[active.flatten().to_numpy()],
            len(texts),
        )
        return _sigmoid(self.bias + weight_sums)


def generate_counterfactuals(
    text: str, groups: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> Iterator[tuple[str, str]]:
    """Yield lowercased (sentence, counterfactual) pairs, each swapping one identity term for another in its group."""
    term_to_group = {term: group for group in groups for term in group}
    for sentence in SENTENCE_PATTERN.findall(text.lower()):
        for term in sorted(term_to_group.keys() & LETTERS_PATTERN.findall(sentence)):
            pattern = re.compile(rf"(?<![^\W\d_]){term}(?![^\W\d_])")
            yield from (
                (sentence, pattern.sub(other, sentence))
                for other in term_to_group[term]
                if other != term
            )


def _select_candidate_features(
    examples: DataFrame, max_features: int, max_entries: int
) -> pa.Table:
    """Select the most predictive of the frequent features in toxic examples, up to ``max_entries`` matrix entries."""

    def count_all_features(batch: pa.RecordBatch) -> dict:
        terms, _, codes = _extract_terms(batch["text"])
        codes, counts = np.unique(codes, return_counts=True)
        return {
            "term": terms.take(codes // 2),
            "recurring": codes % 2 == 1,
            "texts": counts,
        }

    counts = map_slices(
        examples.filter("toxic = 1"),
        count_all_features,
        "term string, recurring boolean, texts bigint",
    )
    by_feature = counts.filter(length("term") <= MAX_TERM_LENGTH).groupBy(
        "term", "recurring"
    )
    doc_frequencies = by_feature.agg(F.sum("texts").alias("texts")).orderBy(
        desc("texts"), "term", "recurring"
    )
    candidates = doc_frequencies.limit(max_features).toArrow()

    def count_candidates(batch: pa.RecordBatch) -> dict:
        rows, counts = np.unique(
            _active_features(batch["text"], candidates).flatten().to_numpy(),
            return_counts=True,
        )
        return {"row": rows, "texts": counts}

    clean_counts_df = (
        map_slices(
            examples.filter("toxic = 0"), count_candidates, "row int, texts bigint"
        )
        .groupBy("row")
        .sum("texts")
    )
    rows, doc_counts = (
        column.to_numpy() for column in clean_counts_df.toArrow().columns
    )
    toxic_counts = candidates["texts"].to_numpy()
    clean_counts = np.bincount(rows, doc_counts, len(candidates))
    class_counts = dict(examples.groupBy("toxic").count().collect())
    lift = (
        toxic_counts
        / class_counts.get(1, 1)
        * (class_counts.get(0, 0) + 0.1)
        / (clean_counts + 0.1)
    )
    eligible = np.flatnonzero(lift >= MIN_LIFT)
    ranked = eligible[
        np.argsort(-toxic_counts[eligible] * np.log(lift[eligible]), kind="stable")
    ]
    return candidates.drop_columns("texts").take(
        ranked[np.cumsum((toxic_counts + clean_counts)[ranked]) <= max_entries]
    )


def _swap_effects(
    examples: DataFrame, features: pa.Table, groups: Sequence[Sequence[str]]
) -> pa.Table:
    """Return the distinct feature changes (``lost``, ``gained``) caused by identity term swaps, with their ``count``.

    Only one term is swapped at a time, so the result size depends on the identity terms rather than on the examples.
    """
    term_pattern = "|".join(re.escape(term) for group in groups for term in group)

    def diff_features(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            has_term = pc.match_substring_regex(
                batch["text"], rf"(^|\PL)({term_pattern})($|\PL)", ignore_case=True
            )
            pairs = (
                pair
                for text in batch["text"].filter(has_term)
                for pair in generate_counterfactuals(str(text), groups)
            )
            while chunk := list(islice(pairs, PAIRS_PER_BATCH)):
                before, after = (
                    _active_features(pa.array(texts), features).to_pylist()
                    for texts in zip(*chunk, strict=True)
                )
                changed = [
                    (set(old), set(new))
                    for old, new in zip(before, after, strict=True)
                    if old != new
                ]
                yield {
                    "lost": [sorted(a - b) for a, b in changed],
                    "gained": [sorted(b - a) for a, b in changed],
                }

    changes = map_partitions(
        examples, diff_features, "lost array<int>, gained array<int>"
    )
    return changes.groupBy("lost", "gained").count().toArrow()


def _fit(
    design: pa.Table,
    swaps: pa.Table,
    n_features: int,
    pairing: float,
    l1_penalty: float,
) -> tuple[np.ndarray, float]:
    """Minimise log loss + ``pairing`` * squared logit differences + ``l1_penalty`` * weights by coordinate descent.

    Examples and swaps are stacked as rows of one sparse matrix. A swap's row is +1 for each lost feature and -1 for
    each gained feature, so its margin is the difference between the two logits.
    """
    labels = design["toxic"].to_numpy()
    swap_penalties = 2 * pairing * swaps["count"].to_numpy()
    blocks = [
        column.combine_chunks()
        for column in (design["present"], swaps["lost"], swaps["gained"])
    ]
    row_indices = np.concatenate(
        [
            list_parent_indices(blocks[0]),
            *(len(labels) + list_parent_indices(block) for block in blocks[1:]),
        ]
    )
    col_indices = np.concatenate([block.flatten().to_numpy() for block in blocks])
    values = np.repeat([1.0, 1.0, -1.0], [len(block.flatten()) for block in blocks])
    entries_by_feature = np.split(
        np.argsort(col_indices, kind="stable"),
        np.cumsum(np.bincount(col_indices, minlength=n_features)),
    )
    is_example = np.arange(len(labels) + len(swap_penalties)) < len(labels)
    target = np.concatenate([labels, swap_penalties])

    def compute_derivatives(rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        probs = _sigmoid(bias + margin[rows])
        gradient = np.where(
            is_example[rows], probs - target[rows], target[rows] * margin[rows]
        )
        return gradient, np.where(is_example[rows], probs * (1 - probs), target[rows])

    weights = np.zeros(n_features)
    margin = np.zeros(len(target))
    bias = prior = np.log((labels.sum() + 0.1) / (len(labels) - labels.sum() + 1))
    for sweep in range(COORDINATE_DESCENT_SWEEPS):
        neg_gradient = (
            -np.bincount(
                col_indices,
                values * compute_derivatives(slice(None))[0][row_indices],
                n_features,
            )
            - l1_penalty
        )
        # Grow the active set slowly, so that features that generalise are fitted before those that overfit one example.
        entering = np.argsort(-neg_gradient, kind="stable")[
            : min(np.count_nonzero(neg_gradient > 0), (sweep + 1) ** 2)
        ]
        for feature in dict.fromkeys([*np.flatnonzero(weights), *entering]):
            rows, signs = (
                row_indices[entries_by_feature[feature]],
                values[entries_by_feature[feature]],
            )
            gradient, hessian = compute_derivatives(rows)
            step = np.clip(
                -(gradient @ signs + l1_penalty) / (hessian.sum() + 1e-9),
                max(-weights[feature], -1),
                1,
            )
            weights[feature] += step
            margin[rows] += step * signs
        gradient, hessian = compute_derivatives(slice(len(labels)))
        bias -= np.clip((gradient.sum() + bias - prior) / (hessian.sum() + 1), -1, 1)
    return weights, float(bias)


def train(
    documents: DataFrame,
    labels: DataFrame,
    pairing: float = 1.0,
    l1_penalty: float = 0.5,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 50_000,
    max_features: int = 100_000,
    max_entries: int = 4_000_000,
) -> ToxicityModel:
    """Train on the documents whose ``labels.toxic`` is 0 or 1. An id with conflicting labels is treated as toxic, and
    rows that share an id are deduplicated to the text with the lowest hash.

    At most ``max_examples`` labelled ids are sampled uniformly by hash. Feature counting, selection and extraction and
    counterfactual generation run in Spark; only a matrix of up to ``max_features`` columns and ``max_entries`` non-zero
    entries is collected to the driver for fitting. ``pairing`` is the weight of the counterfactual penalty (0 disables
    it). Without toxic examples, every text gets the same low score.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(F.max("toxic").cast("int").alias("toxic"))
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_df = select_keyed_texts(documents).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = checkpoint_to_storage(
        top_per_group(labelled_df, "doc_id", 1, "text_hash").select("text", "toxic")
    )
    features = _select_candidate_features(examples, max_features, max_entries)

    design = map_slices(
        examples,
        lambda batch: {"present": _active_features(batch["text"], features)},
        "toxic int, present array<int>",
    )
    swaps = _swap_effects(examples, features, identity_terms)
    weights, bias = _fit(design.toArrow(), swaps, len(features), pairing, l1_penalty)
    return ToxicityModel(features.filter(weights > 0), weights[weights > 0], bias)


def score(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Score each full text. Returns ``doc_id``, ``text_hash``, ``score`` and ``predicted`` (1 if score >= threshold).

    A text with no active features, such as an empty one, gets the model's minimum score.
    """
    schema = "doc_id bigint, text_hash bigint, score double"
    scored_df = map_slices(
        select_keyed_texts(documents),
        lambda batch: {"score": model.scores(batch["text"])},
        schema,
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
