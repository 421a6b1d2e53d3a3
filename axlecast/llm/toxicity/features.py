"""Dense text features for toxicity scoring: lexicon matches, second-person targeting and writing style."""

from __future__ import annotations

import re
from itertools import product
from string import ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from axlecast.llm.common.batches import (
    CHUNK_BYTES,
    byte_sizes,
    distinct_words,
    lengths_to_offsets,
    spans,
    split_words,
)

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    *("you", "your", "yours", "you're", "yourself", "yourselves", "u", "ur"),
    *("du", "dich", "dir", "dein", "deine", "euch", "euer"),
    *("tu", "toi", "te", "ton", "ta", "tes", "vous", "votre", "vos"),
    *("tú", "ti", "tus", "usted", "ustedes", "vosotros"),
)
# Digits and symbols that are substituted for letters to evade word filters.
LEETSPEAK_TRANSLATION = str.maketrans("013457@$!", "oieastasi", "._-*")
STEM_LENGTHS = (3, 4, 5, 6)
PROXIMITY_WINDOW_WORDS = 5
STRONG_WEIGHT_THRESHOLD = 0.6

LEXICONS = ("associated", "decisive")
FEATURES = (
    "log_words",
    *map(
        "_".join,
        product(
            LEXICONS,
            ("word", "stem"),
            ("density", "strong_density", "strong_hits", "peak"),
        ),
    ),
    "second_person_density",
    "second_person_proximity",
    "aimed_hit_density",
    "capital_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_hit_density",
)

_STRIP_CHARS = punctuation.translate(str.maketrans("", "", "@$")) + "¡¿«»“”„‘’…"
_OBFUSCATION_PATTERN = "|".join(
    [
        r"[013457@$]\pL|\pL[013457@$]|\pL[!._*-]+\pL",
        *(letter * 3 for letter in ascii_lowercase),
    ]
)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")


class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts.

    Each distinct spelling is processed once, and ``codes`` maps each word occurrence to its spelling.
    """

    def __init__(self, texts: pa.Array) -> None:
        words, self.owners = split_words(texts)
        self.texts = len(texts)
        self.counts = np.bincount(self.owners, minlength=len(texts))
        self.spellings, self.codes = distinct_words(words)
        normalized = pc.utf8_trim(pc.utf8_lower(self.spellings), _STRIP_CHARS)
        self.is_obfuscated = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
        obfuscated = normalized.filter(self.is_obfuscated).to_pylist()
        deobfuscated = [
            _REPEATED_CHAR_PATTERN.sub(r"\1", word.translate(LEETSPEAK_TRANSLATION))
            for word in obfuscated
        ]
        self.forms = pc.replace_with_mask(
            normalized, self.is_obfuscated, pa.array(deobfuscated, normalized.type)
        )

    def terms(self) -> list[pa.Array]:
        """Return each spelling's lexicon lookup keys: its normalized form, and its stems tagged with their length."""
        end = np.iinfo(np.int32).max
        return [
            self.forms,
            *(
                pc.utf8_replace_slice(self.forms, length, end, f" {length}")
                for length in STEM_LENGTHS
            ),
        ]

    def look_up(self, terms: pa.Array) -> np.ndarray:
        """Return the index in ``terms`` of each lookup key, or -1 if it is missing, with one column per spelling."""
        return np.array(
            [
                pc.index_in(lookup_keys, terms).fill_null(-1)
                for lookup_keys in self.terms()
            ]
        )

    def per_text(
        self, spelling_values: pa.Array | np.ndarray, reducer: np.ufunc = np.add
    ) -> np.ndarray:
        """Aggregate per-spelling values over the words of each text. Texts with no words get 0."""
        aggregated = np.zeros(self.texts)
        has_words = self.counts > 0
        word_values = np.asarray(spelling_values, np.float32).take(self.codes)
        aggregated[has_words] = reducer.reduceat(
            word_values, lengths_to_offsets(self.counts)[:-1][has_words]
        )
        return aggregated


def feature_matrix(texts: pa.Array, terms: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return one row of ``FEATURES`` per non-null text. ``weights`` has a row per term and a column per lexicon."""
    padded_weights = np.vstack([weights, np.zeros(len(LEXICONS))])
    blocks = (
        _compute_feature_matrix(TokenizedTexts(texts[span]), terms, padded_weights)
        for span in spans(byte_sizes(texts), 2 * CHUNK_BYTES)
    )
    return np.vstack([np.empty((0, len(FEATURES))), *blocks])


def _compute_feature_matrix(
    words: TokenizedTexts, terms: pa.Array, weights: np.ndarray
) -> np.ndarray:
    n_words = np.maximum(words.counts, 1)
    lengths = pc.utf8_length(words.spellings).to_numpy()
    n_chars = np.maximum(words.per_text(lengths), 1)

    def mean_per_word(spelling_values: pa.Array | np.ndarray) -> np.ndarray:
        return words.per_text(spelling_values) / n_words

    features = {"log_words": np.log(n_words)}
    is_hit = np.zeros(len(lengths), bool)
    term_indices = words.look_up(terms)
    for (column, lexicon), (term_type, indices) in product(
        enumerate(LEXICONS), [("word", term_indices[:1]), ("stem", term_indices[1:])]
    ):
        prefix = f"{lexicon}_{term_type}"
        weight = weights[:, column][indices].max(axis=0)
        is_hit |= weight >= STRONG_WEIGHT_THRESHOLD
        features[f"{prefix}_density"] = mean_per_word(weight)
        features[f"{prefix}_strong_hits"] = words.per_text(
            weight >= STRONG_WEIGHT_THRESHOLD
        )
        features[f"{prefix}_strong_density"] = (
            features[f"{prefix}_strong_hits"] / n_words
        )
        features[f"{prefix}_peak"] = words.per_text(weight, np.maximum)

    is_pronoun = np.asarray(pc.is_in(words.forms, pa.array(SECOND_PERSON_PRONOUNS)))
    is_obfuscated = np.asarray(words.is_obfuscated)
    hit_positions = np.flatnonzero(is_hit[words.codes])
    hit_proximity = _compute_pronoun_proximity(
        hit_positions, np.flatnonzero(is_pronoun[words.codes]), words.owners
    )
    max_proximity = np.zeros(words.texts)
    np.maximum.at(max_proximity, words.owners[hit_positions], hit_proximity)
    targeted_hit_counts = np.bincount(
        words.owners[hit_positions],
        hit_proximity >= 1 / PROXIMITY_WINDOW_WORDS,
        words.texts,
    )
    features |= {
        "second_person_density": mean_per_word(is_pronoun),
        "second_person_proximity": max_proximity,
        "aimed_hit_density": targeted_hit_counts / n_words,
        "capital_rate": words.per_text(
            pc.count_substring_regex(words.spellings, r"\p{Lu}")
        )
        / n_chars,
        "shouted_word_rate": mean_per_word(
            np.asarray(pc.utf8_is_upper(words.spellings)) & (lengths > 2)
        ),
        "punctuation_rate": words.per_text(
            pc.count_substring_regex(words.spellings, r"[\pP\pS]")
        )
        / n_chars,
        "exclamation_rate": mean_per_word(pc.count_substring(words.spellings, "!")),
        "obfuscation_rate": mean_per_word(is_obfuscated),
        "obfuscated_hit_density": mean_per_word(is_obfuscated & is_hit),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _compute_pronoun_proximity(
    hit_positions: np.ndarray, pronoun_positions: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return each hit's inverse distance in words to the nearest pronoun in the same text, or 0 if there is none."""
    if not len(pronoun_positions):
        return np.zeros(len(hit_positions))
    next_indices = np.searchsorted(pronoun_positions, hit_positions)
    neighbors = pronoun_positions[
        np.clip([next_indices - 1, next_indices], 0, len(pronoun_positions) - 1)
    ]
    return (
        (text_indices[neighbors] == text_indices[hit_positions])
        / np.maximum(abs(neighbors - hit_positions), 1)
    ).max(axis=0)
