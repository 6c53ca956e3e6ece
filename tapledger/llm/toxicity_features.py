"""Dense features for toxicity classification, computed over batches of texts.

Words are lowercased and deobfuscated: ``1d10t``, ``stup!d`` and ``stuuupid`` count both as
obfuscation and as the words they represent. A term is the 64-bit hash of a word or one of its stems.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tapledger.llm.batches import (
    SPACE,
    all_characters,
    to_code_points,
    case_folding_table,
    batch_text_segments,
)

# Common English insults, profanity and threats. All other abusive terms, in any language, must be
# learned from labelled data.
SEED_LEXICONS = {
    "insult": (
        "clown coward creep cretin degenerate disgusting dumb fool freak idiot idiots imbecile "
        "jerk liar loser losers moron morons pathetic scum stupid trash ugly useless vermin "
        "worthless"
    ),
    "profanity": (
        "asshole bastard bitch bullshit crap cunt damn dickhead fuck fucker fucking piss prick "
        "shit slut twat wanker whore"
    ),
    "threat": "behead choke exterminate kill lynch murder rape shoot slaughter strangle torture",
}
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself yourselves dich dir dein euch tu toi vous votre tú usted"
)
# Leetspeak digits and symbols used in place of letters. An asterisk masks an unknown letter.
LEET_SUBSTITUTIONS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
INNER_LEET_SUBSTITUTIONS = {"@": "a", "$": "s", "!": "i", "*": "*"}

STEM_LENGTHS = (3, 4, 6)
NEARBY_WORDS = 5
BURST_WORDS = 100

FEATURES = (
    "abuse_density",
    "abuse_count",
    "abuse_burst",
    *(f"{name}_density" for name in SEED_LEXICONS),
    "learned_word_density",
    "learned_stem_density",
    "strongest_term",
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "spelled_out_rate",
)

_LETTER = 1
_CAPITAL = 2
_PUNCTUATION = 4
_STAND_IN = 8
_INNER_STAND_IN = 16
_HASH_BASE = 0x9E3779B97F4A7C15
_STEM_SALT = np.uint64(0xC2B2AE3D27D4EB4F)
_FILTER_BITS = 18


class Lexicon:
    """Lookup table from term hashes to positive weights."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray):
        order = np.argsort(terms)
        self.terms = terms[order]
        self.weights = weights[order]
        self._possible = np.zeros(1 << _FILTER_BITS, bool)
        self._possible[self._slots(terms)] = True

    @staticmethod
    def _slots(terms: np.ndarray) -> np.ndarray:
        return (terms >> (64 - _FILTER_BITS)) & ((1 << _FILTER_BITS) - 1)

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the input terms found in the lexicon, and their weights."""
        candidates = np.flatnonzero(self._possible.take(self._slots(terms)))
        lexicon_indices = np.searchsorted(self.terms, terms[candidates], "right") - 1
        is_match = self.terms[lexicon_indices] == terms[candidates]
        return candidates[is_match], self.weights[lexicon_indices[is_match]]


def _shifted(flags: np.ndarray, offset: int) -> np.ndarray:
    """Shift ``flags`` right by ``offset`` positions (left if negative), padding with False."""
    return np.pad(flags, abs(offset))[abs(offset) - offset :][: len(flags)]


def _count_between_bounds(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the sorted ``positions`` that fall between each pair of consecutive ``bounds``."""
    return np.diff(np.searchsorted(positions, bounds))


class _TokenizedTexts:
    """Deobfuscated words of a batch of texts. ``bounds`` holds the word offsets of each text."""

    def __init__(
        self, texts: Sequence[str], folding_table: np.ndarray, class_table: np.ndarray
    ):
        self.points, self.char_bounds = to_code_points(texts)
        indices = self.points.astype(np.intp)
        folded = folding_table.take(indices)
        self.classes = class_table.take(indices)

        is_letter = self.are(_LETTER)
        is_leet_char = self.are(_STAND_IN | _INNER_STAND_IN)
        after_letter, before_letter = (
            _shifted(is_letter, offset)
            | _shifted(is_leet_char, offset) & _shifted(is_letter, 2 * offset)
            for offset in (1, -1)
        )
        is_substituted = (
            self.are(_STAND_IN) & (after_letter | before_letter)
            | is_leet_char & after_letter & before_letter
        )
        positions = np.flatnonzero(is_substituted)
        for symbol, letter in (LEET_SUBSTITUTIONS | INNER_LEET_SUBSTITUTIONS).items():
            folded[positions[self.points[positions] == ord(symbol)]] = ord(letter)

        is_repeat = is_letter & (folded == np.roll(folded, 1))
        is_elongated = is_repeat & (_shifted(is_repeat, 1) | _shifted(is_repeat, -1))
        self.obfuscated = is_substituted | is_elongated
        chars = folded[~is_elongated]
        bounds = self.char_bounds - np.searchsorted(
            np.flatnonzero(is_elongated), self.char_bounds
        )

        word_edges = np.flatnonzero(np.diff(chars != SPACE, prepend=False))
        self.starts = word_edges[::2].copy()
        self.lengths = word_edges[1::2] - word_edges[::2]
        self.bounds = np.searchsorted(self.starts, bounds)

        # Polynomial hash prefix sums let any substring be hashed with a subtraction and a rescale.
        powers = np.cumprod(np.full(len(chars) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(powers[:-1] * chars, out=self._sums[1:])
        inverse_power = np.uint64(pow(_HASH_BASE, -len(chars), 1 << 64))
        self._scales = powers.take(len(chars) - self.starts) * inverse_power

    def are(self, class_mask: int) -> np.ndarray:
        """Return a boolean mask of the characters belonging to any class in ``class_mask``."""
        return (self.classes & class_mask) != 0

    def characters(self, flags: np.ndarray) -> np.ndarray:
        """Count the flagged characters in each text."""
        return np.add.reduceat(flags, self.char_bounds[:-1], dtype=np.int32)

    def whole(self) -> np.ndarray:
        """Return the term hash of each whole word."""
        sums = self._sums.take(self.starts + self.lengths) - self._sums.take(
            self.starts
        )
        return (sums * self._scales).view(np.int64)

    def stems(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each stem length, yield the indices and stem hashes of words at least that long."""
        for length in STEM_LENGTHS:
            word_indices = np.flatnonzero(self.lengths >= length)
            starts = self.starts.take(word_indices)
            sums = self._sums.take(starts + length) - self._sums.take(starts)
            yield word_indices, (
                sums * self._scales.take(word_indices) ^ _STEM_SALT
            ).view(np.int64)


class FeatureExtractor:
    """Extracts term counts and ``FEATURES`` vectors from texts."""

    def __init__(self):
        characters = all_characters()
        is_alnum_or_space = np.strings.isalnum(characters) | np.strings.isspace(
            characters
        )
        self._folding = case_folding_table()
        self._classes = (
            _LETTER * np.strings.isalpha(characters)
            + _CAPITAL * np.strings.isupper(characters)
            + _PUNCTUATION * ~is_alnum_or_space
        ).astype(np.uint8)
        self._classes[[ord(symbol) for symbol in LEET_SUBSTITUTIONS]] |= _STAND_IN
        self._classes[
            [ord(symbol) for symbol in INNER_LEET_SUBSTITUTIONS]
        ] |= _INNER_STAND_IN
        self._seeds = {
            name: self._listed(words) for name, words in SEED_LEXICONS.items()
        }
        self._second_person = self._listed(SECOND_PERSON_PRONOUNS)

    def _words(self, texts: Sequence[str]) -> _TokenizedTexts:
        return _TokenizedTexts(texts, self._folding, self._classes)

    def _listed(self, words: str) -> Lexicon:
        terms = self._words([words]).whole()
        return Lexicon(terms, np.ones(len(terms)))

    def term_counts(
        self, texts: Sequence[str], max_per_text: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct terms and their counts, capped at ``max_per_text`` for each text."""
        terms_by_text = [[] for _ in texts]
        for batch in batch_text_segments(texts):
            tokens = self._words([segment.text for segment in batch])
            for word_indices, terms in [
                (np.arange(len(tokens.starts)), tokens.whole()),
                *tokens.stems(),
            ]:
                offsets = np.searchsorted(word_indices, tokens.bounds).tolist()
                for segment, start, stop in zip(batch, offsets, offsets[1:]):
                    terms_by_text[segment.owner].append(terms[start:stop])
        capped_terms = []
        for term_arrays in terms_by_text:
            terms = np.sort(np.concatenate(term_arrays))
            tail = terms[max_per_text:]
            capped_terms += [terms[:max_per_text], tail[tail != terms[: len(tail)]]]
        return np.unique(np.concatenate(capped_terms), return_counts=True)

    def _tally(
        self, texts: Sequence[str], learned_lexicon: Lexicon
    ) -> tuple[dict, dict]:
        """Return two dicts of per-text statistics, to merge across segments by sum and by max."""
        tokens = self._words(texts)
        terms = tokens.whole()

        def aggregate_by_text(
            ufunc: np.ufunc, indices: np.ndarray, values: np.ndarray
        ) -> np.ndarray:
            result = np.zeros(len(texts))
            ufunc.at(
                result, np.searchsorted(tokens.bounds, indices, "right") - 1, values
            )
            return result

        word_weights = np.zeros(len(terms))
        for word_indices, stems in tokens.stems():
            matches, weights = learned_lexicon.find(stems)
            np.maximum.at(word_weights, word_indices[matches], weights)
        stem_matches = np.flatnonzero(word_weights > 0)
        sums = {
            "learned_stem": aggregate_by_text(
                np.add, stem_matches, word_weights[stem_matches]
            )
        }
        for name, lexicon in {"learned_word": learned_lexicon, **self._seeds}.items():
            matches, weights = lexicon.find(terms)
            sums[name] = aggregate_by_text(np.add, matches, weights)
            np.maximum.at(word_weights, matches, weights)

        # Pad positions between texts so that word windows never cross a text boundary.
        def pad_positions(indices: np.ndarray) -> np.ndarray:
            return (
                indices + np.searchsorted(tokens.bounds, indices, "right") * BURST_WORDS
            )

        abuse_indices, (pronoun_indices, _) = np.flatnonzero(
            word_weights > 0
        ), self._second_person.find(terms)
        abuse_positions = pad_positions(abuse_indices)
        pronoun_positions = pad_positions(pronoun_indices)
        prefix_sums = np.concatenate([[0], np.cumsum(word_weights[abuse_indices])])
        window_sums = (
            prefix_sums[np.searchsorted(abuse_positions, abuse_positions + BURST_WORDS)]
            - prefix_sums[:-1]
        )
        pronoun_ranges = np.searchsorted(
            pronoun_positions,
            [abuse_positions - NEARBY_WORDS, abuse_positions + NEARBY_WORDS + 1],
        )
        is_single_char = tokens.lengths == 1
        is_spelled_out = (
            is_single_char
            & _shifted(is_single_char, 1)
            & _shifted(is_single_char, 2)
            & _shifted(is_single_char, 3)
        )
        sums |= {
            "words": np.diff(tokens.bounds),
            "characters": np.diff(tokens.char_bounds) - 1,
            "abuse": aggregate_by_text(
                np.add, abuse_indices, word_weights[abuse_indices]
            ),
            "second_person": _count_between_bounds(pronoun_indices, tokens.bounds),
            "aimed": _count_between_bounds(
                abuse_indices[pronoun_ranges[1] > pronoun_ranges[0]], tokens.bounds
            ),
            "capitals": tokens.characters(tokens.are(_CAPITAL)),
            "punctuation": tokens.characters(tokens.are(_PUNCTUATION)),
            "exclamations": tokens.characters(tokens.points == ord("!")),
            "obfuscated": tokens.characters(tokens.obfuscated),
            "spelled_out": _count_between_bounds(
                np.flatnonzero(is_spelled_out), tokens.bounds
            ),
        }
        return sums, {
            "burst": aggregate_by_text(np.maximum, abuse_indices, window_sums),
            "strongest": aggregate_by_text(
                np.maximum, abuse_indices, word_weights[abuse_indices]
            ),
        }

    def features(self, texts: Sequence[str], learned_lexicon: Lexicon) -> np.ndarray:
        """Return a matrix with one row of ``FEATURES`` per text. Empty texts get all zeros."""
        totals: dict[str, np.ndarray] = {}
        for batch in batch_text_segments(texts):
            text_indices = [segment.owner for segment in batch]
            segment_stats = self._tally(
                [segment.text for segment in batch], learned_lexicon
            )
            for ufunc, stats in zip((np.add, np.maximum), segment_stats):
                for name, values in stats.items():
                    ufunc.at(
                        totals.setdefault(name, np.zeros(len(texts))),
                        text_indices,
                        values,
                    )
        num_words = np.maximum(totals["words"], 1)
        num_chars = np.maximum(totals["characters"], 1)
        columns = {
            "abuse_count": totals["abuse"],
            "abuse_burst": totals["burst"],
            "strongest_term": totals["strongest"],
            **{
                f"{name}_density": totals[name] / num_words
                for name in ("abuse", "learned_word", "learned_stem", *SEED_LEXICONS)
            },
            "second_person_rate": totals["second_person"] / num_words,
            "second_person_proximity": totals["aimed"] / num_words,
            "capital_rate": totals["capitals"] / num_chars,
            "punctuation_rate": totals["punctuation"] / num_chars,
            "exclamation_rate": totals["exclamations"] / num_chars,
            "obfuscation_rate": totals["obfuscated"] / num_words,
            "spelled_out_rate": totals["spelled_out"] / num_words,
        }
        return np.column_stack([columns[name] for name in FEATURES])
