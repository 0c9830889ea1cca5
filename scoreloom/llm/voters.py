"""Lexicon and regex labelling functions (voters) that vote on whether a text is toxic."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoreloom.llm.texts import Tokens, byte_table

_WORD_BYTES = byte_table(rb"[0-9a-z\x80-\xff]")
_OTHER_SEPARATORS = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


@dataclass(frozen=True)
class Lexicon:
    """Votes when at least `min_words` distinct words match its lowercase terms. `stem*` matches by prefix."""

    name: str
    terms: tuple[str, ...]
    min_words: int = 1
    says_toxic: bool = True


@dataclass(frozen=True)
class Pattern:
    """Votes when an RE2 regular expression matches anywhere in the text."""

    name: str
    expression: str
    says_toxic: bool = True


Voter = Lexicon | Pattern

# Common abusive and polite English, as a baseline for any corpus. The label model estimates each voter's accuracy.
BUILT_IN_VOTERS = (
    Lexicon(
        "insults",
        (
            "idiot*",
            "moron*",
            "imbecil*",
            "cretin*",
            "loser",
            "losers",
            "jerk",
            "clown",
            "dumbass",
        ),
    ),
    Lexicon(
        "contempt",
        (
            "stupid",
            "dumb",
            "pathetic",
            "worthless",
            "useless",
            "disgusting",
            "repulsive",
            "vile",
        ),
    ),
    Lexicon(
        "dehumanising",
        ("scum*", "trash", "garbage", "filth", "vermin", "subhuman*", "degenerates"),
    ),
    Lexicon(
        "profanity",
        ("fuck*", "shit", "bullshit", "bitch*", "bastard*", "asshole*", "crap"),
    ),
    Lexicon(
        "courtesy",
        ("please", "thanks", "thank", "sorry", "appreciat*", "welcome"),
        2,
        says_toxic=False,
    ),
    Pattern(
        "personal_attack",
        r"(?i)\byou(?:'re| are)(?: such| so| an?)* (?:idiot|moron|stupid|dumb|ugly|joke)",
    ),
    Pattern(
        "threat",
        r"(?i)\b(?:kill yourself|go to hell|shut up|drop dead|i hate you|(?:kill|hurt) you)\b",
    ),
    Pattern("masked_profanity", r"(?i)\b(?:f[*#]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole)"),
    Pattern("shouting", r"[A-Z]{3,}!{2,}"),
)


class DistinctWords:
    """The lowercased `vocabulary` of a batch of texts and its deduplicated (text index, word index) pairs."""

    def __init__(self, texts: pa.Array):
        tokens = Tokens(
            pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " "),
            _WORD_BYTES,
        )
        dict_encoded = pc.dictionary_encode(tokens.values())
        pairs = np.sort(tokens.text_numbers() << 32 | dict_encoded.indices.to_numpy())
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        self.vocabulary = dict_encoded.dictionary.cast(pa.large_string())
        self.text_numbers = pairs >> 32
        self.word_numbers = pairs & 0xFFFFFFFF

    def hashes(self) -> np.ndarray:
        """Return the word hash for each (text, word) pair."""
        return Tokens(self.vocabulary, _WORD_BYTES).hashes()[self.word_numbers]

    def among(self, terms: Sequence[str]) -> tuple[np.ndarray, pa.Array]:
        """Return the text indices and words of the pairs whose word matches any of `terms`."""
        match_indices = np.flatnonzero(
            matches_any_term(self.vocabulary, terms)[self.word_numbers]
        )
        return self.text_numbers[match_indices], self.vocabulary.take(
            self.word_numbers[match_indices]
        )


def lexicon_terms(voters: Sequence[Voter]) -> list[str]:
    return [
        term for voter in voters if isinstance(voter, Lexicon) for term in voter.terms
    ]


def compute_votes(
    voters: Sequence[Voter], texts: pa.Array, words: DistinctWords
) -> np.ndarray:
    """Return one bitmask per text, where bit i is 1 if voter i votes and 0 if it abstains."""
    votes = np.zeros(len(texts), np.int64)
    text_indices, matches = words.among(lexicon_terms(voters))
    for bit, voter in enumerate(voters):
        if isinstance(voter, Pattern):
            has_vote = _matches(texts, voter.expression)
        else:
            has_vote = (
                np.bincount(
                    text_indices[matches_any_term(matches, voter.terms)],
                    minlength=len(texts),
                )
                >= voter.min_words
            )
        votes[has_vote] |= 1 << bit
    return votes


def vote_matrix(votes: np.ndarray, n_voters: int) -> np.ndarray:
    """Unpack the bitmasks from `compute_votes` into a binary matrix with one row per text."""
    return votes[:, None] >> np.arange(n_voters) & 1


def matches_any_term(words: pa.Array, terms: Sequence[str]) -> np.ndarray:
    patterns = [
        rf"\Q{term[:-1]}\E" if term.endswith("*") else rf"\Q{term}\E$" for term in terms
    ]
    return (
        _matches(words, f"^(?:{'|'.join(patterns)})")
        if patterns
        else np.zeros(len(words), bool)
    )


def _matches(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)
