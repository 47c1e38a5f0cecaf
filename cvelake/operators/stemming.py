"""English stemming with the Porter2 (Snowball) algorithm."""

import re
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Word lists and suffix tables from the published algorithm. `Y` marks a y used as a consonant.
_IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
} | {word: word for word in ("sky", "news", "howe", "atlas", "cosmos", "bias", "andes")}
_PARTICIPLE_EXCEPTIONS = (
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
)
_DERIVATIONAL_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "(?<=l)ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "(?<=[cdeghkmnrt])li": "",
}
_ADJECTIVAL_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
_RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize (?<=[st])ion".split(),
    "",
)

_SYLLABLE = re.compile("[aeiouy][^aeiouy]|$")
_FIRST_REGION = re.compile("^(?:gener|commun|arsen)|[aeiouy][^aeiouy]|$")
_SHORT_ENDING = re.compile("(?:[^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$")


def stem_words(words: Column | str, stop_words: Collection[str]) -> Column:
    """Lowercase and stem an array of words, replacing `stop_words` (given in lowercase) with null.

    Each distinct word is stemmed once per batch.
    """
    stop_word_set = frozenset(stop_words)

    def stem_batch(word_lists: pa.Array) -> pa.Array:
        encoded = word_lists.values.dictionary_encode()
        stems = [
            None if word in stop_word_set else stem(word)
            for word in map(str.lower, encoded.dictionary.to_pylist())
        ]
        return pa.ListArray.from_arrays(
            word_lists.offsets, pa.array(stems, pa.string()).take(encoded.indices)
        )

    return F.arrow_udf(stem_batch, "array<string>")(words)


def stem(word: str) -> str:
    """Return the stem of `word`. Words containing digits, such as versions and identifiers, are left unchanged."""
    if len(word) < 3 or any(map(str.isdecimal, word)) or word in _IRREGULAR_STEMS:
        return _IRREGULAR_STEMS.get(word, word)
    word = re.sub("(^|[aeiouy])y", r"\1Y", word)
    r1_start = _FIRST_REGION.search(word).end()
    r2_start = _SYLLABLE.search(word, r1_start).end()
    word = _strip_plural(word)
    if word in _PARTICIPLE_EXCEPTIONS:
        return word
    word = re.sub("(?<=.[^aeiouy])[yY]$", "i", _strip_participle(word, r1_start))
    word = _replace_suffix(word, _DERIVATIONAL_SUFFIXES, r1_start)
    word = _replace_suffix(
        word, _ADJECTIVAL_SUFFIXES, r2_start if word.endswith("ative") else r1_start
    )
    word = _replace_suffix(word, _RESIDUAL_SUFFIXES, r2_start)
    has_silent_e = (
        word.endswith("e")
        and len(word) > r1_start
        and not _SHORT_ENDING.search(word[:-1])
    )
    if has_silent_e or (word.endswith(("e", "ll")) and len(word) > r2_start):
        word = word[:-1]
    return word.lower()


def _strip_plural(word: str) -> str:
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if word.endswith("sses"):
        return word[:-2]
    is_plural = (
        word.endswith("s")
        and not word.endswith(("us", "ss"))
        and re.search("[aeiouy]", word[:-2])
    )
    return word[:-1] if is_plural else word


def _strip_participle(word: str, r1_start: int) -> str:
    suffix = re.search("(eed|ed|ing)(?:ly)?$", word)
    if not suffix:
        return word
    base = word[: suffix.start()]
    if suffix[1] == "eed":
        return base + "ee" if len(base) >= r1_start else word
    if not re.search("[aeiouy]", base):
        return word
    if re.search(r"([bdfgmnprt])\1$", base):
        return base[:-1]
    is_short = len(base) <= r1_start and _SHORT_ENDING.search(base)
    return base + "e" if is_short or base.endswith(("at", "bl", "iz")) else base


def _replace_suffix(word: str, replacements: dict[str, str], region_start: int) -> str:
    """Replace the longest matching suffix if it starts at or after `region_start`."""
    suffix = re.search(f"(?:({')|('.join(replacements)}))$", word)
    if not suffix or suffix.start() < region_start:
        return word
    return word[: suffix.start()] + list(replacements.values())[suffix.lastindex - 1]
