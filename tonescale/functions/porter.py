"""Porter stemmer, based on M. F. Porter, "An algorithm for suffix stripping" (1980).

This is the widely used amended variant: short and irregular words are special-cased, `-ies` and
`-ied` keep their `e` in four-letter words, a final `y` changes only after a consonant, and a few
suffixes are added to step 2. Anything that is not a letter counts as a consonant.
"""

# Overrides for words that the rules would stem incorrectly.
_IRREGULAR_STEMS = {
    "canning": "canning",
    "cannings": "canning",
    "dying": "die",
    "exceed": "exceed",
    "howe": "howe",
    "inning": "inning",
    "innings": "inning",
    "lying": "lie",
    "news": "news",
    "outing": "outing",
    "outings": "outing",
    "proceed": "proceed",
    "skies": "sky",
    "sky": "sky",
    "succeed": "succeed",
    "tying": "tie",
}

# Step 2: double suffixes mapped to their single-suffix replacements.
_DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "fulli": "ful",
}

# Step 3: derivational suffixes mapped to their replacements.
_DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}

# Step 4: suffixes removed when the stem's measure is at least 2.
_RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ou ism ate iti ous ive ize".split(),
    "",
)

_MAX_SUFFIX_LENGTH = 7


def porter_stem(word: str) -> str:
    """Return the Porter stem of a lowercase word."""
    if len(word) < 3 or word in _IRREGULAR_STEMS:
        return _IRREGULAR_STEMS.get(word, word)
    word = _strip_participle(_strip_plural(word))
    if len(word) > 2 and word.endswith("y") and _cv_pattern(word)[-2] == "c":
        word = word[:-1] + "i"
    word = _replace_suffix(
        _reduce_double_suffix(word), _DERIVATIONAL_SUFFIXES, min_measure=1
    )
    return _normalize_ending(_strip_residual_suffix(word))


def _cv_pattern(word: str) -> str:
    """Encode each vowel as `v` and each consonant as `c`; `y` is a vowel after a consonant."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(stem: str) -> int:
    return _cv_pattern(stem).count("vc")


def _is_one_short_syllable(stem: str) -> bool:
    pattern = _cv_pattern(stem)
    ends_in_short_syllable = pattern == "vc" or (
        pattern.endswith("cvc") and stem[-1] not in "wxy"
    )
    return ends_in_short_syllable and pattern.count("vc") == 1


def _replace_suffix(word: str, replacements: dict[str, str], min_measure: int) -> str:
    """Replace the longest matching suffix of `word` if the stem's measure is at least `min_measure`."""
    for start in range(max(len(word) - _MAX_SUFFIX_LENGTH, 0), len(word)):
        if word[start:] in replacements:
            stem = word[:start]
            return (
                stem + replacements[word[start:]]
                if _measure(stem) >= min_measure
                else word
            )
    return word


def _strip_plural(word: str) -> str:
    if word.endswith("sses") or (word.endswith("ies") and len(word) != 4):
        return word[:-2]
    return word if word.endswith("ss") else word.removesuffix("s")


def _strip_participle(word: str) -> str:
    if word.endswith("ied"):
        return word[:-1] if len(word) == 4 else word[:-2]
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    stem = word[:-2] if word.endswith("ed") else word.removesuffix("ing")
    if stem == word or "v" not in _cv_pattern(stem):
        return word
    if stem.endswith(("at", "bl", "iz")) or _is_one_short_syllable(stem):
        return stem + "e"
    ends_in_double_consonant = stem.endswith(2 * stem[-1]) and _cv_pattern(
        stem
    ).endswith("c")
    return stem[:-1] if ends_in_double_consonant and stem[-1] not in "lsz" else stem


def _reduce_double_suffix(word: str) -> str:
    if word.endswith("logi"):
        return word[:-1] if _measure(word[:-3]) else word
    if word.endswith("alli") and _measure(word[:-4]):
        word = word[:-2]
    return _replace_suffix(word, _DOUBLE_SUFFIXES, min_measure=1)


def _strip_residual_suffix(word: str) -> str:
    suffixes = {"ion": ""} if word.endswith(("sion", "tion")) else _RESIDUAL_SUFFIXES
    return _replace_suffix(word, suffixes, min_measure=2)


def _normalize_ending(word: str) -> str:
    if (
        word.endswith("e")
        and _measure(word[:-1])
        and not _is_one_short_syllable(word[:-1])
    ):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word
