"""Matchers for candidate PII spans, and the noisy labeling functions that vote on them.

A span is a struct of `start`, `rank` (the index of its kind), `end`, `kind`, `is_base`, its `value`, and the
text immediately `before` and `after` it. Offsets are in code points, and `end` is exclusive.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    flatten,
    forall,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from tonescale.llm.expressions import let, prefix_sums

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "secret", "address", "name")

_CONTEXT_CHARS = 40

# Gazetteers, in lower case.
GIVEN_NAMES = """ahmed alice ana andrew anna anne barbara carlos carmen charles claire daniel david elena
elizabeth emily emma fatima francisco hans isabel james jane javier jean jennifer jessica john jose joseph
juan julia karen klaus laura linda lisa lucas luis maria marie mary matthew michael michel mohammed nancy
nicolas olivia patricia paul pedro peter pierre priya richard robert sarah sofia sophie stefan susan thomas
wei william wolfgang""".split()
FAMILY_NAMES = """anderson becker bernard brown chen davis doe dubois dupont durand fernandez fischer garcia
gonzalez harris hernandez jackson johnson jones khan kim kumar lee lopez martin martinez meyer miller moore
moreau müller nguyen patel perez robinson rodriguez rossi sanchez schmidt schneider silva singh smith taylor
thompson wagner wang weber williams wilson zhang""".split()
COMMON_WORDS = """all an and bank city company county department for general in institute international
license national new north of on park public school south states street the this to united university
with""".split()
STREET_TYPES = "ave avenue blvd boulevard court drive lane place rd road square st street terrace way".split()
ROLE_MAILBOXES = "abuse admin contact info no-reply noreply postmaster sales support webmaster".split()
TOP_LEVEL_DOMAINS = "ca com de edu es eu fr gov info io it net nl org uk".split()
SECRET_KEY_PREFIXES = "aiza akia asia gho_ ghp_ github_pat_ sk_live_ sk_test_".split()
# Words that precede a name but are not part of it.
NAME_CUES = (
    "Contact Dear Dr Frau Hello Herr Hi Miss Mme Mr Mrs Ms Prof Sr Sra Thanks".split()
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, pos: Column) -> Column:
            digit = F.ascii(substring(digits, -pos, 1)) - ord("0")
            return acc + when(pos % 2 == 1, digit).when(digit < 5, 2 * digit).otherwise(
                2 * digit - 9
            )

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), passes_luhn)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class SpanMatcher:
    """Finds the leftmost non-overlapping matches of `pattern` in texts that pass the prefilter named by `clue`.

    A match that satisfies `is_base` is treated as PII regardless of the classifier's score.
    """

    kind: str
    clue: str
    pattern: str
    is_base: Callable[[Column], Column] = lambda value: lit(False)


# Lookbehinds stop a failed search from restarting inside a long run of characters, and possessive quantifiers
# prevent stack overflows on long matches. Neither changes what the first four patterns match.
SPAN_MATCHERS = (
    SpanMatcher(
        "email",
        "at_sign",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    SpanMatcher("ip", "digit", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    SpanMatcher("card", "digit", r"[0-9](?:[ -]?[0-9]){11,}+", _is_card),
    SpanMatcher("phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    SpanMatcher(
        "phone",
        "digit",
        r"(?=[(0-9])(?<![0-9+]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    SpanMatcher(
        "ssn", "digit", r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])"
    ),
    SpanMatcher(
        "secret",
        "digit",
        r"(?<!\w)(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])\w{20,}+(?![@.]\w)",
    ),
    SpanMatcher(
        "address", "digit", r"[0-9](?<![^\s(].)[0-9]{0,4}(?: \p{Lu}\p{Ll}++){2,4}"
    ),
    SpanMatcher(
        "name",
        "any",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!\b(?:{'|'.join(NAME_CUES)}))"
        r"(?: \p{Lu}\p{Ll}++){1,2}",
    ),
)


def find_candidate_spans(text: Column) -> Column:
    """Return the spans found by all `SPAN_MATCHERS` in a non-null text."""

    def apply_matchers(prefilters: Column) -> Column:
        matches = (
            when(prefilters[matcher.clue], _find_spans(text, matcher))
            for matcher in SPAN_MATCHERS
        )
        return flatten(array_compact(array(*matches)))

    prefilters = {
        "at_sign": text.contains("@"),
        "digit": text.rlike("[0-9]"),
        "any": lit(True),
    }
    return let(
        struct(*(condition.alias(name) for name, condition in prefilters.items())),
        apply_matchers,
    )


def _find_spans(text: Column, matcher: SpanMatcher) -> Column:
    """Return a matcher's spans, or null if there are none. Offsets are prefix sums of the match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return struct(
                (end - length(matches[i])).alias("start"),
                lit(PII_KINDS.index(matcher.kind)).alias("rank"),
                end.alias("end"),
                lit(matcher.kind).alias("kind"),
                matcher.is_base(matches[i]).alias("is_base"),
                matches[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )

        offset_deltas = transform(
            matches, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(prefix_sums(offset_deltas), build_span)

    def locate_matches(matches: Column) -> Column:
        spans = let(
            split(text, matcher.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans)

    return let(regexp_extract_all(text, lit(matcher.pattern), 0), locate_matches)


@dataclass(frozen=True)
class LabelingFunction:
    """Emits `vote` (1 for PII, -1 for not PII) on spans of `kind` where `fires` is true, and abstains otherwise."""

    kind: str
    name: str
    vote: int
    fires: Callable[[Column], Column]


def _value_matches(pattern: str) -> Callable[[Column], Column]:
    return lambda span: span["value"].rlike(pattern)


def _value_in_list(
    entries: list[str], prefix: str, suffix: str
) -> Callable[[Column], Column]:
    return _value_matches(f"(?iu){prefix}(?:{'|'.join(entries)}){suffix}")


def _preceded_by(cues: str, max_distance: int = 20) -> Callable[[Column], Column]:
    return lambda span: span["before"].rlike(
        rf"(?i)(?<![a-z])(?:{cues})(?![a-z]).{{0,{max_distance}}}\z"
    )


LABELING_FUNCTIONS = (
    # Regular expressions and checksums
    LabelingFunction("email", "plain_domain", 1, _value_matches(r"\.[A-Za-z]{2,12}$")),
    LabelingFunction(
        "email", "file_name", -1, _value_matches(r"(?i)\.(?:gif|jpe?g|png|svg|[0-9]+)$")
    ),
    LabelingFunction("ip", "in_range", 1, lambda span: span["is_base"]),
    LabelingFunction("ip", "out_of_range", -1, lambda span: ~span["is_base"]),
    LabelingFunction("card", "checksum_holds", 1, lambda span: span["is_base"]),
    LabelingFunction("card", "checksum_fails", -1, lambda span: ~span["is_base"]),
    LabelingFunction(
        "card", "groups_of_four", 1, _value_matches(r"^[0-9]{4}(?:[ -][0-9]{4}){3}$")
    ),
    LabelingFunction("phone", "usual_length", 1, lambda span: _is_phone(span["value"])),
    LabelingFunction("phone", "odd_length", -1, lambda span: ~_is_phone(span["value"])),
    LabelingFunction("phone", "area_code", 1, _value_matches(r"\([0-9]{2,4}\)")),
    LabelingFunction(
        "ssn", "issuable", 1, _value_matches(r"^(?!000|666|9)...-(?!00)..-(?!0000)")
    ),
    LabelingFunction(
        "ssn", "never_issued", -1, _value_matches(r"^(?:000|666|9)|-00-|0000$")
    ),
    LabelingFunction(
        "secret",
        "mixed_case",
        1,
        _value_matches(r"[a-z][A-Z][0-9]|[0-9][A-Z][a-z]|[A-Z][0-9][a-z]"),
    ),
    LabelingFunction(
        "secret", "numbered_word", -1, _value_matches(r"^[a-z_]++[0-9]++[a-z_]*+$")
    ),
    LabelingFunction(
        "name", "repeated_word", -1, _value_matches(r"(?:^| )(\S++) \1(?: |$)")
    ),
    # Gazetteers
    LabelingFunction(
        "email", "known_domain", 1, _value_in_list(TOP_LEVEL_DOMAINS, r"\.", "$")
    ),
    LabelingFunction(
        "email", "role_mailbox", -1, _value_in_list(ROLE_MAILBOXES, "^", "@")
    ),
    LabelingFunction(
        "ip",
        "private_network",
        -1,
        _value_in_list(["0", "10", "127", r"192\.168"], "^", r"\."),
    ),
    LabelingFunction(
        "card", "no_issuer", -1, _value_in_list(["0", "1", "7", "8", "9"], "^", "")
    ),
    LabelingFunction(
        "secret", "key_prefix", 1, _value_in_list(SECRET_KEY_PREFIXES, "^", "")
    ),
    LabelingFunction(
        "address", "street_type", 1, _value_in_list(STREET_TYPES, " ", "(?: |$)")
    ),
    LabelingFunction(
        "name", "given_name", 1, _value_in_list(GIVEN_NAMES, "(?:^| )", " ")
    ),
    LabelingFunction(
        "name", "family_name", 1, _value_in_list(FAMILY_NAMES, " ", "(?: |$)")
    ),
    LabelingFunction(
        "name", "common_word", -1, _value_in_list(COMMON_WORDS, "(?:^| )", "(?: |$)")
    ),
    # Context
    LabelingFunction(
        "email", "mail_cue", 1, _preceded_by("contact|e-?mail|mailto|write")
    ),
    LabelingFunction("ip", "host_cue", 1, _preceded_by("address|client|host|ip")),
    LabelingFunction(
        "ip", "version_cue", -1, _preceded_by("build|release|section|version")
    ),
    LabelingFunction(
        "card", "payment_cue", 1, _preceded_by("amex|card|credit|mastercard|visa")
    ),
    LabelingFunction(
        "card", "catalogue_cue", -1, _preceded_by("invoice|isbn|order|serial|tracking")
    ),
    LabelingFunction(
        "phone", "call_cue", 1, _preceded_by("call|cell|fax|mobile|phone|tel")
    ),
    LabelingFunction(
        "phone", "catalogue_cue", -1, _preceded_by("invoice|isbn|order|part|serial")
    ),
    LabelingFunction("ssn", "id_cue", 1, _preceded_by("social security|ssn|tax id")),
    LabelingFunction(
        "secret",
        "key_cue",
        1,
        _preceded_by("bearer|key|passwd|password|secret|token", 8),
    ),
    LabelingFunction(
        "secret", "digest_cue", -1, _preceded_by("checksum|commit|md5|sha")
    ),
    LabelingFunction(
        "address", "home_cue", 1, _preceded_by("address|lives at|resides at|ship to")
    ),
    LabelingFunction(
        "name",
        "title_cue",
        1,
        _preceded_by("|".join([*NAME_CUES, "name is", "signed"]), 2),
    ),
)
