"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers.

Every pattern is possessive or anchored at the start of a run, so matching takes linear time and constant stack space.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthline.llm.expressions import WORD_CHARACTER, find_match_spans


@dataclass(frozen=True)
class Identifier:
    """A sensitive entity type. Matches of `pattern` that fail `is_valid` are dropped without rescanning their text.

    `may_occur` is a cheap prefilter that must accept every text containing a match; rejected texts skip the regex.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)
    may_occur: Callable[[Column], Column] = lambda text: F.lit(True)

    @classmethod
    def of_names(cls, kind: str, names: Sequence[str]) -> "Identifier":
        """Build an identifier for case-insensitive, whole-word matches of `names`, such as people or diagnoses."""
        longest_first = sorted(names, key=len, reverse=True)
        alternation = "|".join(
            "".join(rf"\x{{{ord(char):x}}}" for char in name) for name in longest_first
        )
        return cls(
            kind,
            rf"(?iu)(?<!{WORD_CHARACTER})(?:{alternation or '(?!)'})(?!{WORD_CHARACTER})",
        )

    def spans(self, text: Column) -> Column:
        """Return the valid matches as ``start, end, value`` structs."""
        valid_spans = F.filter(
            find_match_spans(text, self.pattern),
            lambda span: self.is_valid(span["value"]),
        )
        return F.when(self.may_occur(text), valid_spans).otherwise(F.array())


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


EMAIL = Identifier(
    "email",
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    may_occur=lambda text: text.contains("@"),
)
IP_ADDRESS = Identifier(
    "ip",
    r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    lambda value: F.forall(
        F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
    ),
)
CARD = Identifier(
    "card",
    r"[0-9](?:[\x20-]?[0-9])++",
    lambda value: F.length(_extract_digits(value)).between(12, 19)
    & F.call_function("luhn_check", _extract_digits(value)),
)
PHONE = Identifier(
    "phone",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    lambda value: F.length(_extract_digits(value)).between(9, 15),
    may_occur=lambda text: text.contains("+"),
)

PII_IDENTIFIERS = (EMAIL, IP_ADDRESS, CARD, PHONE)
