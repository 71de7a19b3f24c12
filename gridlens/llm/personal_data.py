"""Find personal data, also where it is disguised, at its place in the source text.

Plain identifiers are found as they stand. For disguised ones, transducers rewrite the text:
look-alike letters become the letters they stand for, spelled digits become digits, and written
"at" and "dot" become their signs. Every character keeps the range of source characters that it
came from, so what is found in the rewritten text is reported where it stands in the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]
KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

#: Letters and signs that look like ASCII ones: Cyrillic, Greek, and others in use for disguise.
LOOK_ALIKES = dict(zip("аеорсухіјѕһԁԛԝАВЕКМНОРСТУХІЈЅαοντρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‑‒–․。", "aeopcyxijshdqwABEKMHOPCTYXIJSaovtpuABEZHIKMNOPTYX----.."))
LOOK_ALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}  # full-width forms
GLYPHS = re.compile("[" + re.escape("".join(LOOK_ALIKES)) + "]")

#: Digits as words of English, German, French and Spanish.
DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9", "oh": "0",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
DIGIT_WORD = r"(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + r")"
DOT_WORD = r"(?:dot|punkt|point|punto)"
#: A run of numbers, each a digit word or a group of digits, joined by the signs that may stand inside an identifier; commas join single digits only.
NUMBER = rf"(?:{DIGIT_WORD}|[0-9]++)\b"
JOINT = rf"(?:[ ]+{DOT_WORD}[ ]+|\.|[ ()-]+|(?<![0-9][0-9])[ -]*,[ ,-]*(?=(?:{DIGIT_WORD}|[0-9])\b))"
SPELLED = re.compile(rf"(?:\bplus[ -]+|\+|\b){NUMBER}(?:{JOINT}{NUMBER})*", re.IGNORECASE)
SPELLED_PART = re.compile(rf"(plus)[ -]+|[ ]+({DOT_WORD})[ ]+|({DIGIT_WORD})|[ ,()-]+", re.IGNORECASE)
#: A digit word or a written plus beside another number; texts without one hold no spelled digits worth a closer look.
WORD_FIRST = re.compile(rf"\b(?:plus|{DIGIT_WORD})[ ,.()-]+(?:{DIGIT_WORD}\b|[0-9])", re.IGNORECASE)
WORD_LAST = re.compile(rf"[0-9][ ,.()-]+{DIGIT_WORD}\b", re.IGNORECASE)
#: A digit word beside another single digit, as in numbers that are read out.
READ_OUT = re.compile(rf"\b(?:{DIGIT_WORD}[ ,()-]+(?:{DIGIT_WORD}|[0-9])|[0-9][ ,()-]+{DIGIT_WORD})\b", re.IGNORECASE)
#: Digit words that often begin a sentence or its subject.
ARTICLES = frozenset(("one", "un", "uno", "oh", "null"))
#: An IP address whose digits may stand apart.
OCTET = r"(?:2 ?5 ?[0-5]|2 ?[0-4] ?[0-9]|[01] ?[0-9] ?[0-9]|[0-9] ?[0-9]|[0-9])"
SPACED_IP = re.compile(rf"(?<![0-9.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?[0-9])")
#: A written sign in brackets; the blanks beside it belong to it.
BRACKETED = re.compile(rf"[\[({{<]\s*(at|@|{DOT_WORD}|\.)\s*[\])}}>]", re.IGNORECASE)
#: "at" without brackets counts only where a written "dot" follows the next word.
SPOKEN = re.compile(rf"(?<=[A-Za-z0-9])\s+at\s+[A-Za-z0-9-]+(?:(?:\s+{DOT_WORD}\s+|\.)[A-Za-z0-9-]+)*\s+{DOT_WORD}\s+[A-Za-z0-9-]+", re.IGNORECASE)
SPOKEN_PART = re.compile(rf"(?<!\s)\s+(at|{DOT_WORD})\s+", re.IGNORECASE)
#: After a sign in brackets, written dots count without a written "at".
SPOKEN_DOMAIN = re.compile(rf"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*(?:\s+{DOT_WORD}\s+[A-Za-z0-9-]+)+", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def is_card(digits: str) -> bool:
    return 13 <= len(digits) <= 19 and luhn(digits)


def emails(text: str) -> Iterator[Span]:
    """Addresses, each looked for around its sign, so that long words cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def identifiers(text: str) -> list[Span]:
    """All plain identifiers of a text, by kind, then place. A match that fails its check is dropped."""
    found = list(emails(text))
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        found += [("card", *m.span()) for m in CARD.finditer(text) if is_card(re.sub(r"[ -]", "", m[0]))]
        if "+" in text:
            found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15]
    return found


class Rewritten:
    """A text under rewriting; ``starts`` and ``ends`` give the source range of each of its characters."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, list(range(len(text))), list(range(1, len(text) + 1))

    def put(self, changes: Iterable[tuple[int, int, str | Rewritten]]) -> None:
        """Replace each stretch from its start to its end, in order; a new character stands for all the source that the stretch came from.

        Where a stretch was rewritten already, its characters keep the places that they have in it.
        """
        texts, starts, ends, last = [], [], [], 0
        for a, b, new in changes:
            if isinstance(new, str):
                own = [self.starts[a]] * len(new), [self.ends[b - 1]] * len(new)
            else:
                own = [self.starts[a + i] for i in new.starts], [self.ends[a + i - 1] for i in new.ends]
                new = new.text
            texts += [self.text[last:a], new]
            starts += self.starts[last:a] + own[0]
            ends += self.ends[last:a] + own[1]
            last = b
        if last:
            self.text = "".join([*texts, self.text[last:]])
            self.starts, self.ends = starts + self.starts[last:], ends + self.ends[last:]

    def replace(self, pattern: re.Pattern, by: Callable[[re.Match], str | Rewritten], start: int = 0) -> None:
        """Replace every match from ``start`` on."""
        self.put((*m.span(), by(m)) for m in pattern.finditer(self.text, start))

    def replace_with_blanks(self, pattern: re.Pattern, by: Callable[[re.Match], str]) -> None:
        """Replace every match together with the blanks beside it."""
        def changes() -> Iterator[tuple[int, int, str]]:
            text, last = self.text, 0
            for match in pattern.finditer(text):
                a, b = match.span()
                while a > last and text[a - 1].isspace():
                    a -= 1
                while b < len(text) and text[b].isspace():
                    b += 1
                last = b
                yield a, b, by(match)

        self.put(changes())

    def source(self, span: Span) -> Span:
        kind, start, end = span
        return kind, self.starts[start], self.ends[end - 1]


def sign(word: str) -> str:
    return "@" if word.lower() in ("at", "@") else "."


def spoken_parts(now: Rewritten) -> set[int]:
    """Where the written "at" and "dot" of addresses start, on both sides of the sign."""
    text = now.text
    matches = list(SPOKEN.finditer(text))
    signs = {m.start() for m in matches}
    bracketed = {i for i, c in enumerate(text) if c == "@" and now.ends[i] - now.starts[i] > 1} if "@" in text else set()
    matches += [m for m in SPOKEN_DOMAIN.finditer(text) if m.start() in bracketed]
    found = {m.start() + part.start() for m in matches for part in SPOKEN_PART.finditer(m[0])}
    if signs := signs | bracketed:
        dots = {m.end(): m.start() for m in SPOKEN_PART.finditer(text) if m[1].lower() != "at"}
        for at in signs:
            # Words before the sign belong to the address as far as written dots join them.
            while at is not None:
                word = at
                while word and text[word - 1] in LOCAL:
                    word -= 1
                at = dots.get(word) if word < at else None
                if at is not None:
                    found.add(at)
    return found


def may_identify(run: str) -> bool:
    """Whether a run of numbers has words in it, and digits enough for a phone number or dots enough for an IP address."""
    if run.isascii() and not re.search("[A-Za-z]", run):
        return False
    parts = [m.lastindex for m in SPELLED_PART.finditer(run)]
    return len(DIGIT.findall(run)) + parts.count(3) >= 9 or run.count(".") + parts.count(2) >= 3


def open_phone(run: str) -> int:
    """Where a phone number at the start of a run ends, if it is whole without the words behind it; else 0."""
    if phone := PHONE.match(run):
        n = len(DIGIT.findall(phone[0]))
        # Numbers of the country code 1 have eleven digits; others vary, so there only an article is told from a last digit.
        if n == 11 if run[1] == "1" else 9 <= n <= 15 and run[phone.end():].strip(" ()-").lower() in ARTICLES:
            return phone.end()
    return 0


def disguised_runs(run: str) -> Iterator[tuple[int, int]]:
    """The parts of a run of numbers that may hide an identifier, around the cards and the phone number that it shows openly."""
    cards = [m.span() for m in CARD.finditer(run) if is_card(re.sub(r"[ -]", "", m[0]))]
    for start, end in zip([0, *(b for _, b in cards)], [*(a for a, _ in cards), len(run)]):
        parts = [(start, end)] if not cards else [m.span() for m in SPELLED.finditer(run, start, end)]
        for a, b in parts:
            if may_identify(run[a:b]):
                phone = open_phone(run[a:b])
                yield from ((c, d) for c, d in (m.span() for m in SPELLED.finditer(run, a + phone, b)) if may_identify(run[c:d])) if phone else [(a, b)]


def spelled(run: str) -> Rewritten:
    """A run of numbers with its words as digits and signs, where they may be part of an identifier."""
    now = Rewritten(run)
    if may_identify(run):
        now.put([(a, b, in_digits(run[a:b])) for a, b in disguised_runs(run)])
    return now


def in_digits(run: str) -> Rewritten:
    """A run with all its words as digits and signs. Without a plus, one read out that is as long as a phone number is taken for one, if it isn't a card."""
    now = Rewritten(run)
    now.replace(SPELLED_PART, lambda m: "+" if m[1] else "." if m[2] else DIGIT_WORDS.get(m[3].lower(), m[3]) if m[3] else " ")
    # An address that is written openly has its digits together already; a number before it is not part of it.
    openly = lambda m: IP.search(run, now.starts[m.start()], now.ends[m.end() - 1])
    now.replace(SPACED_IP, lambda m: Rewritten(m[0]) if openly(m) else m[0].replace(" ", ""))
    if now.text.replace(" ", "").isdigit() and READ_OUT.search(run):
        # A group of digits before the digits read out belongs to them only where they are too few.
        for start in (re.search(r"\b[0-9]\b", now.text).start(), 0):
            digits = now.text[start:].replace(" ", "")
            if 9 <= len(digits) <= 15 and not is_card(now.text.replace(" ", "")):
                now.replace(re.compile("[0-9]"), lambda m: "+" + m[0] if m.start() == start else m[0], start)
                break
    return now


def disguised(text: str) -> list[Span]:
    """Identifiers that only show once disguises are undone."""
    low = text if text.islower() else text.lower()
    glyphs = not text.isascii() and GLYPHS.search(text)
    written = any(s in low for s in (" dot ", " punkt ", " point ", " punto ")) or BRACKETED.search(text)
    digits = (WORD_FIRST.search(text) or WORD_LAST.search(text)) and any(may_identify(m[0]) for m in SPELLED.finditer(text))
    if not (glyphs or written or digits):
        return []
    now = Rewritten(text)
    if glyphs:
        now.replace(GLYPHS, lambda m: LOOK_ALIKES[m[0]])
    now.replace_with_blanks(BRACKETED, lambda m: sign(m[1]))
    now.replace(SPELLED, lambda m: spelled(m[0]))
    spoken = spoken_parts(now)
    now.replace(SPOKEN_PART, lambda m: sign(m[1]) if m.start() in spoken else m[0])
    return [now.source(s) for s in identifiers(now.text)]


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans with the disguised ones that no plain span of their kind covers."""
    plain = identifiers(text)
    # Plain spans of a kind don't overlap, so the last one that starts before a new span is the one that may cover it.
    by_kind = {kind: [s for s in plain if s[0] == kind] for kind in KINDS}
    covering = lambda k, a: by_kind[k][bisect_right(by_kind[k], a, key=lambda s: s[1]) - 1:][:1]
    new = {(k, a, b) for k, a, b in disguised(text) if not any(start <= a and b <= end for _, start, end in covering(k, a))}
    return plain, sorted({*plain, *new}, key=lambda s: (KINDS.index(s[0]), *s[1:]))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``plain`` and ``spans``, lists of kind:start:end joined by commas.

    Positions count code points of the source text; the end is exclusive. ``plain`` has the
    identifiers written openly, ``spans`` those and the disguised ones. Null and empty texts have
    none. The time for a text grows in proportion to its length; one with disguises takes some 80 bytes of memory for
    each character. Other columns are not carried along.
    """

    @F.pandas_udf("plain string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        found = [tuple(map(listed, find_spans(t))) for t in texts]
        return pd.DataFrame(found, columns=["plain", "spans"])

    found = docs.select(F.col(id_column), find(F.coalesce(F.col(text_column), F.lit(""))).alias("found"))
    return found.select(id_column, "found.plain", "found.spans")


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of a kind in a joined list."""
    return F.size(F.filter(F.split(spans, ","), lambda s: s.startswith(f"{kind}:"))).cast("long")
