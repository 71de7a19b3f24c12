"""Quality rules as a table of thresholds, compiled into one projection.

Every measure is an expression of built-in functions over a document's own text, so the rules
run inside the scan, without a shuffle and without user functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.mixing import BLANKS

#: Languages of the stop words.
LISTED = ("en", "de", "fr", "es")
#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as was on are be by at from or an "
    "der die das und ist nicht ein eine zu den mit von auf für im dem "
    "le la les et de des un une est que dans pour en du au par sur pas "
    "el los las y una es por con para del se no su al"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes if ``measure`` lies between ``least`` and ``most``; an absent limit is open.

    A rule with ``listed_only`` holds for texts in the languages of the stop words only.
    """

    measure: str
    least: float | None = None
    most: float | None = None
    listed_only: bool = False


#: Documents below these are rejected outright.
BASE_RULES = (
    Rule("n_words", least=50),
    Rule("repeat_share", most=0.5),
)
RULES = (
    Rule("mean_word_chars", least=2, most=15),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_share", least=0.02, listed_only=True),
    Rule("dup_line_share", most=0.5),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """Words of an array that lie in a window of three words found twice or more, the first included."""
    n = F.greatest(F.size(words) - 2, F.lit(0))
    windows = F.arrays_zip(F.slice(words, 1, n), F.slice(words, 2, n), F.slice(words, 3, n))
    hashed = F.transform(windows, lambda w, i: F.struct(F.xxhash64(w).alias("h"), i.alias("i")))

    def covered(ordered: Column) -> Column:
        """Equal windows stand side by side in order of hash; the words that they cover are counted once."""
        rest = F.greatest(F.size(ordered) - 1, F.lit(0))
        equal = F.filter(F.zip_with(F.slice(ordered, 1, rest), F.slice(ordered, 2, rest),
                                    lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))), lambda p: p.isNotNull())
        return F.size(F.array_distinct(F.flatten(F.transform(F.flatten(equal), lambda i: F.array(i, i + 1, i + 2)))))

    return let(F.sort_array(hashed), covered)


def counts(text: Column) -> Column:
    """A struct of all counts of a text. Lines end at line feeds; words are stretches without ASCII white space."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, BLANKS, "")) > 0)

    def of_words(words: Column) -> Column:
        stops = F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))
        return F.struct(F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        repeated_words(words).cast("long").alias("n_repeat_words"), F.size(stops).alias("n_stop_words"))

    def of_lines(full: Column) -> Column:
        return F.struct(F.size(full).alias("n_lines"), (F.size(full) - F.size(F.array_distinct(full))).cast("long").alias("n_dup_lines"))

    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    return F.struct(let(words, of_words).alias("w"), let(lines, of_lines).alias("l"),
                    F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))


def unlisted(text: Column, lang: Column | None) -> Column:
    """Whether a text is in none of the listed languages: by its language code if it has one, or as most letters aren't Latin."""
    latin, other = (F.length(F.regexp_replace(text, rest, "")) for rest in (r"[^\p{IsLatin}]+", r"[\P{L}\p{IsLatin}]+"))
    if lang is None:
        return other > latin
    code = F.lower(F.substring_index(F.translate(F.trim(lang), "_", "-"), "-", 1))
    return F.coalesce((code != "") & ~code.isin(*LISTED), F.lit(False)) | (other > latin)


def passes(measures: Column, rules: Sequence[Rule], exempt: Column) -> Column:
    """Whether a struct of measures meets all rules: the table of thresholds as one expression.

    ``exempt`` says where rules for listed languages don't hold; it is computed only where one is broken.
    """
    tests = [(r, measures[r.measure] >= r.least) for r in rules if r.least is not None]
    tests += [(r, measures[r.measure] <= r.most) for r in rules if r.most is not None]
    return reduce(Column.__and__, [test | exempt if r.listed_only else test for r, test in tests], F.lit(True))


def verdict(text: Column, base_rules: Sequence[Rule] = BASE_RULES, rules: Sequence[Rule] = RULES, lang: Column | None = None) -> Column:
    """A struct of a text's counts, shares, ``base_failed`` and ``kept``, as one expression that counts once.

    A null or wordless text has counts and shares of zero, and fails the least number of words.
    Without a language code in ``lang``, a text in Latin letters is taken to be in a listed language.
    """
    named = lambda c: {**{n: c["w"][n] for n in ("n_words", "word_chars", "n_repeat_words", "n_stop_words")},
                       **{n: c["l"][n] for n in ("n_lines", "n_dup_lines")}, "n_symbols": c["n_symbols"]}

    def measures(c: Column) -> Column:
        n = named(c)
        words, lines = F.greatest(n["n_words"], F.lit(1)), F.greatest(n["n_lines"], F.lit(1))
        shares = {
            "repeat_share": n["n_repeat_words"] / words,
            "mean_word_chars": n["word_chars"] / words,
            "symbols_per_word": n["n_symbols"] / words,
            "stop_word_share": n["n_stop_words"] / words,
            "dup_line_share": n["n_dup_lines"] / lines,
        }
        return F.struct(*(value.alias(name) for name, value in (n | shares).items()))

    def judged(m: Column) -> Column:
        exempt = unlisted(F.coalesce(text, F.lit("")), lang)
        base = passes(m, base_rules, exempt)
        return F.struct(m.alias("measures"), (~base).alias("base_failed"), (base & passes(m, rules, exempt)).alias("kept"))

    return let(let(counts(F.coalesce(text, F.lit(""))), measures), judged)


def judge_quality(docs: DataFrame, base_rules: Sequence[Rule] = BASE_RULES, rules: Sequence[Rule] = RULES,
                  id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """One row per document: its id and all that ``verdict`` says. Repeated rows are judged alike; other columns are not carried along.

    The column of language codes may be missing.
    """
    lang = F.col(lang_column) if lang_column in docs.columns else None
    judged = docs.select(F.col(id_column), verdict(F.col(text_column), base_rules, rules, lang).alias("v"))
    return judged.select(id_column, "v.measures.*", "v.base_failed", "v.kept")
