"""Quality rules, line deduplication, mixing and personal data against plain Python."""

from __future__ import annotations

import random
import re
import time
from collections import Counter, defaultdict

import pytest

from gridlens.llm import line_dedup, mixing, personal_data, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLANK = " \t\n\x0b\x0c\r"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_quality_counts(docs, rows):
    def expected(row):
        text = row[1] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = len({i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)})
        return (row[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                repeated, len(words) < 50 or 100 * repeated > 50 * len(words))

    found = quality.judge_quality(docs)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert Counter(map(tuple, found.select(columns).collect())) == Counter(map(expected, rows))
    assert found.where("base_failed and kept").count() == 0


def test_quality_rules_are_a_table(spark):
    prose = " ".join(f"the word{i} of noun{i}" for i in range(40))
    texts = [prose, prose.replace(" ", " | "), " ".join(f"noun{i}" for i in range(80))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = lambda rules: [r["kept"] for r in quality.judge_quality(docs, rules=rules).orderBy("doc_id").collect()]
    assert kept(quality.RULES) == [True, False, False]
    assert kept([quality.Rule("n_symbols", most=0)]) == [True, False, True]


def test_stop_words_count_only_in_their_languages(spark):
    """Made-up prose without any listed stop word."""
    russian, greek, polish = (" ".join(f"{a}{chr(ord(a[0]) + i % 20)} {b}{i}" for i in range(40)) for a, b in (("река", "течёт"), ("ποτάμι", "κυλά"), ("rzeka", "płynie")))
    texts = [(russian, None), (greek, "el"), (russian, "en"), (polish, "pl"), (polish, "en-GB"), (polish, None), (russian.replace(" ", " | "), "ru"), ("12 345 " * 9 + polish, "")]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = [r["kept"] for r in quality.judge_quality(docs).orderBy("doc_id").collect()]
    assert kept == [True, True, True, True, False, False, False, False]


@pytest.mark.parametrize("min_docs", [2, 3])
def test_repeated_lines(docs, rows, min_docs):
    holders = defaultdict(set)
    rank = lambda doc_id: float("-inf") if doc_id is None else doc_id
    key = lambda line: lower(line.strip(BLANK))
    for row in rows:
        for line in (row[1] or "").split("\n"):
            holders[key(line)].add(rank(row[0]))
    expected = []
    for row in rows:
        lines = (row[1] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == rank(row[0])]
        expected.append((row[0], "\n".join(kept), len(lines) - len(kept), row[6]))
    found = line_dedup.without_repeated_lines(docs, min_docs=min_docs).select("doc_id", "kept", "n_dropped", "size")
    assert Counter(map(tuple, found.collect())) == Counter(expected)
    assert any(n for _, _, n, _ in expected)


def test_one_line_in_most_documents(spark):
    """A line that fills many partitions still stays in exactly one document."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs = spark.range(3000).selectExpr("id as doc_id", "concat('a line found in every text\\nown line number ', id) as text")
        kept = line_dedup.without_repeated_lines(docs).where("kept like 'a line%'").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r["doc_id"] for r in kept] == [2999]


def test_bitmaps():
    for dropped in ([0], [7], [8], [3, 900, 12]):
        assert line_dedup.dropped_lines(line_dedup.pack_bitmap(dropped)) == set(dropped)


def water_filled(sizes, weights, most):
    """Targets by giving out what is left over and over."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-6 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - most * sizes[s]) for s in free)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
        free = {s for s in free if target[s] < most * sizes[s]}
    return target


def test_mix_meets_targets(docs, rows):
    sizes, largest = Counter(), Counter()
    for row in rows:
        n = len(WORD.findall(row[1] or ""))
        sizes[row[3]] += n
        largest[row[3]] = max(largest[row[3]], n)
    targets = water_filled(sizes, (5, 2, 1), 3)
    found = mixing.mix_sources(docs).collect()
    source = {r[0]: r[3] for r in rows}
    taken = Counter()
    for row in found:
        assert row["target"] == pytest.approx(targets[source[row["doc_id"]]]) and row["source_size"] == sizes[source[row["doc_id"]]]
        assert row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 3
        taken[source[row["doc_id"]]] += row["taken"]
    assert len(found) == len(rows)
    for name, target in targets.items():
        # The repeated row is taken like its twin, which may double the last step.
        assert abs(taken[name] - target) <= largest[name] + 1e-6
    assert Counter(map(tuple, found)) == Counter(map(tuple, mixing.mix_sources(docs.repartition(5)).collect()))


def test_mix_comes_near_with_many_documents(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "repeat('w ', cast(id % 50 as int)) as text", "if(id % 3 = 0, 'hot', concat('s', id % 7)) as source")
    rows = mixing.mix_sources(docs).groupBy("source_size", "target").sum("taken").collect()
    assert all(abs(row[2] - row["target"]) <= 25 for row in rows)


def test_plain_identifiers():
    """Invented identifiers, found as by their patterns from left to right."""
    text = "a@@b.c.d x.y+z@mail.example.com, 1.2.3.4.5 999.1.1.1 4111 1111 1111 1111 4111 1111 1111 1112\n+1 (555) 010-9999 +12 34 a@b +1-2 "
    spans = personal_data.identifiers(text)
    assert [text[a:b] for _, a, b in spans] == ["x.y+z@mail.example.com", "1.2.3.4", "+1 (555) 010-9999"]
    emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert [(a, b) for kind, a, b in spans if kind == "email"] == emails


@pytest.mark.parametrize(("text", "kind", "hidden"), [
    ("write to john [at] example [dot] com today", "email", "john [at] example [dot] com"),
    ("write to john at example dot com today", "email", "john at example dot com"),
    ("write to john dot doe at example dot com today", "email", "john dot doe at example dot com"),
    ("write to j dot r dot doe_1 at mail dot example dot com today", "email", "j dot r dot doe_1 at mail dot example dot com"),
    ("write to john dot doe [at] example dot com today", "email", "john dot doe [at] example dot com"),
    ("write to john dot doe (at) example.com today", "email", "john dot doe (at) example.com"),
    ("mail jоhn@example.com", "email", "jоhn@example.com"),
    ("call plus one five five five oh one two three four five six now", "phone", "plus one five five five oh one two three four five six"),
    ("host one nine two dot one six eight dot one dot seven up", "ip", "one nine two dot one six eight dot one dot seven"),
    ("card four one one one one one one one one one one one one one one one end", "card", "four one one one one one one one one one one one one one one one"),
    ("host 192 dot 168 dot 0 dot 1 up", "ip", "192 dot 168 dot 0 dot 1"),
    ("port 8080 one nine two dot 168 dot 0 dot one up", "ip", "one nine two dot 168 dot 0 dot one"),
    ("host 19 two.168.zero.1 up", "ip", "19 two.168.zero.1"),
    ("host one nine two [dot] 168 [dot] 0 [dot] 1 up", "ip", "one nine two [dot] 168 [dot] 0 [dot] 1"),
    ("call +1 415 five five five 2671 now", "phone", "+1 415 five five five 2671"),
    ("call plus 1 (415) 555-two six seven one now", "phone", "plus 1 (415) 555-two six seven one"),
    ("call 415 five five five 2671 now", "phone", "415 five five five 2671"),
    ("on 20240101 five five five oh one two three four five six, 24 hours", "phone", "five five five oh one two three four five six"),
    ("call plus 1 415 555 2671 now", "phone", "plus 1 415 555 2671"),
    ("call +1 415 555 267 one now", "phone", "+1 415 555 267 one"),
    ("card 4111 one one one one 1111-1111 end", "card", "4111 one one one one 1111-1111"),
])
def test_disguised_identifiers_keep_their_place(text, kind, hidden):
    """Invented identifiers in disguise, found beside any plain part of them; the letters before them shift nothing."""
    plain, spans = personal_data.find_spans("ﬀ é " + text)
    assert [("ﬀ é " + text)[a:b] for k, a, b in spans if k == kind and (k, a, b) not in plain] == [hidden]


@pytest.mark.parametrize("text", ["+1 (555) 010-9999 Un homme", "+44 20 7946 0958 one of", "one 4111 1111 1111 1111 one", "node two 10.0.0.2 up"])
def test_words_beside_plain_identifiers_are_no_part_of_them(text):
    """Invented identifiers."""
    plain, spans = personal_data.find_spans(text)
    assert len(plain) == 1 and spans == plain


@pytest.mark.parametrize("text", ["meet me at noon on one or two days", "the dot at the end", "two three times", "look at example.com for more", "un dos tres", "from 2019 and 2020 one 2021 2022"])
def test_clean_text_has_no_personal_data(text):
    assert personal_data.find_spans(text) == ([], [])


def test_personal_data_of_odd_rows(docs, rows, no_docs):
    assert personal_data.personal_data(docs).count() == len(rows)
    for operator in (personal_data.personal_data, quality.judge_quality, line_dedup.without_repeated_lines, mixing.mix_sources):
        assert operator(no_docs).count() == 0


def test_lines_of_documents_with_clashing_columns(spark):
    """Made-up documents with columns of the results' names."""
    docs = spark.createDataFrame([(i, "a line that is found in every text", i, "own") for i in range(4)], "doc_id long, text string, n_dropped long, kept string")
    found = line_dedup.without_repeated_lines(docs)
    assert sorted(map(tuple, found.select("doc_id", "kept", "n_dropped").collect())) == [(0, "", 1), (1, "", 1), (2, "", 1), (3, docs.first()["text"], 0)]
    beside = line_dedup.without_repeated_lines(docs, kept_as="x", dropped_as="y").where("doc_id = 0").first()
    assert tuple(beside) == (0, docs.first()["text"], 0, "own", "", 1)


def base_spans(text):
    """The plain patterns as they are stated, kind by kind."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in m[0] if d.isdigit()][::-1]
        if 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0:
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]


def test_plain_identifiers_follow_their_patterns():
    """Random texts made of pieces of identifiers."""
    rng = random.Random(11)
    parts = ["a", "b.c", "@", ".", "x@y.de", "4111 1111 1111 1111", "4111", "1111", "10.0.0.1", "255", "256", "+", "+1", "415", "(555)", "-", " ", "\n", "é", "5"]
    hits = Counter()
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        plain, spans = personal_data.find_spans(text)
        assert plain == base_spans(text), text
        assert set(plain) <= set(spans)
        hits.update(kind for kind, *_ in plain)
    assert min(hits[k] for k in personal_data.KINDS) > 100


@pytest.mark.parametrize("piece,found", [(" ", 0), ("\n", 0), ("[ ", 0), ("one 4111 1111 1111 1111 ", 1), ("call +1 415 555 2671 one ", 1), ("seven , ", 0), ("x at y ", 0),
                                         ("me [at] example [dot] com ", 1), ("one two three ", None)])
def test_long_texts_take_time_in_proportion(piece, found):
    """Made-up texts of half a million characters, with and without disguised identifiers."""
    n = 500_000 // len(piece)
    began = time.monotonic()
    spans = personal_data.find_spans("john" + piece * n + " dot two")[1]
    assert time.monotonic() - began < 60
    assert found is None or abs(len(spans) - found * n) <= 1
