"""Scores, rules, personal data and page texts on small built rows."""

from __future__ import annotations

import random
import re

from versync.llm import html_blocks, main_text, personal_data, quality, rules

DOCS = "doc_id long, text string"


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(3)
    good = lambda: " ".join(rng.choice(["river", "stone", "the", "of", "walks", "slowly", "green"]) for _ in range(60)) + "."
    bad = lambda: " | ".join(rng.choice(["BUY", "NOW!!", "$$$", "win", "win"]) for _ in range(40))
    rows = [(i, good() if i % 2 else bad()) for i in range(200)]
    docs = spark.createDataFrame([*rows, (500, None), (501, ""), (502, "river " * 50_000)], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(7, 1), (8, None), (None, 1)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score(docs, model, ["doc_id"]).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(100, 200))
    assert len(scores) == 203 and all(0 <= s <= 1 for s in scores.values())
    untrained = quality.train(docs.limit(0), labels)
    assert {r.score for r in quality.score(docs, untrained).collect()} == {0.5}


def test_rules_measure_texts_and_reject_bad_hosts(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, "fine.example", good) for i in range(30)] + [(100 + i, "bad.example", "too short") for i in range(60)]
    rows += [(300, "bad.example", good), (301, None, good), (302, "fine.example", "a b c " * 40 + "\na\na\n\n"), (303, "new.example", None)]
    found = {r.doc_id: r for r in rules.judge(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert len(found) == len(rows)
    assert found[0].kept and found[301].kept and not found[100].kept
    assert not found[300].base_failed and not found[300].kept
    row = found[302]
    assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (122, 122, 1, 121, True)
    assert found[303].n_words == 0 and found[303].base_failed
    assert rules.judge(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0


def test_strict_matches_equal_plain_patterns(spark):
    # Made-up strings of the formats' characters.
    rng = random.Random(6)
    alphabets = ["01 -.+()", "a@.b-_%+", "0123456789 -", "a@b.c_d@e.f 12.", "1.2.25.300.0", "+1 (234)-5.é😀"]
    texts = ["".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randrange(50))) for _ in range(600)]
    texts += ["4111 1111 1111 1111 +1 (017) 555-7713 192.168.001.255 a@b.c_d@e.f", "1 " * 5_000, "a" * 20_000 + "@", "", None]
    model = personal_data.train(spark)
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.strict] for r in personal_data.find_personal_data(docs, model).collect()}

    def luhn(number: str) -> bool:
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(number))) % 10 == 0

    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    for doc, text in enumerate(texts):
        expected = []
        for order, (kind, pattern) in enumerate(patterns.items()):
            for match in re.finditer(pattern, text or ""):
                number = re.sub("[^0-9]", "", match[0])
                if (kind == "email" or (kind == "ip" and all(int(p) <= 255 for p in match[0].split(".")))
                        or (kind == "card" and 12 <= len(number) <= 19 and luhn(number)) or (kind == "phone" and 9 <= len(number) <= 15)):
                    expected.append((match.start(), order, kind, match.end()))
        assert found[doc] == [(kind, start, end) for start, _, kind, end in sorted(expected)], text


def test_redaction_keeps_the_rest(spark):
    # Made-up addresses and numbers.
    rows = [(1, "é mail a@b.org, call me: (017) 555-7713!", "s"), (2, "order no. (017) 555-7713", "s"), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in personal_data.redact(docs).collect()}
    assert found[1].text == "é mail [EMAIL], call me: [PHONE]!" and found[1].spans == "s"
    assert found[2].text == rows[1][1] and found[3].text is None


def test_national_numbers_and_short_host_addresses_are_found(spark):
    # Made-up numbers and addresses.
    texts = {"call me: 212-555-0187 now": "212-555-0187", "phone 212.555.0187.": "212.555.0187", "tel: 612 345 678": "612 345 678",
             "mobile 212 5550187": "212 5550187", "call 1-800-555-0199": "1-800-555-0199", "and 2001:db8::1 was": "2001:db8::1",
             "server fe80::1ff:fe23:4567:890a": "fe80::1ff:fe23:4567:890a", "host ::1": "::1", "at 2001:db8::.": "2001:db8::",
             "order no. 212-555-0187": None, "the 212-555-0187 thing": None, "call us on 12.05.2020": None, "during 2019-05-12 we": None,
             "client ad::be": None, "std::add": None, "version 2001:db8::1": None, "called for 12 500 000 euros": None}
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = personal_data.find_personal_data(docs, personal_data.train(spark)).collect()
    assert {r.text: [r.text[s.start:s.end] for s in r.spans] for r in found} == {t: [v] if v else [] for t, v in texts.items()}


def test_blocks_are_labelled_on_unseen_pages():
    model = main_text.train()
    right = total = 0
    for blocks, labels in main_text.labelled_pages(150, seed=77):
        right += sum(a == b for a, b in zip(model.label(blocks), labels, strict=True))
        total += len(labels)
    assert right / total > 0.98


def test_text_after_unclosed_drawings_and_in_formulas_stays():
    texts = lambda page: [block.text for block in html_blocks.blocks(page)]
    assert texts("<p>One <svg><title>t</title><path d='M0'><p>two<div>three</div><svg><text>no</text></svg> four") == ["One", "two", "three", "four"]
    assert texts("<div>a <svg><g><text>no</text></g></svg> b</div>") == ["a b"]
    assert texts("<div>a <svg><path></div>b") == ["a", "b"]
    assert texts("<p>If <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math> holds.") == ["If x=2 holds."]
    assert texts("<p>If <math><mi>x<p>two<p>three") == ["If x", "two", "three"]
    for tag in ("canvas", "object", "select", "template"):
        assert texts(f"<p>a <{tag}>no <{tag}>no</{tag}> no</{tag}> b<{tag}><p>two<{tag}>no</{tag}>") == ["a b", "two"]
    assert texts("<p>a<script>no <p>no") == ["a"]


def test_main_text_of_broken_pages(spark):
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=x>Home</a></ul></nav>"
            "<article><h1>A &amp; B</h1><p><b>One  two<br>three<p>fo<i>ur</i>&nbsp;five &lt;six.<div class='ad'>Buy this now.</div></article>"
            "<div class=comments><p>I liked reading this very much.</p></div><footer>&copy; me</footer><a hre")
    rows = [(1, page), (2, None), (3, ""), (4, "<nav>only a menu</nav>"), (5, "<div>" * 5_000 + "<article><p>Deep text it is.</p></article>")]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert found == {1: "A & B\nOne two three\nfour five <six.", 2: "", 3: "", 4: "", 5: "Deep text it is."}


def test_many_matches_keep_their_places(spark):
    import re

    from pyspark.sql import functions as F
    from versync.llm import personal_data

    # Made-up addresses, more of them than are placed at once.
    text = " é ".join(f"a{i}@b{i}.com" for i in range(3 * personal_data.CHUNK + 5))
    docs = spark.createDataFrame([(text,), ("none",), ("x@y.z",)], "text string")
    rows = docs.select("text", personal_data.found(F.col("text"), personal_data.STRICT["email"], F.lit(True)).alias("found")).collect()
    for row in rows:
        expected = [(m.start(), m.end(), m[0]) for m in re.finditer(r"[a-z0-9]+@[a-z0-9]+(?:\.[a-z0-9]+)+", row.text)]
        assert [tuple(m) for m in row.found] == expected


def test_pages_with_many_open_elements_stay_small():
    from versync.llm import html_blocks

    page = "".join(f'<div class="menu item{i}">word {i} ' for i in range(20_000))
    found = html_blocks.blocks(page, {"menu", "item"})
    assert len(found) == 20_000 and all(block.above == {"menu", "item"} for block in found)
