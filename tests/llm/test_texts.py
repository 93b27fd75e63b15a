"""Page texts, personal data, toxicity and the pipeline on small invented texts."""

import random
import re

import numpy as np

import corpus_pipeline
from salesfact.llm.personal_data import KINDS, find_personal_data, find_spans, mask, plain_spans
from salesfact.llm.toxicity import fit, held_out, score_toxicity, train, word_features
from salesfact.llm.wrappers import (Wrapper, aligned, extract_main_text, folded, main_text, read_page,
                                     settled)
from tests.llm.conftest import ODD_TEXTS

PAGE = ("<!DOCTYPE html><title>T</title><header>Site</header><nav><ul><li><a href=/a>A</a><li>B</ul></nav>"
        "<div class='cookie-notice'>We use cookies</div>{}<section id=comments><p>First!</p></section>"
        "<form>Search</form><footer>&copy; us</footer><script>var a = '<p>no</p>'</script>")
ARTICLE = ("<article><h1>Head &amp; tail {0}</h1><p>One\n <b>bo</b>ld<br>word {0}<p>T&#233;xt"
           "<!-- <p>gone</p> --><div class=advert>Buy</div><p>End</article>")


def test_main_text_of_pages(spark):
    pages = [(n, "http://a.example/x", PAGE.format(ARTICLE.format(n))) for n in range(4)]
    pages += [(10 + n, "https://b.example", PAGE.format(
        f"<div class=top>Same on all</div><div class=body><p>Story {n}</p></div>")) for n in range(3)]
    pages += [(20, "http://a.example/y", None), (21, None, ""), (22, "no url", "<p>plain"),
              (23, "http://c.example", "a < b <p class='x")]
    found = {r.page_id: r for r in extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert len(found) == len(pages)
    for n in range(4):
        assert found[n].text == f"Head & tail {n} One bold word {n} Téxt End"
        assert found[n].n_chars == len(found[n].text)
    for n in range(3):
        assert found[10 + n].text == f"Story {n}"
    assert found[20].text == found[21].text == "" and found[22].text == "plain"
    assert found[23].text.startswith("a < b")


def page_texts(*sources):
    """The main text of pages of one host."""
    wrapper = Wrapper()
    for source in sources:
        wrapper.add_page(*read_page(source))
    slots = [set(s) for s in wrapper.main_slots()]
    return [main_text(read_page(source)[1], *slots) for source in sources]


def test_names_and_forms_around_the_main_text_do_not_drop_it():
    story = "<h1>Head</h1><p>A story of some length</p>"
    for page in ("<body class='has-sidebar'><article>{}</article><div class=sidebar>Else</div>",
                 "<div class='content with-sidebar'>{}</div><div class=sidebar>Else</div>",
                 "<form id=aspnet><div>{}</div><div class=comments>First!</div></form>",
                 "<form><article>{}</article><div>Much other text beside the article</div></form>",
                 "<div class=widget><article>{}</article></div>",
                 "<article><div class='share'>{}</div></article>",
                 "<article>{}</article><div class=related><article>Next</article></div>"):
        assert page_texts(page.format(story)) == ["Head A story of some length"], page
    assert page_texts("<div class=related><article>Next</article></div><div>The story</div>") == [
        "Next The story"]
    assert page_texts("<div class=widget><article>Old layout</article></div>",
                      "<article>New layout</article>") == ["Old layout", "New layout"]


def test_copies_of_a_page_and_shared_headings_keep_their_text():
    page = "<div class=top>Site</div><div class=post><h2>Weekly report</h2><p>{}</p></div>"
    assert page_texts(page.format("Story")) == page_texts(*[page.format("Story")] * 2)[:1] == [
        "Site Weekly report Story"]
    assert page_texts(*[page.format(f"Story {n % 2}") for n in range(4)]) == [
        f"Weekly report Story {n % 2}" for n in range(4)]
    copies = [Wrapper(), Wrapper()]
    for copy in copies:
        copy.add_page(*read_page(page.format("Story")))
    copies[0].add(copies[1].dump())
    assert len(copies[0].main_slots()[1]) == 3


def test_an_empty_svg_tag_ends_at_once():
    for icon in ("<svg/>", "<svg class='a>b' width=\"1\" />", "<svg><path d='M0'/><text>no</text></svg>"):
        assert page_texts(f"<p>Be{icon}fore</p><p>after</p><svg><g/></svg><p>end") == ["Before after end"] \
            == page_texts(f"<p>Be{icon}fore</p><p>after</p><p>end")


def test_comments_and_adverts_of_any_length_are_left_out():
    thread = "".join(f"<p>Reader {n} has a lot to say about all this</p>" for n in range(200))
    for story in ("<p>Short.</p>", "<div>Short.</div>", "Short."):
        for name in ("comments", "ad", "disqus thread"):
            for page in ("<article><h1>Head</h1>{}<div class='{}'>{}</div></article>",
                         "<div class=post><h1>Head</h1>{}</div><div id='{}'>{}</div>",
                         "<div class='post comments-open'><h1>Head</h1>{}<div id='{}'>{}</div></div>"):
                assert page_texts(page.format(story, name, thread)) == ["Head Short."], page


def test_patterns_stay_small_on_pages_of_varying_order():
    chance, wrapper = random.Random(1), Wrapper()
    kinds = [f"k{chr(97 + n // 26)}{chr(97 + n % 26)}" for n in range(40)]
    for n in range(2000):
        chance.shuffle(kinds)
        wrapper.add_page(*read_page("<article>" + "".join(f"<div class={k}>{k} {n}</div>" for k in kinds) + "</article>"))
    assert sum(len(pattern) for pattern in wrapper.patterns.values()) < 100 and len(wrapper.main_slots()[0]) == 40


def test_pages_with_very_many_open_elements():
    streams, blocks = read_page("".join(f"<div>{n}" for n in range(100_000)))
    assert " ".join(text for _, text, _ in blocks) == " ".join(map(str, range(100_000)))
    assert len({id(slot) for slot, _, _ in blocks}) == len({slot for slot, _, _ in blocks}) == len(streams) - 1 < 201


def test_patterns_settle():
    plain = lambda text: tuple((c, False) for c in text)
    assert settled(plain("abc")) == plain("abc")
    assert settled(plain("xabcay")) == (("x", False), (("a", "b", "c"), False), ("y", False))
    assert settled((("a", True), (("b", "a"), True), ("c", False))) == ((("a", "b"), True), ("c", False))


def test_wrappers_fold_repeats_and_mark_optional_parts():
    assert folded(list("abcabcabcd")) == (("a", "b", "c"), "d")
    assert folded(list("xaabaab")) == ("x", (("a",), "b"))
    three, one = (tuple((n, False) for n in folded(list(s))) for s in ("uabababv", "uabwv"))
    assert aligned(three, one) == (("u", False), (("a", "b"), False), ("w", True), ("v", False))
    whole, left, right = Wrapper(), Wrapper(), Wrapper()
    left.add_page(*read_page("<p>a<p>b"))
    right.add_page(*read_page("<h1>t</h1><p>c"))
    whole.add(left.dump())
    whole.add(right.dump())
    assert whole.slots["p"][:2] == [3, 3] and whole.main_slots()[1] == ["h1", "p"]


# Invented identifiers.
PERSONAL = ["a@b.co%x@d.com @@a@b c@d@e.fr", "1.2.3.4.5.6.7.8 1.2.3 999.1.1.1 0001.1.1.1 " + "9" * 6000,
            "+1 (555) 123-4567) +12345678", "4111 1111 1111 1111- 4111 1111 1111 1112", "x.@y.z-.w +1", ""]


def test_plain_personal_data_as_the_patterns_say():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
                r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", r"[0-9](?:[ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]"]
    for text in PERSONAL + [t or "" for t in ODD_TEXTS]:
        expected = []
        for kind, pattern in enumerate(patterns):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if kind == 1 and any(int(p) > 255 for p in m[0].split(".")):
                    continue
                if kind == 2 and (not 12 <= len(digits) <= 19 or sum(
                        int(d) * (1 + n % 2) - 9 * (int(d) * (1 + n % 2) > 9)
                        for n, d in enumerate(reversed(digits))) % 10):
                    continue
                if kind == 3 and not 9 <= len(digits) <= 15:
                    continue
                expected.append((m.start(), kind, m.end()))
        assert plain_spans(text) == [(s, e, KINDS[k]) for s, k, e in sorted(expected)]


def test_disguised_personal_data_is_mapped_back():
    for text, kind, source in [
            ("mail jane [at] mail (dot) example now", "email", "jane [at] mail (dot) example"),
            ("jane at example dot com", "email", "jane at example dot com"),
            ("to jаne@exаmple.com!", "email", "jаne@exаmple.com"),
            ("plus four nine one five one two three four five six", "phone",
             "plus four nine one five one two three four five six"),
            ("no. ４１１１１１１１１１１１１１１１", "card", "４１１１１１１１１１１１１１１１")]:
        span, = find_spans(text)
        assert (span["kind"], text[span["start"]:span["end"]], span["disguised"]) == (kind, source, True)
    assert find_spans("Meet at noon. One or two dots, at most (at home).") == []
    assert mask("a b@c.de f 1.1.1.1", find_spans("a b@c.de f 1.1.1.1")) == "a <email> f <ip>"


def test_each_sign_may_be_disguised_in_its_own_way():
    """The addresses and the number are made up for the test."""
    ats, dots = ("@", " at ", " [at] ", " @ "), (".", " dot ", " (dot) ", "[.]")
    sources = [f"jane{at}example{dot}com" for at in ats for dot in dots]
    sources += ["jane at mail.example dot com", "jane@mail dot example.com", "JANE AT EXAMPLE.COM"]
    for source in sources:
        span, = [s for s in find_spans(f"write to {source}, or call")]
        assert (span["kind"], span["start"], span["end"]) == ("email", 9, 9 + len(source)), source
    number = "plus four 9 one 5 five 1 two 3 four 5"
    assert mask(f"call {number}.", find_spans(f"call {number}.")) == "call <phone>."
    for text in ("See us at example.com or at www.example.org.", "We were at home.It rained.",
                 "Error: x\n\tat org.example.io", "two apples @ 3.50 each"):
        assert find_spans(text) == [], text
    assert [s["end"] for s in find_spans("jane@example.com dot the end")] == [16]


def test_personal_data_of_odd_documents(odd_documents, no_documents):
    rows = find_personal_data(odd_documents, masked=True).collect()
    assert len(rows) == odd_documents.count() and not any(r.spans for r in rows)
    assert {r.doc_id: r.text for r in rows if r.doc_id not in (3, None)} == {
        n: t for n, t in enumerate(ODD_TEXTS) if n != 3}
    assert find_personal_data(no_documents).count() == 0


def toxic_corpus(spark, rows=600):
    """Invented texts: one in three holds one of three rude words; ids follow the order."""
    chance = np.random.default_rng(8)
    words = [f"w{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(200)]
    texts = [" ".join([*chance.choice(words, 30), *(["blockhead", "dolt", "nitwit"][n // 3 % 3:][:1]
                                                   if n % 3 == 0 else [])]) for n in range(rows)]
    docs = spark.createDataFrame([(n, t, "en", "s", len(t)) for n, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(n, int(n % 3 == 0)) for n in range(rows)] + [(5, None), (None, 1)],
                                   "doc_id long, toxic int")
    return docs, labels


def test_toxicity_on_held_out_documents(spark, odd_documents, no_documents):
    docs, labels = toxic_corpus(spark)
    model = train(docs, labels)
    rows = score_toxicity(docs.withColumn("held_out", held_out()), model).collect()
    tested = [r for r in rows if r.held_out]
    assert 150 < len(tested) < 250
    assert all(r.predicted == (r.doc_id % 3 == 0) for r in tested)
    scored = score_toxicity(odd_documents, model).collect()
    assert len(scored) == odd_documents.count() and all(0 <= r.score <= 1 for r in scored)
    assert {r.score for r in score_toxicity(docs, train(no_documents, labels)).collect()} == {0.5}


def test_identity_terms_weigh_alike():
    """Toxic texts name one group more often; the penalty keeps that from counting."""
    feature = lambda *words: np.array(sorted({f for w in words for f in word_features(w)}))
    texts, swapped, toxic = [], [], []
    for n in range(200):
        group, other = ("muslim", "jewish") if n % 4 < 3 else ("jewish", "hindu")
        rude = [] if n % 2 else ["dolt"]
        group, other = (group, other) if rude else ("jewish", "hindu")
        texts.append(feature("they", group, *rude))
        swapped.append(feature("they", other, *rude))
        toxic.append(float(bool(rude)))
    def gap(fairness):
        score = fit(texts, np.array(toxic), swapped, fairness=fairness).scorer()
        return abs(score("they muslim") - score("they jewish"))
    assert gap(10.0) < 0.1 < gap(0.0)


def test_one_row_of_each_near_duplicate_group_stays(spark):
    """Made-up rows with repeated and null ids."""
    one, two, three = (" ".join(f"{name}{n}" for n in range(30)) for name in ("ab", "cd", "ef"))
    rows = [(1, one), (1, one), (None, two), (None, two), (7, three), (7, one), (None, one), (5, three)]
    left = corpus_pipeline.drop_near_duplicates(
        spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "")
    assert left.columns == ["doc_id", "text"]
    assert sorted(map(tuple, left.collect()), key=str) == [(1, one), (5, three), (None, two)]
    unique = [(1, one), (2, two), (2, one)]
    left = corpus_pipeline.drop_near_duplicates(
        spark, spark.createDataFrame(unique, "doc_id long, text string"), "")
    assert sorted(map(tuple, left.collect())) == [(1, one), (2, two)]


def test_removing_near_duplicates_moves_no_texts(spark):
    """Made-up texts."""
    rows = [(n, " ".join(f"w{n % 40}x{k}" for k in range(20))) for n in range(200)]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")      # as if the tables were large
        plan = left._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert sorted(r.doc_id for r in left.collect()) == list(range(40))


def test_pipeline_stages_take_effect(spark, tmp_path):
    docs, labels = toxic_corpus(spark)
    passage = " ".join(f"exam{chr(97 + n)}" for n in range(12))
    extra = [(1000, "clean text with mail to a.b@example.org today", "en", "s", 1),
             (1001, f"before {passage} after", "en", "s", 1), (1002, None, None, None, None),
             (1003, "clean text with mail to a.b@example.org today", "en", "s", 1)]
    docs = docs.union(spark.createDataFrame(extra, docs.schema))
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", spark.createDataFrame(
            [(1, passage)], "item_id long, text string"))):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    left = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, stage(spark, left, str(tmp_path)).cache()
        assert left.columns == docs.columns
    texts = {r.doc_id: r.text for r in left.collect()}
    assert not {n for n in range(0, 600, 3)} & texts.keys()
    assert len({n for n in range(600) if n % 3} - texts.keys()) < 5
    assert texts[1000] == "clean text with mail to <email> today" and texts[1002] is None
    assert 1001 not in texts and 1003 not in texts
    packed = corpus_pipeline.STAGES[-1][1](spark, left, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == texts.keys()
