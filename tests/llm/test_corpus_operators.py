"""Corpus operators against brute force, exact round trips and held-out texts. All texts are made up for the tests."""

import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopledger.llm import (
    components,
    decontaminate,
    embedding_duplicates,
    language,
    main_text,
    packing,
    personal_data,
    repeated_passages,
    secret_scan,
    simhash,
    toxicity,
)

ODD_TEXTS = [None, "", " ", "a", "É\n\n", "word " * 3000, "same text here", "same text here"]


def documents(spark, texts):
    """Documents with a null id, a repeated one, and a column named like an added one."""
    rows = [(None if i == 3 else 6 if i == 7 else i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, spans string")


def covered_words(text, items, window):
    hit, found = set(), set()
    for name, item in items:
        size = min(window, len(item))
        parts = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(text) - size + 1):
            if size and tuple(text[i : i + size]) in parts:
                hit.update(range(i, i + size))
                found.add(name)
    return len(hit), found


def test_item_automaton_finds_what_brute_force_finds():
    r = random.Random(1)
    for _ in range(400):
        letters = [bytes([97 + i]) for i in range(r.choice([2, 3, 5]))]
        items = [(str(i), [r.choice(letters) for _ in range(r.randint(0, 9))]) for i in range(r.randint(0, 5))]
        window = r.choice([3, 4, 5])
        text = [r.choice([*letters, b"zz"]) for _ in range(r.randint(0, 30))]
        spans, found = decontaminate.ItemAutomaton(items, window).leaks(text)
        assert (sum(e - s for s, e in spans), found) == covered_words(text, items, window)


def test_leaks_are_cut_out_and_other_texts_stay(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = documents(spark, [f"Before, {item.upper()}! After.", "one two three", *ODD_TEXTS[:3]])
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (None, "")], "item_id bigint, text string")
    kept = decontaminate.remove_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(str(r.text) for r in kept.collect()) == sorted(["Before, ! After.", "one two three", "None", "", " "])


def test_personal_data_matches_plain_patterns():
    r, anchors = random.Random(2), personal_data._anchors()
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
        "ip": r"[0-9]+(\.[0-9]+){3}",
    }
    for _ in range(5000):
        text = "".join(r.choice("a.@+ -(1234567890125é_:/") for _ in range(r.randint(0, 40)))
        got = [s for s in personal_data.find(text, anchors) if s[0] in patterns]
        want = [(kind, *m.span()) for kind in ("email", "ip", "phone") for m in re.finditer(patterns[kind], text)]
        digits = {w: len(re.sub("[^0-9]", "", text[w[1] : w[2]])) for w in want}
        bytes_ok = {w: all(int(p) < 256 for p in re.findall("[0-9]+", text[w[1] : w[2]])) for w in want}
        assert got == [w for w in want if (w[0] != "phone" or 8 <= digits[w] <= 15) and (w[0] != "ip" or bytes_ok[w])]


def test_personal_data_is_masked():
    text = "Card 4111 1111 1111 1111, mail a@b.org, account GB82 WEST 1234 5698 7654 32, https://me:pw@host.org/x"
    spans = personal_data.find(text, personal_data._anchors())
    assert {text[s:e] for k, s, e in spans if k in ("card", "account")} == {"4111 1111 1111 1111", "GB82 WEST 1234 5698 7654 32"}
    assert "4111" not in personal_data.masked(text, spans) and "a@b.org" not in personal_data.masked(text, spans)


@pytest.mark.parametrize("after", ["", " BIC", " EUR", " 2024", " BANK OF", " BBVAESMM", " 12 EUR", " DE89 3704 0044 0532 0130 00"])
@pytest.mark.parametrize(
    "account",
    ["ES91 2100 0418 4502 0005 1332", "ES9121000418450200051332", "AT61 1904 3002 3457 3201", "GB82 WEST 1234 5698 7654 32"],
)
def test_accounts_end_where_their_country_says(account, after):
    # Sample account numbers from public format descriptions.
    text = f"Pay to {account}{after} please"
    found = [text[s:e] for kind, s, e in personal_data.find(text, personal_data._anchors()) if kind == "account"]
    assert found == [account, *([after[1:]] if after.startswith(" DE") else [])]


def plain_secrets(text):
    """The same spans, found with one pattern at a time and entropies counted afresh in every window."""
    found = []
    for kind, pattern in (("assign", secret_scan.ASSIGNED), ("access", secret_scan.ACCESS), ("hex", secret_scan.HEX)):
        for m in re.finditer(pattern, text, re.ASCII):
            if kind != "assign" or len(m[2]) >= 8:
                found.append((m.start(), secret_scan.KINDS.index(kind), m.end(), kind))
    for m in re.finditer(secret_scan.CANDIDATE, text):
        if any(re.search(part, m[0]) for part in re.split(r"\|(?=\^|\(\?i)", secret_scan.ALLOWED)):
            continue
        least = secret_scan.HEX_ENTROPY if re.fullmatch("[0-9a-fA-F]+", m[0]) else secret_scan.MIXED_ENTROPY
        size, hot = secret_scan.WINDOW, []
        for at in range(len(m[0]) - size + 1):
            shares = np.array(list(Counter(m[0][at : at + size]).values())) / size
            if -(shares * np.log2(shares)).sum() >= least - 1e-12:
                hot.append(at)
        if hot:
            found.append((m.start() + hot[0], 3, m.start() + hot[-1] + size, "entropy"))
    return sorted(found)


def test_secrets_equal_a_plain_scan(spark):
    # Random strings that look like credentials, made up for the test.
    r = random.Random(12)
    parts = ["password", "TOKEN", "api_key", ":", "= ", '"', "AKIA", "0123456789abcdef", "é", " ", "\n", "example", "a/b-c=", "QwErTyUiOp", "7391", "xK9"]
    texts = ["".join(r.choices(parts, k=r.randint(0, 60))) for _ in range(150)] + ["", "token: abcdefgh " * 700]
    texts.append(" ".join("".join(r.choices("abcXYZ012389_/+", k=30)) for _ in range(3000)))
    df = spark.createDataFrame([(t, "x") for t in [None, *texts, *texts[:9]]], "text string, spans string")
    spans = secret_scan.secret_spans(secret_scan.shaped_spans(F.col("text")), secret_scan.entropy_spans(F.col("text")))
    for text, found in df.select("text", spans.alias("found")).collect():
        assert [tuple(s) for s in found or []] == plain_secrets(text or "")
    assert df.limit(0).select(spans).count() == 0


def test_secrets_by_shape_and_entropy(spark):
    # Invented credentials.
    texts = ['é Password = "abcdefgh1"; token: secret: abcdefghij', "AKIA" + "Q" * 12, "0f" * 16, "kJ8dR2mXw9QpL5vTz3Yb7NcH", "plain words"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    shaped, entropy = (df.select(f(F.col("text"))).collect() for f in (secret_scan.shaped_spans, secret_scan.entropy_spans))
    assert [[(s["kind"], s["start"], s["end"]) for s in r[0]] for r in shaped] == [
        [("assign", 2, 23)], [("access", 0, 16)], [("hex", 0, 32)], [], [],
    ]
    assert [len(r[0]) for r in entropy] == [0, 0, 0, 1, 0]


@pytest.mark.parametrize("size", [8, 64])
def test_packing_places_every_token_once(size):
    r = random.Random(size)
    for _ in range(100):
        lengths = [r.randint(1, 3 * size) for _ in range(r.randint(0, 40))]
        seen = [[] for _ in lengths]
        for sequence in packing.pack_pool(lengths, size):
            assert sum(p[2] for p in sequence) <= size
            for doc, start, length in sequence:
                seen[doc] += range(start, start + length)
        assert [sorted(s) for s in seen] == [list(range(n)) for n in lengths]


def test_wordwise_tokens_equal_those_of_the_whole_text():
    from tokenizers import Tokenizer

    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    plain, ours, r = Tokenizer.from_str(definition), packing.WordwiseTokenizer(definition), random.Random(4)
    parts = ["a", " ", "\n", "b.", "é", "5", "'s", "\t", "\xa0", "²", "!", " x", "_", "\x1c", " word,", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 12)))
        assert np.frombuffer(ours.ids(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_a_worker_looks_up_each_word_once():
    definition = (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text()
    first, later = packing._tokenizer(definition), packing._tokenizer("".join([definition[:9], definition[9:]]))
    ids = first.ids("Uma zorvaleta, outra zorvaleta.")
    assert later is first and later.ids("Uma zorvaleta, outra zorvaleta.") == ids
    assert {"zorvaleta", "outra", "zorvaleta,", "zorvaleta."} <= set(later.words)


def test_languages_of_held_out_texts(spark):
    words = {"aa": ["thon", "ering", "with", "that"], "bb": ["cion", "para", "ñado", "los"]}
    r = random.Random(5)
    text = lambda lang: " ".join(r.choice(words[lang]) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 20)] + [(99, None, "aa"), (98, "x", None)]
    trees = language.learn_contexts(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert [trees.predict(text(lang))[0] for lang in ("aa", "bb")] == ["aa", "bb"]
    assert trees.predict("123 !") == trees.predict(None) == trees.predict("½ ² 5") == ("und", 0.0)
    odd = spark.createDataFrame([(None, "x"), ("", "x"), (text("aa") * 500, "x"), (text("bb"), "x")] * 2, "text string, lang string")
    found = odd.select(language.predicted_language(spark, F.col("text"), trees).alias("found"))
    assert [r.found.lang for r in found.collect()] == ["und", "und", "aa", "bb"] * 2
    assert odd.limit(0).select(language.predicted_language(spark, F.col("text"), trees)).count() == 0


def test_toxicity_tolerates_inserted_characters():
    r = random.Random(6)
    text = lambda *extra: " ".join(r.sample([*extra, *("".join(r.choices("aeionrst", k=5)) for _ in range(30))], 30 + len(extra)))
    texts = [text("blockhead", "dimwit") if i % 2 else text() for i in range(200)]
    model = toxicity.ToxicityModel(texts, np.arange(200) % 2 == 1)
    scores = [model.score(t) for t in (text("blockhead"), text("d-i-m-w-i-t"), "d i m w i t", text(), "", "12")]
    assert [s >= toxicity.REJECTED for s in scores] == [True, True, True, False, False, False]


def test_insults_in_scripts_with_many_letters_are_seen():
    # The insult and the words around it are random letters.
    r = random.Random(9)
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 400)]
    insult = "".join(letters[200:206])
    text = lambda *extra: " ".join(["".join(r.choices(letters, k=5)) for _ in range(20)] + list(extra))
    texts = [text(insult) if i % 2 else text() for i in range(300)]
    model = toxicity.ToxicityModel(texts, np.arange(300) % 2 == 1)
    assert np.mean([model.score(text(insult)) >= toxicity.REJECTED for _ in range(50)]) > 0.9
    assert np.mean([model.score(text()) >= toxicity.REJECTED for _ in range(50)]) < 0.1


def test_main_text_leaves_page_furniture_out():
    page = (
        "<title>T</title><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies for many good reasons.</div>"
        "<article><h1>Head &amp; line</h1><p>First  part<br>goes on<p>Short.<script>'</p>'</script></article>"
        "<section class=comments><p>A reader says that this was a very good text indeed.</p></section><footer>&copy; us</footer>"
    )
    tree = main_text.trained_tree()
    assert main_text.extract(page, tree) == "Head & line\nFirst part goes on\nShort."
    assert main_text.extract("", tree) == ""


@pytest.mark.parametrize(
    "around",
    [
        '<div style="overflow:hidden">{}</div>',
        '<div aria-hidden="false" title="Hidden gems">{}</div>',
        '<div class="has-sidebar">{}</div>',
        '<div class="layout no-sidebar">{}</div>',
        '<section id="related-work">{}</section>',
        '<form id="form1"><header>Shop</header>{}</form>',
        '<form id="form1"><h1>About the old mill by the river</h1>{}</form>',
        "<form><article>{}</article></form>",
        '<div class="sidebar"><main>{}</main></div>',
    ],
)
def test_main_text_stays_inside_wrappers(around):
    text = "The mill was built by two brothers who wanted to grind the corn of the whole valley in one place."
    part = f'<h2 id="search-results">What the search found</h2><p>{text}</p><p>{text}</p>'
    page = f"<body>{around.format(part)}</body>"
    assert main_text.extract(page, main_text.trained_tree()).count(text) == 2
    assert all(place > 0 for block, _, _, place in main_text.blocks(page) if block != "Shop")


@pytest.mark.parametrize(
    "around",
    [
        "<div hidden>{}</div>",
        '<div aria-hidden="true">{}</div>',
        '<div style="color:red; display: none">{}</div>',
        "<div style='visibility:hidden'>{}</div>",
        '<form hidden><h1>Log in</h1>{}</form>',
        '<div id="comments">{}</div>',
        '<aside class="wide">{}</aside>',
    ],
)
def test_articles_in_hidden_elements_and_comments_stay_out(around):
    page = around.format("<article><p>A reader says that this was a very good text indeed.</p></article>")
    assert main_text.extract(page, main_text.trained_tree()) == ""


@pytest.mark.parametrize(
    "name",
    "site-footer page-footer main-menu site-header sidebar-left cookie-law-info gdpr-message post-comments user-comment "
    "siteFooter reader-comments cookie-banner share-buttons widget-area".split(),
)
def test_named_furniture_stays_out(name):
    # The page is made up for the test.
    aside = "Here stands a paragraph of nineteen words that has nothing to do with the article which came just before it."
    page = f"<h1>The mill</h1><p>It still stands.</p><div class='{name}'><p>{aside}</p></div>"
    assert main_text.extract(page, main_text.trained_tree()) == "The mill\nIt still stands."
    page = f"<article><h1>The mill</h1><p>It still stands.</p></article><div id='{name}'><p>{aside}</p></div>"
    assert main_text.extract(page, main_text.trained_tree()) == "The mill\nIt still stands."


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>It still stands.</p>", "It still stands."),
        ("<article><p>Mills:</p><ul><li><a href=/a>Old mill</a><li><a href=/b>New mill</a></ul></article>", "Mills:\nOld mill\nNew mill"),
        ("<nav><a href=/>Home</a></nav><h1>The old mill</h1><p>It was built in stone.</p>", "The old mill\nIt was built in stone."),
        ("<div class='layout-with-sidebar'><h2>One</h2><p>Two three four.</p></div>", "One\nTwo three four."),
        ("<ul><li><a href=/>Home</a><li><a href=/b>About us</a></ul><p>It still stands.</p>", "It still stands."),
        ("<article><header class='entry-header'><h1>Head</h1></header><p>Text.</p></article>", "Head\nText."),
    ],
)
def test_short_and_linked_lines_of_the_page_text_stay(page, text):
    assert main_text.extract(page, main_text.trained_tree()) == text


def test_page_texts_on_a_table(spark):
    # Pages are made up for the test; the second column is named like the result.
    rows = [(None, "x"), ("", "x"), ("<nav>menu</nav>", "x"), ("<article><p>One&nbsp;two</p></article>", "x")] * 2
    rows.append(("<article>" + "<p>word word</p>" * 20_000 + "</article>", "x"))
    pages = spark.createDataFrame(rows, "html string, text string")
    found = [r[0] for r in pages.select(main_text.main_text(F.col("html"))).collect()]
    assert found == ["", "", "", "One two"] * 2 + ["\n".join(["word word"] * 20_000)]
    assert pages.limit(0).select(main_text.main_text(F.col("html"))).count() == 0


def test_fingerprint_groups_match_all_pairs(spark):
    r = random.Random(7)
    base = [r.choices("abcdefgh", k=60) for _ in range(40)]
    texts = [" ".join(w if r.random() > 0.01 else "z" for w in b) for b in base for _ in range(6)] + ["", None, "a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = simhash.near_duplicate_groups(docs).orderBy("doc_id").toPandas()
    prints = found.fp.to_numpy()
    left, right = np.nonzero(np.bitwise_count((prints[:, None] ^ prints[None, :]).view(np.uint64)) <= 3)
    assert found.component_id.tolist() == components.local_roots(len(prints), left, right).tolist()


def test_vector_links_match_all_pairs(spark):
    r = np.random.default_rng(8)
    centres = r.normal(size=(20, 16))
    vectors = (np.repeat(centres, 8, axis=0) + r.normal(scale=0.1, size=(160, 16))).astype(np.float32)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, rows[0][1], None), (204, rows[0][1], 0)]
    found = embedding_duplicates.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int"))
    got = {x.vec_id: (x.n_links, x.component_id) for x in found.collect()}
    usable = [x for x in rows if x[0] < 200 or x[0] == 204]
    units = np.array([x[1] for x in usable], dtype=float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([x[2] for x in usable])
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels[None, :])
    roots = components.local_roots(len(usable), *np.nonzero(near))
    assert near.sum() > len(usable)
    assert [got[x[0]] for x in usable] == [(int(n) - 1, usable[root][0]) for n, root in zip(near.sum(axis=1), roots)]
    assert [got[i] for i in (200, 201, 202, 203)] == [(0, i) for i in (200, 201, 202, 203)]


def test_repeated_passages_match_brute_force(spark):
    r = random.Random(9)
    passage = ["".join(r.choices("abé \n", k=150)) for _ in range(3)]
    texts = ["".join(r.choices("xyz", k=r.randint(0, 90))) + r.choice(passage) * r.randint(0, 2) for _ in range(40)] + ["q" * 300, None]
    # Texts hashed in several parts, near copies with single letters changed, and short texts between long ones.
    long = "".join(r.choices("abcdefgh", k=repeated_passages.CHUNK + 5000))
    near = [long[at : at + 400] + "-" + long[at + 401 : at + 700] for at in (0, 90, len(long) // 2, repeated_passages.CHUNK - 500)]
    texts += ["", long, *near, "short", long[1000:], near[1][:300] + "?" + near[1][301:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = repeated_passages.remove_repeats(docs).orderBy("doc_id").collect()
    seen = set()
    for row, text in zip(found, texts, strict=True):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for start in range(len(data) - 99):
            string = data[start : start + 100]
            if string in seen:
                gone[start : start + 100] = True
            seen.add(string)
        assert bytes(row.kept) == np.frombuffer(data, np.uint8)[~gone].tobytes(), row.doc_id


def test_repeated_passages_of_an_empty_table(spark):
    assert repeated_passages.remove_repeats(documents(spark, [])).collect() == []


def test_texts_under_one_id_are_judged_separately(spark):
    import corpus_pipeline

    r = random.Random(11)
    one, two, three = (" ".join("".join(r.choices("aeiourst", k=6)) for _ in range(80)) for _ in range(3))
    rows = [(5, one), (5, one), (5, two), (7, two), (3, three), (5, three), (None, one), (8, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, fp string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    found = Counter((row.doc_id, row.text) for row in kept.collect())
    texts = Counter(text or "" for _, text in found.elements())
    assert found[3, three] == found[None, one] == 1 and texts == {one: 2, two: 1, three: 1, "": 1}


def test_pipeline_takes_odd_and_empty_tables(spark, scratch_dir):
    import corpus_pipeline

    labels = spark.createDataFrame([(1, 0), (2, 1), (None, None)], "doc_id bigint, toxic int")
    items = spark.createDataFrame([(1, None)], "item_id bigint, text string")
    for name, texts in (("odd", ODD_TEXTS), ("empty", [])):
        root = f"{scratch_dir}/{name}"
        documents(spark, texts).write.parquet(f"{root}/documents.parquet")
        (labels if texts else labels.limit(0)).write.parquet(f"{root}/labels.parquet")
        (items if texts else items.limit(0)).write.parquet(f"{root}/benchmark.parquet")
        packed = corpus_pipeline.run(spark, root)
        assert (packed.count() > 0) == bool(texts)
