"""Corpus operators against brute-force versions, on small texts made up for these tests."""

import hashlib
import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from duosync.llm import chat_preferences, decontamination, exact_dedup, html_text, language_id, near_duplicates, packing, sharding, token_counts, toxicity

WORDS = [f"w{i}" for i in range(60)]
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def text_of(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def odd_texts():
    """Nulls, blanks, single words, repeats, non-ASCII letters and a very long text."""
    base = text_of(1, 120)
    near = base.split()
    near[60] = "changed"
    chain = list(near)
    chain[5] = "again"
    return [None, "", "  \n ", "one", "one", "One", "two words", base, base, " ".join(near), " ".join(chain), "Žluťoučký kůň " * 3,
            text_of(2, 30000), text_of(3, 40), base + " " + text_of(4, 10), "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    # The columns beside text clash with names the operators use.
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, "x", 1) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, digest string, size int").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def by_id(df):
    return {r[0]: r for r in df.collect()}


def test_exact_copies_keep_the_last(docs, no_docs):
    got = by_id(exact_dedup.mark_repeats(docs, F.col("doc_id") < 5))
    texts = [t or "" for t in odd_texts()]
    for i, text in enumerate(texts):
        same = [k for k, other in enumerate(texts) if other == text]
        assert got[i] == (i, max(same), len(same), i == max(same), hashlib.sha256(text.encode()).hexdigest())
    assert exact_dedup.mark_repeats(no_docs, F.lit(True)).count() == 0
    assert exact_dedup.without_repeats(docs, F.lit(False)).columns == docs.columns


def test_shards_have_the_least_largest_size(docs, no_docs):
    rows = sharding.shard_documents(docs, 3).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.text_crc32, set()).add(r.shard)
    assert all(len(s) == 1 for s in groups.values())
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len(rows) == len(odd_texts()) and sharding.shard_documents(no_docs, 3).count() == 0


def test_boundaries_match_a_search_over_all_groups(spark):
    draw = random.Random(5)
    places = sorted(draw.sample(range(1 << 62), 300))
    sizes = [draw.choice([1, 5, 400]) for _ in places]
    groups = spark.createDataFrame(list(zip(places, sizes)), "place long, size long")
    begins = sharding.balanced_boundaries(groups, 4)
    loads = [0] * 4
    for place, size in zip(places, sizes):
        loads[sum(place >= b for b in begins)] += size

    def shards_needed(capacity):
        used, load = 1, 0
        for size in sizes:
            used, load = (used + 1, size) if load + size > capacity else (used, load + size)
        return used

    assert max(loads) == next(c for c in range(max(sizes), sum(sizes) + 1) if shards_needed(c) <= 4)


def test_packed_pieces_join_to_the_text_without_conflicts(docs, no_docs):
    length = 1000
    rows = packing.packed_texts(docs, length).collect()
    texts = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        texts[r.doc_id] = texts.get(r.doc_id, "") + r.text
    assert texts == {i: t or "" for i, t in enumerate(odd_texts())}
    source = {i: f"s{i % 3}" if i % 4 else None for i in texts}
    for sequence in {r.sequence_id for r in rows}:
        inside = [r for r in rows if r.sequence_id == sequence]
        named = [source[r.doc_id] for r in inside if source[r.doc_id]]
        assert sum(r.n_chars + 1 for r in inside) <= length and len(named) == len(set(named))
    assert packing.pack_documents(no_docs).count() == 0


def test_best_fit_takes_the_tightest_compatible_sequence():
    # 6 and 5 open two sequences; 4 fits both, but shares a source with the tighter one.
    assert packing.best_fit([6, 5, 4], [1, 2, 1], [0, 0, 0], 10) == [0, 1, 1]
    assert packing.best_fit([6, 5, 4], [1, 2, 4], [0, 0, 0], 10) == [0, 1, 0]


def test_near_duplicates_match_all_pairs(docs, no_docs):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) for t in odd_texts()]
    sets = [{tuple(w[k:k + min(3, len(w))]) for k in range(max(1, len(w) - 2))} if w else set() for w in texts]
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = min(label[i], label[j])
    got = by_id(near_duplicates.mark_near_duplicates(docs, 3, 85))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert near_duplicates.mark_near_duplicates(no_docs, 3, 85).count() == 0


def test_benchmark_hits_match_all_windows(spark, docs, no_docs):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    base = text_of(1, 120).split()
    items = [(1, " ".join(base[10:40])), (10, " ".join(base[100:120]) + " other end of it"), (2, "One"), (3, None), (4, ""), (5, "two, WORDS"), (6, "nowhere to be found")]
    got = by_id(decontamination.mark_contaminated(docs, spark.createDataFrame(items, "item_id long, text string")))
    for i, text in enumerate(odd_texts()):
        words, hit, found = word.findall((text or "").translate(LOWER)), set(), set()
        for item, passage in items:
            theirs = word.findall((passage or "").translate(LOWER))
            n = min(13, len(theirs))
            windows = {tuple(theirs[k:k + n]) for k in range(len(theirs) - n + 1)} if n else set()
            for k in range(len(words) - n + 1 if n else 0):
                if tuple(words[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert got[i] == (i, len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words))
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.mark_contaminated(docs, empty).where("contaminated").count() == 0
    assert decontamination.mark_contaminated(no_docs, empty).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_token_counts_match_the_tokenizer_at_every_prefix(docs):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=file)
    got = by_id(token_counts.count_tokens(docs, file, 100))
    for i, text in enumerate(odd_texts()):
        n = len(model.encode(text or ""))
        assert got[i][:4] == (i, len((text or "").encode()), n, n > 100)
    counter = token_counts.PrefixCounts(token_counts.read_pieces(file))
    for text in ["Hello  there,\n the ▁ thing 🙂", " leading", "tab\tand\r\nmore  "]:
        sizes = [len(model.encode(text[:i])) for i in range(len(text) + 1)]
        assert counter.totals([text[:i] for i in range(len(text) + 1)]) == sizes
        for limit in range(6):
            assert counter.within(text, limit) == max(i for i, n in enumerate(sizes) if n <= limit)


def test_cut_points_are_looked_up(monkeypatch):
    counter = token_counts.PrefixCounts({"▁": -9.0, "a": -9.0, "b": -9.0, "ab": -1.0, "▁ab": -2.0})
    texts = ["ab aab\nab", " ab  ba", "ab " + "b" * 300]
    sizes = [counter.totals([text[:i] for i in range(len(text) + 1)]) for text in texts]
    assert [n[-1] for n in sizes] == counter.totals(texts)
    monkeypatch.setattr(counter, "counts", None)
    for text, counts in zip(texts, sizes):
        for limit in range(counts[-1] + 2):
            assert counter.within(text, limit) == max(i for i, n in enumerate(counts) if n <= limit)


def test_languages_of_held_out_texts(spark, docs):
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ech", "ung"]}
    draw = random.Random(3)
    rows = [(i, " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(30)), lang) for i in range(400) for lang in [("aa", "bb")[i % 2]]]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.trained_on_two_thirds(made)
    got = by_id(language_id.identify(made, network))
    assert sum(got[i].lang_pred == lang for i, _, lang in rows) >= 0.98 * len(rows)
    odd = by_id(language_id.identify(docs, network))
    assert len(odd) == len(odd_texts()) and all(odd[i][1:] == ("und", 0.0) for i in (0, 1, 2))
    untaught = language_id.train(made.where("false"))
    assert {r.lang_pred for r in language_id.identify(docs, untaught).collect()} == {"und"}


def test_clauses_weigh_insults_by_what_stands_around_them():
    grammar = toxicity.Grammar({"fool": 2.0, "rott*": 1.0})
    plain = grammar.text("A fool came by.")
    assert grammar.text("You are a fool.") > plain > grammar.text("She said he was never a fool.") > 0
    assert grammar.text("foolish rott") == 0 and grammar.text("Rotten!") == 1
    assert grammar.text("I will hurt you") > 0 == grammar.text("It can hurt. Did you eat?")


def test_a_learned_word_leaves_room_for_longer_ones(spark):
    # Made-up texts and insults.
    for often, seldom in (("grob", "grobian"), ("grobian", "grob")):
        rows = [(i, text_of(i, 20) + ("" if i % 2 else f" {seldom if i % 6 == 0 else often}"), 1 - i % 2) for i in range(120)]
        learned = toxicity.learn_insults(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
        assert set(learned) == {"grob", "grob*"}


def test_toxicity_of_held_out_texts(spark, docs, no_docs):
    draw = random.Random(9)
    rows = [(i, text_of(i, 40) + (" you grobian" * 3 if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(300)]
    draw.shuffle(rows)
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = by_id(toxicity.score_toxicity(made.drop("toxic"), made.where("doc_id % 3 > 0").select("doc_id", "toxic")))
    assert all(got[i].predicted == toxic for i, _, toxic in rows)
    unknown = toxicity.score_toxicity(docs, made.where("false").select("doc_id", "toxic"))
    assert {r.score for r in unknown.collect()} == {0.5} and toxicity.score_toxicity(no_docs, made).count() == 0


def test_main_text_of_made_up_pages(spark):
    story = "<article><h1>A  title</h1><p>First &amp; long " + "word " * 30 + "<b>b</b>old.<div class='ad'>Buy</div><p>Ok.</article>"
    pages = [(1, "u", "<head><title>t</title></head><nav><a>Home</a></nav>" + story + "<div id=comments><p>" + "nice " * 40 + "</div><footer>f</footer>"),
             (2, None, None), (3, "u", ""), (4, "u", "plain <text"), (5, "u", "<p>Short.</p><script>var t='</p>'</script><!-- <p>no -->"), (5, "u", "<nav>only")]
    got = html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in got if r.page_id < 5}
    assert texts[1] == "A title\n\nFirst & long " + "word " * 30 + "bold.\n\nOk."
    assert texts[2] == texts[3] == "" and texts[4] == "plain <text" and len(got) == 6
    assert "Short." in {r.text for r in got} and all(r.n_chars == len(r.text) for r in got)


def test_short_lines_of_an_unmarked_article_stay():
    long, advert = "<p>" + "word " * 30 + "</p>", "<div class=ad>Buy</div>"
    whole = "Title\n\n" + ("word " * 30).strip() + "\n\nShort."
    article = f"<h1>Title</h1>{advert}{long}<aside>Quote</aside><form>Mail</form><p>Short.</p>"
    menu, footer = "<div>Slogan</div><nav><a>Home</a></nav>", "<footer>f</footer><div>Imprint</div>"
    assert html_text.main_text(f"<body>{menu}<div>{article}</div>{footer}</body>") == whole
    assert html_text.main_text(f"<body><nav>Home</nav>{article}<footer>f</footer></body>") == whole
    nested = f"<div><div><b>Title</b></div>{advert}<div>{long}</div>{advert}<ul><li>Short.</ul></div>"
    assert html_text.main_text(f"<body>{menu}{nested}{footer}</body>") == whole
    assert html_text.main_text(f"<body>{menu}<article>{article}</article>{advert}<p>Teaser</p></body>") == whole


def test_wrappers_named_after_what_is_beside_the_text_stay():
    text = "word " * 30
    whole, post = "Title\n\n" + text.strip(), f"<h1>Title</h1><p>{text}</p>"
    sidebar, comments = "<div class=sidebar><p>Latest</p></div>", f"<div id=comments><p>{'nice ' * 90}</p></div>"
    for inner in (f"<article>{post}</article>", f"<div>{post}</div>", post):
        for name in ("page with-sidebar", "no-comments", "notice"):
            assert html_text.main_text(f"<body><div><p>Slogan</p></div><nav>Home</nav><div class='{name}'>{inner}{sidebar}{comments}</div><footer>{'legal ' * 20}</footer>") == whole
        assert html_text.main_text(f"<form id=all>{inner}{sidebar}</form>") == whole
        assert html_text.main_text(f"<body>{inner}{comments}<div class='site-footer'>{'legal ' * 90}</div></body>") == whole


def test_an_unclosed_head_ends_at_the_first_block():
    for begin in ("<body>", "", "<div>"):
        assert html_text.main_text(f"<html><head><title>a <p> b</title><script>'<div>'</script><meta x>{begin}<p>Text.</p>") == "Text."
    assert html_text.main_text("<head><title>t</title></head>Text.") == "Text."


def test_preferences_share_their_prompt(spark):
    # Made-up turns; the second conversation has nothing in common, the third is the same twice.
    turns = "conv_id long, turn long, role string, text string"
    good = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, None, "Bye"), (1, 2, None, "Bye"), (1, 3, "assistant", "Good"), (2, 0, "user", "a"), (3, 0, "user", None)]
    bad = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Bye"), (1, 3, "assistant", "Bad"), (2, 0, "user", "b"), (3, 0, "user", ""), (4, 0, "user", "alone")]
    got = by_id(chat_preferences.format_preferences(spark.createDataFrame(good, turns), spark.createDataFrame(bad, turns)))
    first = got[1]
    assert first.prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\nBye<|end|>\n" and set(got) == {1, 2, 3}
    assert [first.rejected[s.begin:s.end] for s in first.rejected_spans] == ["Bad<|end|>\n"]
    assert [first.chosen[s.begin:s.end] for s in first.chosen_spans] == ["Good<|end|>\n"]
    assert got[2].prompt == "" and got[2].chosen_spans == [] and got[3].chosen == got[3].rejected == ""


def test_names_and_quotes_inside_an_article_lose_no_text():
    text = "<p>" + "word " * 30 + "</p>"
    comments = f"<div class='discussion'><p>{'nice ' * 90}</p></div>"
    for inside, said in {"<p class='share-price'>Price</p>": "Price", "<p id='notice'>Note</p>": "Note", "<section id='related-work'>Work</section>": "Work",
                         "<p title=it's>Its</p><p>own</p>": "Its\n\nown", "<a href=\"u\"\">link</a>": "link", "<header><h1>A <i>title</i></h1>by me</header>": "A title"}.items():
        got = html_text.main_text(f"<nav>Home</nav><article>{text}{inside}{text}</article>{comments}")
        assert got == "\n\n".join([("word " * 30).strip(), said, ("word " * 30).strip()])


@pytest.mark.parametrize("broken", ["<script ", "<a ", '<a href="', "<!", "<head><p>", "<head><title>", "<div class=menu>", "<form><div class=ad>x"])
def test_broken_pages_take_time_in_proportion(broken):
    begin = time.process_time()
    html_text.main_text(broken * (300_000 // len(broken)))
    assert time.process_time() - begin < 3
