"""Corpus operators against brute-force versions, on small rows that the tests make up."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from netpulse.llm import html_text, language, near_copies, packing, piece_codec, quality, repeats, surrogates, toxicity, vector_neighbours
from netpulse.llm.textcols import shingles
from netpulse.llm.textcols import words as words_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id string, key int"


def texts(seed=0):
    """Made-up documents with shared passages, near and exact copies, and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["w%d" % i for i in range(4000)]
    docs = [" ".join(rng.choices(vocabulary, k=rng.choice([5, 60, 200, 400]))) for _ in range(40)]
    passage = " ".join(rng.choices(vocabulary, k=70))
    docs += [f"{docs[i]}\n{passage}  {docs[i + 1]}" for i in range(8)] + docs[:5] * 2
    for i in range(10, 20):
        words = docs[i].split()
        words[rng.randrange(len(words))] = "changed"
        docs.append(" ".join(words))
    return [*docs, None, "", " \t\n", "a", "A b", "a b", "x " * 300, "é ü　ß " * 60]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, text, "x", 1) for i, text in enumerate(texts())], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(rows):
    return {row[0]: tuple(row[1:]) for row in rows.collect()}


def test_repeats_equal_brute_force(docs, none):
    found = by_id(repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed", "text", "id"))
    split = {row.doc_id: WORD.findall(row.text or "") for row in docs.collect()}
    first = {}
    for i, words in sorted(split.items()):
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at : at + 50]), i)
    for i, words in split.items():
        gone = set()
        for at in range(len(words) - 49):
            if first[tuple(words[at : at + 50])] < i:
                gone |= set(range(at, at + 50))
        n_words, n_removed, text, other = found[i]
        assert (n_words, n_removed, other) == (len(words), len(gone), "x")
        assert WORD.findall(text or "") == [w for at, w in enumerate(words) if at not in gone]
    assert repeats.remove_repeats(none).count() == 0


def test_passages_whose_hashes_differ_only_in_high_bits_are_no_repeats(spark):
    # Made-up numbered words, of which two passages have hashes with equal low halves and equal first bits.
    vocabulary = [f"w{i}" for i in range(600_000)]
    hashes, whole = shingles(words_of(pa.array([" ".join(vocabulary)])), 50)
    ends = (hashes >> np.uint64(62) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF))[whole]
    order = np.argsort(ends, kind="stable")
    pairs = [(a, b) for a, b in zip(order, order[1:]) if ends[a] == ends[b] and abs(a - b) >= 50]
    assert pairs
    # Both documents of a pair share half a passage, so that their windows are compared.
    shared = " ".join(f"s{i}" for i in range(25))
    rows = [(2 * i + at, f"{shared} {' '.join(vocabulary[start : start + 50])}") for i, pair in enumerate(pairs) for at, start in enumerate(pair)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row.n_removed for row in found.collect()} == {0}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_copy_groups_equal_brute_force(docs, size, percent):
    sets = {}
    for row in docs.collect():
        words = WORD.findall((row.text or "").lower())
        sets[row.doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = {row.doc_id: row.component_id for row in near_copies.copy_groups(docs, size, percent).collect()}
    assert {i: found.get(i, i) for i in sets} == group
    assert by_id(near_copies.shingle_counts(docs, size)) == {i: (len(s),) for i, s in sets.items()}


def test_copy_groups_under_one_frequent_passage(spark, none, monkeypatch):
    """Texts that all share a passage, among them families of near copies: more than are compared pair by pair."""
    monkeypatch.setattr(near_copies, "FEW", 8)
    rng = np.random.default_rng(4)
    passage = " ".join(f"p{i}" for i in range(40))
    rows, group = [], {}
    for family in range(60):
        own = [f"w{x}" for x in rng.integers(0, 1 << 40, 60)]
        for member in range(20 if family % 20 == 0 else 1):
            words = own.copy()
            words[int(rng.integers(60))] = f"m{family}-{member}"
            group[len(rows)] = len(rows) - member
            rows.append((len(rows), f"{passage} {' '.join(words)}"))
    found = near_copies.copy_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row.doc_id: row.component_id for row in found.collect()} == {i: g for i, g in group.items() if list(group.values()).count(g) > 1}
    assert near_copies.copy_groups(none).count() == 0


def test_exact_copies_in_many_slices_add_no_pairs(spark):
    # Made-up near copies, of which every slice of the input has one of each.
    words = [f"w{i}" for i in range(100)]
    both = [" ".join(words), " ".join([*words[:-1], "changed"])]
    rows = spark.sparkContext.parallelize([(i, both[i % 2]) for i in range(24)], 12)
    links = near_copies._candidates(spark.createDataFrame(rows, "id long, text string"), 5, 80).collect()
    assert {(x.a, x.b) for x in links if x.how == near_copies.COUNTED} == {(0, 1)}
    assert sorted((x.a, x.b) for x in links if x.how == near_copies.EQUAL) == [(i, i % 2) for i in range(2, 24)]


@pytest.mark.parametrize("block", [4, 1000])
def test_clusters_keep_similar_sets_together(monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    rng = np.random.default_rng(3)
    bitmaps = np.repeat(rng.integers(0, 1 << 64, (30, 2), np.uint64), 5, axis=0)
    bitmaps[:, 0] ^= np.uint64(1) << rng.integers(0, 64, 150).astype(np.uint64)
    label = near_copies.clusters(bitmaps, np.full(150, 60), 90)
    assert len(set(label)) == 30 and (label.reshape(30, 5) == label[::5, None]).all()


def test_folded_bitmaps_equal_shorter_ones():
    hashes = np.random.default_rng(2).integers(0, 1 << 64, 900, np.uint64)
    long = near_copies.parity_bitmap(hashes)
    short = near_copies.folded(long, len(long) // 8)
    counts = np.bincount((hashes >> np.uint64(56)).astype(int), minlength=256)
    assert np.array_equal(np.unpackbits(short), counts % 2)


def test_similar_pairs_in_a_crowded_family():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 60, 150).astype(np.uint64)
    sets = []
    for _ in range(120):
        one = base.copy()
        one[rng.permutation(150)[: 3 * rng.integers(0, 6)]] += np.uint64(rng.integers(1, 1 << 40))
        sets.append(np.unique(one))
    at = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
    found = set(zip(*(x.tolist() for x in near_copies.similar_pairs(np.concatenate(sets), at, 90)), strict=True))
    plain = [set(x.tolist()) for x in sets]
    assert found == {(a, b) for a in range(120) for b in range(a + 1, 120) if 100 * len(plain[a] & plain[b]) >= 90 * len(plain[a] | plain[b])}


def test_quality_measures_equal_brute_force(docs, none):
    found = by_id(quality.ledger(docs).select("doc_id", "n_words", "word_chars", "n_repeat_words", "n_dup_lines"))
    for row in docs.collect():
        words, places = WORD.findall(row.text or ""), {}
        for at in range(len(words) - 2):
            places.setdefault(tuple(words[at : at + 3]), []).append(at)
        covered = {at + k for ats in places.values() if len(ats) > 1 for at in ats for k in range(3)}
        lines = [line for line in (row.text or "").split("\n") if WORD.search(line)]
        assert found[row.doc_id] == (len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
    assert quality.ledger(none).count() == 0


def test_ablation_counts_documents_that_only_one_rule_rejects(docs):
    ledger = quality.ledger(docs)
    masks = [row.failed for row in ledger.collect()]
    for rule, n_failed, n_only in quality.ablation(ledger, "prose-1").collect():
        bit = quality.bits((rule,))
        assert (n_failed, n_only) == (sum(bool(m & bit) for m in masks), sum(m == bit for m in masks))


def test_words_that_differ_in_case_and_signs_are_encoded_once():
    ids = packing.WordIds(packing.tokenizer_file("word_bpe_49k.json"))
    # Made-up words, with signs and apostrophes in places where the tokenizer may part them.
    words = ["bramolet", "Bramolet,", "BRAMOLET!?", "(bramolet)", "Éclavêt", "éclavêt.", "éclavêt", "it's", "bramolet!'s", "x9,", "ΣΑΣ", "<|endoftext|>.", "..."]
    text = " ".join(words)
    assert ids.of([text, *words]) == [np.array(ids.tokenizer.encode(x, add_special_tokens=False).ids, "<u4").tobytes() for x in [text, *words]]
    encoded = []
    ids.encode = encoded.extend
    ids.learn(["bramolet.", "Bramolet", "ÉCLAVÊT,"])
    assert not encoded


def test_packing_keeps_every_id_once_within_the_limits(spark, docs, none):
    path, limits = packing.tokenizer_file("word_bpe_49k.json"), packing.Limits(256, 4, 200)
    pieces = packing.pack(docs.withColumn("prompt", F.lit(7)), path, limits, prompt_tokens="prompt").collect()
    placed, sequences = {}, {}
    for piece in pieces:
        placed.setdefault(piece.doc_id, []).append((piece.start, piece.length, piece.doc_tokens))
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length, piece.loss_tokens))
    assert placed.keys() == {row.doc_id for row in docs.collect()}
    for parts in placed.values():
        assert sum(n for _, n, _ in parts) == parts[0][2]
        assert all(a + n == b for (a, n, _), (b, _, _) in zip(sorted(parts), sorted(parts)[1:], strict=False))
    for parts in sequences.values():
        assert len(parts) <= 4 and sum(n for _, n, _ in parts) <= 256 and sum(x for _, _, x in parts) <= 200
        assert sorted(parts)[0][0] == 0 and all(a + n == b for (a, n, _), (b, _, _) in zip(sorted(parts), sorted(parts)[1:], strict=False))
    assert packing.pack(none, path).count() == 0


def test_pieces_equal_the_official_encoder_and_decode_exactly(docs):
    import sentencepiece

    path = packing.tokenizer_file("piece_bpe_32k.model")
    model, official = piece_codec.PieceModel(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for text in [*filter(None, texts()), "  two  blanks ", "x" * 2000, "你好世界" * 90, "def f():\n\treturn 1\x00", "https://example.com/" + "q1w2" * 99]:
        ids = model.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == official.encode(text)
        assert model.decode(ids) == text
    back = by_id(piece_codec.decode(piece_codec.encode(docs, path), path).select("doc_id", "text"))
    assert back == {row.doc_id: (row.text,) for row in docs.collect()}


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 32))
    vectors = [(centres[i % 40] + 0.15 * rng.normal(size=32)).tolist() for i in range(300)]
    vectors += [vectors[0]] * 3 + [None, [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [1.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = by_id(vector_neighbours.near_vectors(table))
    unit = np.array([np.float32(v) for v in vectors[:303]], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    n_links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert len(found) == len(vectors) and all(found[i] == (0, i) for i in range(303, len(vectors)))
    got = np.array([found[i][0] for i in range(303)])
    assert (got <= n_links).all() and got.sum() >= 0.95 * n_links.sum()


def test_vectors_of_several_lengths(spark):
    rng = np.random.default_rng(4)
    vectors = [rng.normal(size=n).tolist() for n in (16, 16, 16, 8, 8)]
    vectors += [vectors[3], [2 * x for x in vectors[4]], vectors[0]]
    found = by_id(vector_neighbours.near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")))
    assert [found[i] for i in range(8)] == [(1, 0), (0, 1), (0, 2), (1, 3), (1, 4), (1, 3), (1, 4), (1, 0)]


def test_surrogates_are_distinct_consistent_and_of_the_same_format():
    # All people, numbers and secrets here are made up.
    new = surrogates.Surrogates(b"key")
    text = "Ann@a.com ann@a.com bob@a.com 8.8.8.8 10.0.0.1 4111111111111111 +1 (555) 010-9999 password=ab12cd34 Mr. Smith, John Smith"
    changed, n = new.replace(text)
    old, words = text.split(), changed.split()
    assert n == 10 and words[0] == words[1] != words[2] and words[4].startswith("10.")
    assert surrogates.check_digit(words[5][:-1]) == int(words[5][-1]) and words[-1] == words[-3].rstrip(",")
    assert not {*old} & {*words} - {"+1", "Mr."}
    assert len({new.of("national_id", f"{i:03d}-00-0000") for i in range(300)}) == 300
    assert new.replace("In 2024, 12 345 items cost 3.14 each.") == ("In 2024, 12 345 items cost 3.14 each.", 0)


def test_surrogates_for_numbers_names_and_addresses_of_many_forms():
    # All people, numbers and addresses here are made up.
    new = surrogates.Surrogates(b"key")
    phones = """+49 170 1234567|+33 6 12 34 56 78|06 12 34 56 78|555 123 4567|+1 (743) 555-3824|0170/1234567|(030) 1234567|+44 (0)20 7946 0958|+34612345678|612 34 56 78|0033 6 12 34 56 78|+1 743.555.3824"""
    people = "Emma Wilson|Anna Maria Schmidt|Jean-Pierre Martin|Lucía Fernández|Юлия Петрова|Sophie Müller-Lang"
    hosts = "2001:db8::8a2e:370:7334|fe80::1ff:fe23:4567:890a|2001:0db8:85a3:0000:0000:8a2e:0370:7334|2001:db8::1"
    for kind, mentions in ("phone", phones), ("name", people), ("address6", hosts):
        for mention in mentions.split("|"):
            changed, n = new.replace(f"Ask: {mention}, or wait.")
            found = changed.removeprefix("Ask: ").removesuffix(", or wait.")
            assert n == 1 and found == new.of(kind, mention), (mention, changed)
            assert not {x for x in re.findall(r"\w{3,}", mention) if x != "0033"} & {*re.findall(r"\w{3,}", found)} - {"fe80"}, (mention, found)
    for plain in ("On 01.02.2024 10:30 at 12:30:45 we sold 1 612 345 678 items", "std::string a::b ::1 Emma said 0.123456789 and 2023-2024", "pages 100-200, 2024-01-02 03:04:05"):
        assert new.replace(plain) == (plain, 0)


def test_surrogates_keep_other_columns_and_clean_texts(docs, none):
    same = surrogates.pseudonymize(docs, b"key")
    assert same.columns == docs.columns and by_id(same) == by_id(docs)
    assert surrogates.pseudonymize(none, b"key").count() == 0


def test_main_text():
    page = """<head><title>T</title></head><body><header>Site</header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use, cookies</div>
      <div id="content"><h1>Title &amp; more</h1><p>One,  two\n three <a href=x>link</a>.<p>Second, with text.<ul><li>item a<li>item b</ul>
      <div class="comments"><p>Nice, great, long, reader, comment</p></div></div><aside>side</aside><script>var t="<p>";</script><footer>end</footer>"""
    assert html_text.main_text(page) == "Title & more\nOne, two three link.\nSecond, with text.\nitem a\nitem b"
    assert [html_text.main_text(x) for x in (None, "", "<p>", "just text", "<div><p>cut off <a hre")] == ["", "", "", "just text", "cut off"]


def test_main_text_in_wrappers_named_like_other_parts():
    # Made-up pages: the same article in elements whose tag or class also stands on menus and sidebars.
    prose = [f"Sentence {i} of the article, which goes on for a while, has commas, and ends here." for i in range(6)]
    article = "".join(f"<p>{x}</p>" for x in prose)
    side = "<div class=sidebar><p>Other, things, to read</p></div>"
    comments = "<div id=comments>" + "<p>A reader, who likes it, says so at some length, again and again.</p>" * 30 + "</div>"
    for page in (
        f"<div class='content-sidebar-wrap'><div>{article}</div>{side}</div>",
        f"<div class='content no-sidebar'>{article}</div>{side}",
        f"<form id=aspnetForm><nav><a href=/>Home</a></nav><div>{article}</div>{side}</form><footer>end</footer>",
        f"<div class='has-ads'><main>{article}</main></div>{comments}",
        "".join(f"<div class='part builder-widget'><p>{x}</p></div>" for x in prose) + side,
        f"<div class='hidden md:block'>{article}</div>",
        f"<div>{article}</div>{comments}",
    ):
        assert html_text.main_text(f"<body>{page}</body>") == "\n".join(prose), page
    assert html_text.main_text("<body><div class=cookie-notice><p>We use cookies, as all do.</p></div><footer>Made by us, 2024</footer>") == ""


def test_languages_of_mixed_text(spark, none):
    # Made-up languages: one of Latin and one of Cyrillic letters, and one that shares the first one's script.
    rng = random.Random(5)
    made = {"aa": "ba na ta ra", "bb": "kof zig wux jeq", "cc": "жу ши ко"}
    speak = lambda lang, n: " ".join("".join(rng.choices(made[lang].split(), k=3)) for _ in range(n))
    known = spark.createDataFrame([(i, speak(lang, 80), lang) for i, lang in enumerate([*made] * 20)], "doc_id long, text string, lang string")
    model = language.LanguageModel(known)
    odd = [speak("aa", 50), speak("bb", 30) + " " + speak("aa", 90), speak("cc", 9), None, "", "12 %"]
    found = by_id(language.identify(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"), model))
    assert [found[i][0] for i in range(6)] == ["aa", "aa", "cc", "und", "und", "und"] and found[1][2] == 2
    empty = language.LanguageModel(none.withColumn("lang", F.lit("x")))
    assert [row.lang_pred for row in language.identify(known.limit(1), empty).collect()] == ["und"]


def test_languages_of_every_script(spark):
    # Made-up languages, each of syllables of one script; the first and last share theirs.
    made = {"am": "ሀለመ", "gu": "કખગ", "kn": "ಕಖಗ", "km": "កខគ", "lo": "ກຂຄ", "ml": "കഖഗ", "my": "ကခဂ", "pa": "ਕਖਗ", "si": "කඛග", "ta": "கஙச", "te": "కఖగ", "ff": "𞤀𞤁𞤂", "en": "abc", "ti": "ሰረቀ"}
    rng = random.Random(7)
    speak = lambda lang: " ".join("".join(rng.choices(made[lang], k=4)) for _ in range(40))
    known = spark.createDataFrame([(i, speak(lang), lang) for i, lang in enumerate([*made] * 10)], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(i, speak(lang)) for i, lang in enumerate(made)], "doc_id long, text string")
    found = by_id(language.identify(asked, language.LanguageModel(known)))
    assert [found[i] for i in range(len(made))] == [(lang, 1.0, 1) for lang in made]


def test_toxicity_chain_on_held_out_rows(spark, none):
    # Made-up insults mark the toxic rows; shouting marks the poor ones.
    rng = random.Random(6)
    rows = []
    for i in range(900):
        toxic, poor = i % 5 == 0, i % 3 == 0
        words = [f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(60)]
        rows.append((i, " ".join([*words, *["grumblefink"] * toxic, *["wow"] * poor]), int(toxic), int(poor)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, poor int")
    chain = toxicity.ToxicityChain(table, table.where("doc_id < 600"), {"poor": F.col("poor"), "toxic": F.col("toxic")})
    found = by_id(chain.score(table.where("doc_id >= 600")))
    assert all((found[i][1] >= 0.5) == bool(toxic) for i, _, toxic, _ in rows[600:])
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert chain.score(odd).count() == 2 and chain.score(none).count() == 0
    untrained = toxicity.ToxicityChain(none, table.limit(0), {"toxic": F.col("toxic")})
    assert by_id(untrained.score(odd))[1][0] < 0.01


def test_pipeline_runs_from_documents_to_pieces(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_deeply_nested_pages_have_a_text():
    page = "<div>" * 1500 + "<p>A paragraph, far inside.</p>" + "</div>" * 1500
    assert html_text.main_text(page) == "A paragraph, far inside."


def test_signs_and_digits_are_no_letters():
    for text, letters in (("×", False), ("÷", False), ("१", False), ("٣", False), ("é", True), ("ह", True), ("س", True), ("語", True)):
        first, second, third = (np.array([x]) for x in [*text.encode(), 0][:3])
        assert bool(language.script_of(first, second, third)[0]) == letters, text
