"""Every corpus operator against a brute-force version, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from stocktrail.llm import (
    bpe, language, main_text, mixing, passages, personal_data, quality, simhash, toxicity, vector_search,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_quality_counts(docs, none, rows):
    want = Counter()
    for doc, text, *_ in rows:
        words, text = WORD.findall(text or ""), text or ""
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want[doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
             len(lines) - len(set(lines)), len(covered),
             len(words) < 20 or 100 * len(covered) > 30 * len(words)] += 1
    got = quality.quality_report(docs).collect()
    assert Counter(tuple(r)[:7] for r in got) == want
    assert not any(r.kept and r.base_failed for r in got)
    assert quality.quality_report(none).count() == 0 and quality.keep_good(docs).columns == docs.columns


def test_passages_of_earlier_documents_go(docs, none, rows):
    data = [(doc, (text or "").encode()) for doc, text, *_ in rows]
    first: dict = {}
    for doc, text in data:
        for i in range(len(text) - 49):
            first[text[i:i + 50]] = min(doc, first.get(text[i:i + 50], doc))
    want = Counter()
    for doc, text in data:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < doc:
                gone[i:i + 50] = True
        spans = int((gone[1:] < gone[:-1]).sum())
        want[doc, len(text), int(gone.sum()), spans, sha(bytes(b for b, g in zip(text, gone) if not g))] += 1
    assert Counter(map(tuple, passages.remove_repeated_passages(docs).collect())) == want
    assert passages.remove_repeated_passages(none).count() == 0


def test_near_duplicates_match_all_pairs(docs, none, rows):
    prints = []
    for _, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    want = Counter((r[0], f"{p:016x}", low[g]) for r, p, g in zip(rows, prints, group))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == want
    assert simhash.near_duplicates(none).count() == 0


def test_hot_keys_lose_no_link(spark):
    rng = np.random.default_rng(1)
    start = int(rng.integers(1 << 62))
    values = {start ^ (1 << a) ^ (1 << b) for a in range(0, 62, 3) for b in range(62)}
    frame = spark.createDataFrame([(v,) for v in values], "bits bigint")
    links = simhash.fingerprint_links(frame, slot_rows=50).collect()
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v
    for link in links:
        assert (link.src ^ link.dst).bit_count() <= 3
        root[top(link.src)] = top(link.dst)
    assert len({top(v) for v in values}) == 1


def test_tokens_equal_the_library(docs, none, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), bpe.Encoder(path)
    want = Counter()
    for doc, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[doc, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))] += 1
    assert Counter(map(tuple, bpe.token_report(docs, path).collect())) == want
    assert bpe.token_report(none, path).count() == 0
    text = "don't<|endoftext|>STOP " + "thean" * 900
    assert list(encoder.encode(text)) == library.encode(text, add_special_tokens=False).ids
    plain = bpe.ByteText(encoder.names, encoder.end)
    assert "".join(map(plain.feed, encoder.encode("größe 中文 ok"))) == "größe 中文 ok"


def test_personal_data(docs, none, spark):
    # Made-up addresses and numbers.
    text = "mail a.b@c-d.org or 10.0.0.300 10.0.0.30, pay 4111 1111 1111 1111, call +44 (20) 7946-0958, IBAN GB82 WEST 1234 5698 7654 32"
    spans = personal_data.find_spans(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [
        ("email", "a.b@c-d.org"), ("ip", "10.0.0.30"), ("card", "4111 1111 1111 1111"),
        ("phone", "+44 (20) 7946-0958"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert personal_data.redact(text, spans) == (
        "mail <EMAIL> or 10.0.0.300 <IP>, pay <CARD>, call <PHONE>, IBAN <IBAN>")
    assert personal_data.find_spans("4111 1111 1111 1112") == []
    assert personal_data.personal_data_report(docs).agg({"n_email": "sum"}).first()[0] == 1
    assert personal_data.personal_data_report(none).count() == 0


def test_account_numbers_end_where_their_country_says():
    # Account numbers from public format examples, in made-up surroundings.
    numbers = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT611904300234573201", "DE89 3704 0044 0532 0130 00",
               "SE45 5000 0000 0583 9825 7466", "PL61 1090 1014 0000 0712 1981 2874", "NO93 8601 1117 947"]
    for number in numbers:
        for after in ("", " BIC", " EUR 50", " 2024", " BANK AG", ", thanks", " " + numbers[0]):
            for before in ("IBAN ", "NR12 3456 7890 "):
                text = before + number + after
                found = [text[a:b] for kind, a, b in personal_data.find_spans(text) if kind == "iban"]
                assert found == [number] + [numbers[0]] * after.endswith(numbers[0]), text
    wrong = personal_data.find_spans("IBAN ES91 2100 0418 4502 0005 1333 BIC")
    assert "iban" not in [kind for kind, *_ in wrong]


def test_mix_meets_its_targets(docs, none, rows):
    got = mixing.mix(docs).collect()
    assert sorted(got) == sorted(mixing.mix(docs.repartition(5)).collect()) and len(got) == len(rows)
    size = {}
    for _, text, _, source, *_ in rows:
        size[source] = size.get(source, 0) + len(WORD.findall(text or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(size, key=lambda s: (s is None, s or "")))}
    free, left, target = set(size), sum(size.values()), {}
    while full := [s for s in free if left * weight[s] / sum(map(weight.get, free)) > 3 * size[s]]:
        level = left / sum(map(weight.get, free))
        for s in full:
            if weight[s] * level > 3 * size[s]:
                target[s] = 3 * size[s]
        free -= set(full)
        left = sum(size.values()) - sum(target.values())
    target |= {s: left * weight[s] / sum(map(weight.get, free)) for s in free}
    source = {r[0]: r[3] for r in rows}
    taken = Counter()
    for r in got:
        assert r.taken <= 3 * r.size and abs(r.target - target[source[r.doc_id]]) < 1e-6
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in size)
    assert mixing.mix(none).count() == 0


def test_top_matches_are_exact(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.normal(0, 0.2, 12)]) for i in range(700)]
    vectors += [(i, vectors[0][1]) for i in range(700, 730)]
    bad = [(800, None), (801, [None] * 12), (900, [float("nan")] * 12), (1000, [float("inf")] * 12)]
    frame = spark.createDataFrame(vectors + bad, "vec_id bigint, embedding array<float>")
    ids = np.array([i for i, _ in vectors])
    whole = np.floor(1024 * np.array([v for _, v in vectors], np.float32).astype(float)).astype(int)
    want = set()
    for at in np.flatnonzero(ids % 100 == 0):
        scores = whole @ whole[at]
        best = [j for j in np.lexsort((ids, -scores)) if j != at][:10]
        want |= {(int(ids[at]), n + 1, int(ids[j]), int(scores[j])) for n, j in enumerate(best)}
    assert {tuple(r) for r in vector_search.top_matches(frame).collect()} == want
    assert vector_search.top_matches(frame.limit(0)).count() == 0


def best_matches(ids, vectors, places, k):
    """Every vector scored for the query at each of ``places``."""
    hits = []
    for at in places:
        scores = vectors @ vectors[at]
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[at]][:k]
        hits += [(int(ids[at]), int(ids[j]), int(scores[j])) for j in best]
    return hits


def test_queries_read_postings_together_and_rule_most_vectors_out():
    class Counted(list):
        read = 0

        def __getitem__(self, at):
            self.read += 1
            return super().__getitem__(at)

    rng = np.random.default_rng(3)
    ids, vectors = np.arange(3000), rng.normal(0, 128, (3000, 16)).astype(np.int64)
    index = vector_search.ImpactIndex(ids, vectors)
    segments = len(index.postings)
    index.postings = Counted(index.postings)
    places = np.arange(0, 3000, 100)
    assert index.top(ids[places], vectors[places], 10) == best_matches(ids, vectors, places, 10)
    assert 0 < index.postings.read <= segments
    others = ids != ids[places][:, None]
    assert index._candidates(others, vectors[places], 10).mean() < 0.1


@pytest.mark.parametrize("shape", ["repeated ids", "equal", "sparse", "one outlier", "large", "few"])
def test_matches_of_odd_vectors_are_exact(shape):
    rng = np.random.default_rng(4)
    ids, vectors = np.arange(300), rng.integers(-500, 500, (300, 8))
    if shape == "repeated ids":
        ids = ids // 3
    elif shape == "equal":
        vectors[:] = vectors[0]
    elif shape == "sparse":
        vectors[rng.random(vectors.shape) < 0.8] = 0
    elif shape == "one outlier":
        vectors[7, 2] = 10 ** 12
    elif shape == "large":
        vectors *= 10 ** 6
    else:
        ids, vectors = ids[:4], vectors[:4]
    places = np.arange(0, len(ids), 10)
    found = vector_search.ImpactIndex(ids, vectors).top(ids[places], vectors[places], 10)
    assert found == best_matches(ids, vectors, places, 10)


def test_main_text(spark):
    # Made-up pages; only the article's own blocks are wanted.
    around = "<nav><ul><li><a href='/'>Home page</a></li><li><a href='/n'>All the news</a></li></ul></nav>"
    after = "<div class='comments'><p>I liked this a lot</p></div><footer>&copy; 2024 Example</footer>"
    body = "<h1>A &amp; B</h1><p><b>First<br>part.<p>Second   part, which is longer than that.</p>"
    pages = [(1, f"<html><script>var a='<p>'</script><body>{around}<article>{body}</article>{after}</body></html>"),
             (2, None), (3, ""), (4, "<<<p <!-- open")]
    got = {r.page_id: r.text for r in main_text.extract_texts(
        spark.createDataFrame(pages, "page_id int, html string"), ["page_id"]).collect()}
    assert got[1] == "A & B First part. Second part, which is longer than that."
    assert got[2] == got[3] == "" and 4 in got


def test_icons_and_custom_elements_do_not_cut_a_page(spark):
    # Made-up page; each of these stands above its article.
    above = ["<svg-icon name='x'></svg-icon>", "<title-bar></title-bar>", "<select-menu></select-menu>",
             "<svg class='a>b' />", "<svg/>", "<svg viewBox='0 0 1 1'><title>Icon</title><path d='M0'/></svg>"]
    body = "<article><h1>The headline</h1><p>This paragraph is the text that readers came for.</p></article>"
    pages = [(i, f"<html><body>{top}{body}<svg><text>Icon</text></svg></body></html>") for i, top in enumerate(above)]
    got = main_text.extract_texts(spark.createDataFrame(pages, "page_id int, html string"), ["page_id"]).collect()
    assert {r.page_id: r.text for r in got} == dict.fromkeys(
        range(len(above)), "The headline This paragraph is the text that readers came for.")


def test_languages_and_switches(spark, none):
    parts = {"en": "the then there with other water weather".split(), "de": "der schule schön nicht über straße".split()}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(parts[lang], k=30)), lang) for i in range(240) for lang in [("en", "de")[i % 2]]]
    rows += [(900, None, "en"), (901, "12 ½ !", "de"), (902, "", None)]
    got = {r.doc_id: r for r in language.language_report(spark.createDataFrame(rows, "doc_id int, text string, lang string")).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows if i < 900)
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (900, 901, 902))
    assert language.language_report(none).count() == 0


def test_rare_languages_are_learned(spark, monkeypatch):
    rows = [(i, f"word{i} again", "en" if i % 2 else "de") for i in range(3000)] + [(None, "sana", "fi"), (9000, "ord", "sv")]
    learned = []
    monkeypatch.setattr(language, "fit", lambda snippets, labels: learned.extend(k for _, k in snippets) or (None, None))
    languages, *_ = language.train(spark.createDataFrame(rows, "doc_id int, text string, lang string"), limit=42)
    assert languages == ["de", "en", "fi", "sv"] and Counter(learned) == {0: 20, 1: 20, 2: 1, 3: 1}


def test_marginals_equal_a_plain_forward_backward():
    rng = np.random.default_rng(0)
    emission, transition = rng.normal(size=(150, 3)), rng.normal(size=(3, 3))
    starts = np.zeros(150, bool)
    starts[[0, 1, 90]] = True
    got = language.marginals(emission, starts, transition)
    for a, b in ((0, 1), (1, 90), (90, 150)):
        e, t = np.exp(emission[a:b]), np.exp(transition)
        ahead, behind = [e[0]], [np.ones(3)]
        for x in e[1:]:
            ahead.append((ahead[-1] / ahead[-1].sum()) @ t * x)
        for x in e[:0:-1]:
            behind.append(t @ (x * behind[-1] / behind[-1].sum()))
        both = np.array(ahead) * np.array(behind[::-1])
        assert np.allclose(got[a:b], both / both.sum(1, keepdims=True))


def test_toxicity_learns_words_and_spares_groups(spark, none):
    # Made-up sentences; "zorg" stands for an insult, and a group is named mostly beside it.
    rng = random.Random(5)
    words = ["".join(rng.choice("aeinorst") for _ in range(4)) for _ in range(60)]
    rows = []
    for i in range(600):
        toxic = int(i % 5 == 1)
        extra = (["zorg"] if toxic else []) + (["women"] if rng.random() < (0.5 if toxic else 0.05) else [])
        rows.append((i, " ".join(rng.choices(words, k=20) + extra), toxic))
    rows += [(1000, None, None), (1001, "good people", None), (1002, "good women", None), (1003, "you zorg", None)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity_report(frame.drop("toxic"), frame.drop("text")).collect()}
    held = [(got[i].predicted, toxic) for i, _, toxic in rows[:600] if got[i].held_out]
    assert held and all(p == t for p, t in held)
    assert got[1003].predicted == 1 and not any(got[i].predicted for i in (1000, 1001, 1002))
    assert toxicity.toxicity_report(none, none.selectExpr("doc_id", "1 AS toxic")).count() == 0


def test_rows_without_an_id_keep_their_own_copies(spark):
    import corpus_pipeline

    rows = [(None, f"{source}{i} " * 10, source) for source in "abc" for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    words = Counter()
    for r in corpus_pipeline.mix_sources(spark, frame, "").collect():
        words[r.source] += 10
    assert words == {"a": 300, "b": 600, "c": 900}


def test_pipeline_stages_keep_the_columns(spark, docs):
    import corpus_pipeline

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns, name
    last = corpus_pipeline.STAGES[-1][1](spark, kept, "")
    assert last.columns == docs.columns + ["token_ids"] and last.count() > 0
