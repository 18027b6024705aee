"""Text operators against brute force, exact round trips and held-out accuracy.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm import (
    byte_pairs, components, language, line_templates, main_text, mixing, near_duplicates, nearest, quality, simple8b, token_files, toxicity,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, extra string"
ODD_TEXTS = [None, "", " ", "\n\n", "one", "a  b   c", "tab\tand \n mixed \n\n ends ", "äöü ßé 漢字かな 👩‍👩‍👧 n'est don't", "<|endoftext|> x", "9" * 300, "long" * 50 + " end"]


def some_text(seed: int, words: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words))


def odd_documents(spark, more=()):
    rows = [(i, t, None if i % 3 else "en", None if i % 2 else "s", "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + list(more), DOCUMENTS)


def test_simple8b_round_trip():
    draw = np.random.default_rng(1)
    for numbers in ([], [0] * 500, [2**64 - 1, 0, 2**60, 2**60 - 1], draw.integers(0, 50_000, 1000), 2 ** draw.integers(0, 64, 400, dtype=np.uint64)):
        numbers = np.array(numbers, np.uint64)
        assert (simple8b.decode(simple8b.encode(numbers), len(numbers)) == numbers).all()


def test_token_files_equal_whole_text_encoding(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = odd_documents(spark)
    token_files.write_token_files(docs, path, str(tmp_path / "ids"))
    found = {r["doc_id"]: tuple(r)[1:] for r in token_files.read_token_digests(spark, str(tmp_path / "ids")).collect()}
    tokenizer, start = token_files.WordEncoder(path).tokenizer, 0
    for doc, text in enumerate(ODD_TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert found[doc] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)


def test_each_document_of_a_token_file_is_decoded_alone(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(odd_documents(spark), path, str(tmp_path / "ids"))
    tokenizer = token_files.WordEncoder(path).tokenizer
    for block in spark.read.parquet(str(tmp_path / "ids")).collect():
        for at, doc in enumerate(block["doc_ids"]):
            wanted = [*tokenizer.encode(ODD_TEXTS[doc] or "", add_special_tokens=False).ids, 2]
            assert token_files.document_ids(block, at).tolist() == wanted


def test_byte_pairs_equal_tiktoken(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoding = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    for row in byte_pairs.encoding_digests(odd_documents(spark), path).collect():
        text = ODD_TEXTS[row["doc_id"]] or ""
        ids = encoding.encode_ordinary(text)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2), (2, 3)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {3: 2} | {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 140)}


def test_near_duplicates_equal_brute_force(spark):
    base = some_text(1).split()
    texts = {100 + i: " ".join([*base[:i], "edit", *base[i + 1 :]]) for i in range(0, 80, 4)}
    texts |= {200 + i: " ".join(base[i:]) for i in range(0, 60, 6)} | {300: " ".join(base).upper(), 301: some_text(2), 302: some_text(3)}
    rows = [(i, t, "en", "s", "x") for i, t in texts.items()]
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(odd_documents(spark, rows)).collect()}
    sets = {}
    for doc, text in (dict(enumerate(ODD_TEXTS)) | texts).items():
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    group = {d: d for d in sets}
    for _ in range(len(sets)):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {d: r["component_id"] for d, r in found.items()} == group
    assert {d: r["n_shingles"] for d, r in found.items()} == {d: len(s) for d, s in sets.items()}
    assert all(r["kept"] == (d == group[d]) for d, r in found.items())


def test_quality_counts_and_outliers(spark):
    assert quality.text_statistics("a b c\na b c\n\nd $%") == (8, 9, 2, 1, 6)
    good = [(1000 + i, some_text(i, 60 + i % 50), "en", "s", "x") for i in range(300)]
    bad = [(5000, " ".join(f"{w}$$$#" for w in some_text(9).split()), "en", "s", "x"), (5001, "same " * 90, "en", "s", "x")]
    found = {r["doc_id"]: r for r in quality.quality_verdicts(odd_documents(spark, good + bad)).collect()}
    assert len(found) == len(ODD_TEXTS) + 302
    assert all(found[row[0]]["kept"] for row in good)
    assert not found[5000]["kept"] and not found[5000]["base_failed"] and found[5001]["base_failed"] and found[0]["base_failed"]


def test_language_of_held_out_documents(spark):
    words = {"xx": "bada gado ludu".split(), "yy": "keti piki teke".split()}
    rows = [(1000 + i, " ".join(random.Random(i).choices(words[x], k=30)), x, "s", "x") for i, x in enumerate(["xx", "yy"] * 60)]
    found = {r["doc_id"]: r for r in language.identify_languages(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert all(found[doc]["lang_pred"] == lang for doc, _, lang, *_ in rows)
    odd = language.identify_languages(odd_documents(spark)).collect()
    assert len(odd) == len(ODD_TEXTS) and {r["lang_pred"] for r in odd if r["doc_id"] in (0, 1, 2, 3, 9)} == {"und"}


def test_toxicity_learns_words_and_their_misspellings():
    # "grumblefoot" stands for an insult.
    texts = [some_text(i) + (" grumblefoot " if i % 2 else " ") + some_text(i + 500, 20) for i in range(400)]
    model = toxicity.learn_model(texts, np.array([i % 2 for i in range(400)]))
    assert np.mean([model.score(some_text(i) + " you grumblefoot") >= 0.5 for i in range(1000, 1050)]) > 0.9
    assert np.mean([model.score(some_text(i) + " you grumblefooot") >= 0.5 for i in range(1000, 1050)]) > 0.9
    assert np.mean([model.score(some_text(i)) >= 0.5 for i in range(1000, 1050)]) < 0.1
    assert 0 <= model.score(None) <= 1
    joined = [some_text(i, 30).replace(" ", "_") for i in range(1000, 1050)]
    assert np.mean([model.score(f"{x}_grumblefoot_{x}") >= 0.5 for x in joined]) > 0.9
    assert np.mean([model.score(f"{x}_{x}") >= 0.5 for x in joined]) < 0.1


def test_main_text_leaves_out_what_is_not_article(spark):
    page = (
        "<html><title>T</title><script>var a='<p>no</p>'</script><nav><a>Home</a></nav><div class='cookie notice'>Accept all our cookies now</div>"
        "<article><h1>Big&nbsp;news</h1><p>Fish &amp; ch<b>ip</b>s\n are  here.<div class=ad>Buy two now</div><p>More.</article>"
        "<section id=comments><p>I liked it very much indeed</p></section><footer>&copy; us</footer>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>plain words</p>")], "page_id long, url string, html string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in main_text.extract_main_text(pages).collect()}
    assert found == {1: ("Big news Fish & chips are here. More.", 37), 2: ("", 0), 3: ("", 0), 4: ("plain words", 11)}


def test_recurring_lines_go_and_copies_stay(spark):
    rows = [(1000 + i, f"{some_text(i, 30)}\nPage {i} of our shared footer\n{some_text(i + 99, 30)}", "en", "s", "x") for i in range(8)]
    copies = [(2000 + i, f"{some_text(777, 30)}\n{some_text(778, 30)}", "en", "s", "x") for i in range(8)]
    found = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(odd_documents(spark, rows + copies)).collect()}
    for doc, text, *_ in rows:
        assert found[doc]["text"].split("\n") == [text.split("\n")[0], text.split("\n")[2]]
    assert all(found[doc]["text"] == text for doc, text, *_ in copies)
    assert all(found[i]["text"] == t for i, t in enumerate(ODD_TEXTS))


def test_copies_of_one_document_do_not_hide_a_shared_line(spark):
    footer = "Read more on our shared footer page"
    own = [f"{some_text(i, 60)}\n{some_text(i + 50, 30)}" for i in range(10)]
    words = own[0].split(" ")
    copies = [" ".join([*words[:i], "edit", *words[i + 1 :]]) for i in range(4)] + [own[0]] * 60
    rows = [(1000 + i, f"{text}\n{footer}", "en", "s", "x") for i, text in enumerate(own + copies)]
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert found == {1000 + i: text for i, text in enumerate(own + copies)}


def test_edited_copies_keep_their_own_lines(spark):
    lines = [some_text(i, 40) for i in range(12)]
    rows = []
    for copy in range(12):
        # Each copy has one line of its own, so two copies share about 70 % of their shingles.
        changed = [some_text(100 * copy + at + 50, 40) if at == copy else line for at, line in enumerate(lines)]
        rows.append((1000 + copy, "\n".join(changed), "en", "s", "x"))
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {doc: text for doc, text, *_ in rows}


def test_blank_lines_and_shared_blocks_do_not_hide_shared_lines(spark):
    block = "\n".join(some_text(900 + i, 5) for i in range(6))
    own = {1000 + i: f"{some_text(i, 60)}\n\n" for i in range(40)}
    rows = [(doc, f"{text}\n{block}", "en", "s", "x") for doc, text in own.items()]
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert found == own


def test_mix_keeps_each_source_within_a_block_of_its_share():
    order = mixing.fair_schedule({"a": 50, "b": 30, "c": 20}, {"a": 5, "b": 3, "c": 2})
    for share, source in ((0.5, "a"), (0.3, "b"), (0.2, "c")):
        done = np.cumsum([s == source for s, _, _ in order])
        assert np.abs(done - share * np.arange(1, 101)).max() < 1


def test_mix_places_every_document_once(spark):
    docs = odd_documents(spark, [(50 + i, "t", "en", "big", "x") for i in range(200)])
    for weights in (None, {"big": 1, "s": 2}):
        assert sorted(r["position"] for r in mixing.mix_sources(docs, weights).collect()) == list(range(200 + len(ODD_TEXTS)))


def test_mixed_documents_hold_whole_rows_in_order(spark, tmp_path):
    docs = odd_documents(spark, [(50 + i, "t", "en", "big", "x") for i in range(200)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = mixing.mixed_documents(spark, str(tmp_path)).collect()
    assert [r["position"] for r in found] == list(range(200 + len(ODD_TEXTS)))
    assert {r["doc_id"]: r["text"] for r in found} == {r["doc_id"]: r["text"] for r in docs.collect()}


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, (draw.normal(size=16) * draw.choice([0.1, 1, 4])).tolist()) for i in range(300)] + [(300 + i, [0.5] * 16) for i in range(20)]
    odd = [(900, None), (950, [None] * 16), (1000, [float("nan")] * 16)]
    found = {tuple(r) for r in nearest.top_products(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()}
    whole = np.floor(np.array([v for _, v in vectors]) * 256).astype(int)
    wanted = set()
    for q in range(0, 320, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(320), -scores)) if i != q][:5]
        wanted |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert found == wanted


@pytest.mark.parametrize("run", [
    near_duplicates.near_duplicate_groups, quality.quality_verdicts, language.identify_languages, line_templates.drop_recurring_lines, mixing.mix_sources,
])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], DOCUMENTS)).count() == 0
