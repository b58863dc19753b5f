"""Each operator on small invented rows, odd ones included, against plain recomputation."""

import os
import random

import pandas as pd
import pytest

from airweave.llm import bpe, chat, contamination, lines, pages, quality, similarity, substrings, suffixes, warc
from airweave.llm.page_templates import labelled_pages
from airweave.llm.tables import written


def prose(words, seed):
    """Invented words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(words))


def test_long_repeats_are_removed_as_brute_force_says(documents):
    shared, other = prose(120, 1), prose(90, 2)
    texts = [shared + prose(60, 3), prose(40, 4) + shared, other, other, None, "", "a" * 900, prose(80, 5)]
    found = suffixes.without_repeated_substrings(documents(texts)).collect()
    raw = [(t or "").encode() for t in texts]
    size = suffixes.LENGTH
    starts = {}
    for text in raw:
        for i in range(len(text) - size + 1):
            starts[text[i : i + size]] = starts.get(text[i : i + size], 0) + 1
    for row in found:
        text = raw[row.doc_id - 1]
        gone = {j for i in range(len(text) - size + 1) if starts[text[i : i + size]] > 1 for j in range(i, i + size)}
        assert bytes(row.kept) == bytes(b for i, b in enumerate(text) if i not in gone)


def test_suffixes_of_a_bucket_may_arrive_in_any_order(documents):
    passage = prose(150, 3)
    texts = [f"{prose(90, 20 + i)} {passage} {prose(90, 40 + i)}" for i in range(8)]
    docs = documents(texts).selectExpr("doc_id AS key", "text")
    rows = suffixes.sorted_runs(docs, suffixes.surroundings(suffixes.find_anchors(docs)), 1).toPandas()
    found = suffixes.merge_bucket(rows.sample(frac=1, random_state=5))
    for key, text in enumerate(texts, 1):
        spans = found[found["key"] == key]
        begin = text.index(passage)
        assert spans["start"].min() <= begin
        assert spans["end"].max() >= begin + len(passage)


def test_copies_of_a_text_are_merged_as_one(documents, monkeypatch):
    merge = suffixes.merge_bucket

    def merge_few(rows):
        assert len(rows) < 40
        return merge(rows)

    monkeypatch.setattr(suffixes, "merge_bucket", merge_few)
    text = prose(200, 1)
    texts = [text] * 60 + [prose(50, 2) + text[:600] + prose(50, 3)]
    found = {r.doc_id: r for r in suffixes.without_repeated_substrings(documents(texts)).collect()}
    assert all(found[i].n_removed == len(text) for i in range(1, 61))
    assert 600 <= found[61].n_removed < 610


def test_loser_tree_merges_and_tells_shared_prefixes():
    draw = random.Random(4)
    runs, everything = [], []
    for _ in range(7):
        run = sorted("".join(draw.choices("ab", k=draw.randint(0, 9))).encode() for _ in range(draw.randint(0, 30)))
        everything += run
        before, coded = b"", []
        for text in run:
            shared = suffixes.common_prefix(before, text, 0)
            coded.append((shared, text[shared:], None))
            before = text
        runs.append(iter(coded))
    merged = list(suffixes.LoserTree(runs))
    assert [text for _, text, _ in merged] == sorted(everything)
    for (_, a, _), (shared, b, _) in zip(merged, merged[1:], strict=False):
        assert shared == len(os.path.commonprefix([a, b]))


def test_copied_passage_goes_from_the_later_text_after_a_shift(documents):
    passage = prose(80, 6)
    rows = substrings.without_repeated_chunks(
        documents([prose(50, 7) + passage, "x" + prose(33, 8) + passage, prose(99, 9), None, ""])
    ).collect()
    removed = {row.doc_id: row.n_removed for row in rows}
    assert removed[2] > len(passage) / 2 and not any(removed[i] for i in (1, 3, 4, 5))


def test_short_texts_go_when_repeated_as_a_whole(documents):
    rows = substrings.without_repeated_chunks(documents(["a short text", "a short text", "another"])).collect()
    assert [bytes(r.kept) for r in sorted(rows, key=lambda r: r.doc_id)] == [b"a short text", b"", b"another"]


def test_later_runs_of_lines_are_deleted(documents):
    run = "\n".join(prose(5, i) for i in range(10, 16))
    texts = ["first\n" + run, "other\n" + run + "\nend", "other two\nfirst", None, "", "b\nc\nd\ne\nb\nc\nd\ne"]
    rows = {r.doc_id: r for r in lines.without_repeated_lines(documents(texts)).select("doc.*").collect()}
    assert [rows[i].text for i in range(1, 7)] == [texts[0], "other\nend", texts[2], None, "", "b\nc\nd\ne"]


def test_every_later_pair_of_lines_is_deleted(documents):
    draw = random.Random(8)
    texts = [[draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 9))] for _ in range(40)]
    seen, expected = set(), []
    for text in texts:
        gone = set()
        for i, pair in enumerate(zip(text, text[1:])):
            gone |= {i, i + 1} if pair in seen else set()
            seen.add(pair)
        expected.append("\n".join(line for i, line in enumerate(text) if i not in gone))
    rows = lines.without_repeated_lines(documents(["\n".join(text) for text in texts])).select("doc.*").collect()
    assert [row.text for row in sorted(rows, key=lambda row: row.doc_id)] == expected


def test_columns_of_any_name_are_kept(spark, documents):
    docs = documents(["a\nb\nc", "a\nb\nd", None]).selectExpr("*", "1 AS doc", "2 AS cut", "3 AS key", "4 AS n_removed", "5 AS keep")
    cut = lines.without_repeated_lines(docs).select("doc.*")
    benchmark = spark.createDataFrame([("x", prose(12, 1))], "item_id string, text string")
    clean = contamination.remove_benchmark_text(cut, benchmark)
    assert clean.columns == docs.columns
    assert sorted(tuple(r) for r in clean.collect()) == [
        (1, "a\nb\nc", 1, 2, 3, 4, 5), (2, "d", 1, 2, 3, 4, 5), (3, None, 1, 2, 3, 4, 5)
    ]


def test_later_long_lines_and_texts_of_one_line_are_deleted(documents):
    long, unspaced = prose(50, 1), "文字" * 150
    texts = [f"a\n{long}\nb", long, f"c\n{long}\nd", unspaced, f"e\n{unspaced}", "short text", "short text", "f\nshort text"]
    rows = {r.doc_id: r for r in lines.without_repeated_lines(documents(texts)).select("doc.*").collect()}
    assert [rows[i].text for i in range(1, 9)] == [texts[0], "", "c\nd", unspaced, "e", "short text", "", texts[7]]


def test_tokens_equal_the_library(documents):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    library.no_truncation()
    texts = ["It's 12 o'clock, ÉTÉ!", None, "", " <|endoftext|> ΑΣ.", "ab" * 700, "don't 👍\n\tstop"]
    for row in bpe.encode_documents(documents(texts)).collect():
        expected = library.encode(texts[row.doc_id - 1] or "", add_special_tokens=False).ids
        assert row.token_ids == expected
        assert row.decoded == (library.decode(expected, skip_special_tokens=False) if expected else "")


def test_benchmark_windows_short_items_and_cuts(spark, documents):
    item = "one two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([(1, item), (2, "rare pair"), (3, None)], "item_id long, text string")
    texts = [f"{prose(30, 1)} {item.upper()}! {prose(9, 2)}", "a rare, pair b", "one two three", None, item]
    rows = {r.doc_id: r for r in contamination.benchmark_hits(documents(texts), benchmark).collect()}
    hits = {i: (sum(s.end - s.first for s in r.spans), r["items"]) for i, r in rows.items()}
    assert hits == {1: (11, ["1"]), 2: (2, ["2"]), 3: (0, []), 4: (0, []), 5: (11, ["1"])}
    kept = {r.doc_id: r.text for r in contamination.remove_benchmark_text(documents(texts), benchmark).collect()}
    assert kept == {1: f"{prose(30, 1)} ! {prose(9, 2)}", 2: "a  b", 3: texts[2], 4: None}


def plain_components(texts, words, percent):
    """``doc_id: (n_shingles, component_id)`` by comparing all pairs of texts."""
    sets = []
    for text in texts:
        found = (text or "").lower().split()
        width = min(words, len(found))
        sets.append({tuple(found[i : i + width]) for i in range(len(found) - width + 1)} if found else set())
    root = list(range(1, len(texts) + 1))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and root[i] != root[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root, strict=True), 1)}


def test_similar_texts_form_components(documents):
    base = prose(100, 20).split()
    chain = [" ".join([*base[:-i], *prose(i, i).split()]) if i else " ".join(base) for i in (0, 4, 8, 12)]
    texts = [*chain, prose(60, 21), None, "", "Two words", "two  WORDS", chain[0]]
    rows = similarity.near_duplicates(documents(texts), words=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_components(texts, 4, 85)


@pytest.mark.parametrize("percent", [80, 85])
def test_copies_around_the_threshold_are_told_apart(documents, percent):
    draw = random.Random(percent)
    texts = []
    for size in (12, 60, 200):
        base = prose(size, size).split()
        for _ in range(60):
            copy = base[: size - draw.randint(0, size // 8)]
            for _ in range(draw.randint(0, size // 20 + 1)):
                copy[draw.randrange(len(copy))] = draw.choice(base)
            texts.append(" ".join(copy))
    rows = similarity.near_duplicates(documents(texts), words=4, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_components(texts, 4, percent)


def test_long_texts_are_told_apart_by_their_sketches(spark):
    texts = [prose(3000, 1), prose(3000, 1) + " more", prose(3000, 2)]
    sets = [similarity.shingle_set(text, 4) for text in texts]
    rows = [(i, len(s), similarity.parity_sketch(s, similarity.WIDE_WORDS).tolist()) for i, s in enumerate(sets)]
    sketches = spark.createDataFrame([*rows, (3, 9, None)], "node long, n long, wide array<long>")
    pairs = spark.createDataFrame([(0, 1), (0, 2), (1, 2), (0, 3)], "a long, b long")
    assert sorted(tuple(r) for r in similarity.possible(pairs, sketches, 85).collect()) == [(0, 1), (0, 3)]


def test_only_wanted_texts_are_fetched(spark, documents):
    docs = documents(["a", "b", "c", "b"]).selectExpr("xxhash64(text) AS key", "text")
    wanted = spark.createDataFrame([(7, "b"), (8, "c")], "node long, t string").selectExpr("node", "xxhash64(t) AS key")
    found = similarity.texts_of(docs, wanted)
    assert sorted(tuple(r) for r in found.collect()) == [(7, "b"), (8, "c")]
    # The bitmap picks the texts before any shuffle.
    assert "BroadcastHashJoin" in found._jdf.queryExecution().sparkPlan().toString()


def test_entries_of_lists_are_shuffled_once(spark):
    rows = [(node, n, [(0, 5), (1, 6), (2, 7)]) for node, n in ((1, 9), (2, 9), (3, 90), (4, 90))]
    nodes = spark.createDataFrame(rows, "node long, n long, rarest array<struct<place int, shingle long>>")
    before = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        # The whole plan is only known beforehand if Spark does not adapt it.
        for name, value in zip(before, ("false", "-1"), strict=True):
            spark.conf.set(name, value)
        found = similarity.shared_lists(nodes, 32, 85)
        assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
        assert {r.node for r in found.collect()} == {1, 2, 3, 4}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_hubs_stand_in_the_largest_component_of_a_list(spark):
    rows = [(1, 1, 9, 1), (1, 2, 9, 1), (1, 3, 9, 3), (2, 1, 9, 1), (2, 2, 9, 1)]
    found = similarity.with_hubs(spark.createDataFrame(rows, "list long, node long, n long, root long"), 0)
    assert "Join" not in found._jdf.queryExecution().sparkPlan().toString()
    assert sorted((r.list, r.node, r.others, r.hub.root) for r in found.collect()) == [(1, 1, 1, 1), (1, 2, 1, 1), (1, 3, 2, 1)]


def test_texts_go_through_python_once_when_results_are_filtered(spark, documents):
    docs = documents([prose(30, 1), prose(30, 2)])
    cut = lines.without_repeated_lines(docs).where("n_removed < n_lines")
    clean = contamination.remove_benchmark_text(docs, spark.createDataFrame([("a", prose(12, 3))], "item_id string, text string"))
    for frame in (cut, clean):
        assert frame._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_python_workers_get_texts_in_small_batches(documents):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"n": [len(batch)]})

    docs = documents(["a"] * 100).coalesce(1)
    found = written(docs.mapInPandas(sizes, "n long"), "batch-sizes", 30).collect()
    assert sum(r.n for r in found) == 100
    assert max(r.n for r in found) == 30


def test_archives_give_pages_back(spark, tmp_path):
    table = [(1, "u1", "<p>é</p>"), (2, "u\n2", "<p>é</p>"), (3, None, None), (4, "u4", "x" * 2_000_000), (5, "", "")]
    index = warc.write_archives(spark.createDataFrame(table, "page_id long, url string, html string"), str(tmp_path / "a"))
    rows = {r.page_id: r for r in warc.read_archives(index, str(tmp_path / "a")).collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {1: 2, 2: None, 3: 5, 4: None, 5: None}
    assert bytes(rows[4].payload) == b"x" * 2_000_000 and rows[1].payload_bytes == rows[2].payload_bytes == 9


def test_main_text_of_unseen_labelled_pages():
    model = pages.MainTextModel(labelled_pages(600))
    right = total = 0
    for source in labelled_pages(200, seed=99):
        page = pages.parse(source)
        marginals = model.marginals(page)
        right += sum((marginals[n] >= 0.5) == ("data-main" in page.names[n]) for n, _ in page.blocks)
        total += len(page.blocks)
    assert right >= 0.97 * total
    assert model.main_text(None) == model.main_text("<div") == ""


def test_text_directly_in_the_body_is_main_text():
    model = pages.MainTextModel(labelled_pages(pages.TRAINING_PAGES))
    first, second = prose(60, 1), prose(80, 2)
    menu = "<ul>" + "<li><a href='#'>menu</a></li>" * 5 + "</ul>"
    assert model.main_text(f"<html><body>{menu}{first}<br><br>{second}</body></html>") == f"{first} {second}"
    assert model.main_text(f"{first}<br>{second}") == f"{first} {second}"
    assert model.main_text(f"<body>skip<article><p>{first}</p></article></body>") == first


def test_icons_end_themselves_and_formulas_are_text():
    source = "<p>a <svg class='i'/>b <svg><text>no</text></svg>c <math><mi>x</mi><mo>=</mo><mn>1</mn></math> d</p><p>e</p>"
    assert [text for _, text in pages.parse(source).blocks] == ["a b c x=1 d", "e"]


def test_word_statistics_and_certified_cutoffs(spark):
    clean = [(i, "en", prose(60, i)) for i in range(400)]
    marked = [(i, "en", " ".join(w + "###" for w in prose(60, i).split())) for i in range(400, 500)]
    odd = [(900, None, None), (901, "en", "a b c a b c\n\na b c"), (902, "en", " ".join(["x"] * 80))]
    docs = spark.createDataFrame([*clean, *marked, *odd], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(500)], "doc_id long, quality int")
    statistics = quality.with_statistics(docs).drop("text").cache()
    rows = {r.doc_id: r for r in quality.judged(statistics, labels).collect()}
    assert all(rows[i].kept == (i < 400) for i in range(500))
    assert not any(rows[i].kept for i in (900, 901, 902))
    assert tuple(rows[901].s) == (9, 9, 0, 0, 9)


def test_best_branch_of_a_reply_tree_reads_back(spark):
    # Invented turns; one quotes the template's own markers.
    quoted = r"\### assistant: </turn> #### ok\\"
    rows = [
        (1, 1, None, "user", quoted, 0.0),
        (1, 2, 1, "assistant", "low", 0.1),
        (1, 3, 1, "assistant", quoted, 0.9),
        (1, 4, 3, "a: b", None, 0.9),
    ]
    schema = "tree_id long, message_id long, parent_id long, role string, text string, score double"
    paths = chat.best_paths(spark.createDataFrame(rows, schema))
    found = chat.read_turns(chat.format_conversations(paths)).collect()
    assert [[tuple(t) for t in r.turns] for r in found] == [[("user", quoted), ("assistant", quoted), ("a: b", "")]]
    assert found[0].loss_text == quoted
