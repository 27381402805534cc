"""Each operator against a brute-force version or planted cases, on small rows made up for the test."""

import os
import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, graph, linededup, nearest, packing, passages, queries, repeats, resample, similar, storage, toxicity, urlfilter
from tidemark.session import checkpoint_root

random.seed(5)
VOCABULARY = ["".join(random.choice("abcdefghij") for _ in range(5)) for _ in range(2000)]
ODD = [None, "", " ", "one", "é" * 3000, "a b " * 3000]


def words(n):
    return [random.choice(VOCABULARY) for _ in range(n)]


def documents(spark, texts):
    """Documents with extra columns named like the operators' own."""
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row_id string, root int").coalesce(2)


def test_repeats_equal_brute_force(spark):
    parts = ["".join(random.choice("abc") for _ in range(n)) for n in (30, 45, 40, 39)]
    texts = ODD[:4] + ["é" * 60, "ab" * 40] + ["".join(random.choice([random.choice(parts), "".join(words(4))]) for _ in range(random.randrange(6))) for _ in range(40)]
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + 40] for b in raw for i in range(len(b) - 39))
    got = {r["doc_id"]: r for r in repeats.cut_repeats(documents(spark, texts), 40).collect()}
    for i, b in enumerate(raw):
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 39):
            if seen[b[k : k + 40]] > 1:
                gone[k : k + 40] = True
        assert bytes(got[i]["kept"]) == bytes(x for x, g in zip(b, gone) if not g)
        assert got[i]["n_removed"] == gone.sum() and got[i]["n_spans"] == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_repeats_keep_few_tables_at_a_time(spark, monkeypatch):
    """What is cut from the surroundings of repeats never lies on disk as a whole."""
    base = words(400)
    texts = [" ".join(base[:i] + words(1) + base[i + 1 :]) for i in range(0, 400, 2)]
    root, write, sizes = Path(checkpoint_root(spark).removeprefix("file:")), storage._write, []

    def size():
        return sum(f.stat().st_size for f in root.rglob("*.parquet"))

    def measured(df, path):
        table = write(df, path)
        sizes.append(size())
        return table

    before = size()
    monkeypatch.setattr(storage, "_write", measured)
    repeats.cut_repeats(documents(spark, texts)).count()
    assert 4 * (max(sizes) - before) < 3 * sum(map(len, texts))


def test_similar_classes_equal_brute_force(spark):
    texts = ODD + ODD[3:]
    for _ in range(15):
        base = words(80)
        for changes in (0, 0, 1, 2, 12):
            text = list(base)
            for _ in range(changes):
                text[random.randrange(80)] = random.choice(VOCABULARY)
            texts.append(" ".join(text))
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            root = [root[a] if r == root[b] else r for r in root]
    got = {r["doc_id"]: r["class_row"] for r in similar.join_similar(documents(spark, texts)).collect()}
    assert all((got[a] == got[b]) == (root[a] == root[b]) for a, b in combinations(range(len(texts)), 2))
    assert similar.drop_similar(documents(spark, texts)).count() == len(set(root))


def test_links_count_all_similar_texts(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_TEXTS", 4)
    base = words(200)
    texts = [" ".join(base[:i] + words(1) + base[i + 1 :]) for i in range(10, 190, 15)]
    got = similar.join_similar(documents(spark, texts + texts[:2])).collect()
    assert {r["links"] for r in got} == {len(texts) - 1} and sum(r["copies"] for r in got) == 4


def test_near_copies_are_joined_by_few_links(spark, monkeypatch):
    base, rows = words(200), []

    def counted(df):
        table = storage.materialize(df)
        rows.append(table.count())
        return table

    monkeypatch.setattr(graph, "materialize", counted)
    texts = [" ".join(base[:i] + words(1) + base[i + 1 :]) for i in range(0, 200, 2)]
    assert {r["class_row"] for r in similar.join_similar(documents(spark, texts)).select("class_row").collect()} == {0}
    assert len(texts) <= max(rows) <= 4 * len(texts)


def test_large_groups_of_distant_variants(spark, monkeypatch):
    """Classes and links equal brute force where most variants of a text are not similar to the group's hubs."""
    monkeypatch.setattr(similar, "HUBS", 1)
    monkeypatch.setattr(similar, "BLOCK_TEXTS", 16)
    base, texts = words(120), []
    for _ in range(60):
        text = list(base)
        for at in random.sample(range(120), random.choice((1, 2, 3, 4))):
            text[at] = random.choice(VOCABULARY)
        texts.append(" ".join(text))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    near = [{b for b, y in enumerate(sets) if x != y and len(x & y) >= 0.8 * len(x | y)} for x in sets]
    root = list(range(len(texts)))
    for a, others in enumerate(near):
        for b in others:
            root = [root[a] if r == root[b] else r for r in root]
    got = {r["doc_id"]: r for r in similar.join_similar(documents(spark, texts)).collect()}
    assert [got[i]["links"] for i in range(len(texts))] == [len(x) for x in near]
    assert all((got[a]["class_id"] == got[b]["class_id"]) == (root[a] == root[b]) for a, b in combinations(range(len(texts)), 2))


def test_good_texts_are_bounded(spark):
    table = documents(spark, [" ".join(words(5)) for _ in range(30)])
    ids = table.where("doc_id < 20").select("doc_id")
    chosen = {r["doc_id"] for r in resample.good_texts(table, ids.union(ids), 7).collect()}
    assert len(chosen) == 7 and max(chosen) < 20 and resample.good_texts(table, ids).count() == 20


def test_line_runs(spark):
    texts = ["a\nb\nc\nd", "x\nb\n\nc\ny", "b", None, "", "q\nq\nq\nq"]
    got = {r["doc_id"]: (r["text"], r["n_removed"], r["row_id"]) for r in linededup.dedup_lines(documents(spark, texts)).collect()}
    assert got == {0: (texts[0], 0, "x"), 1: ("x\ny", 3, "x"), 2: ("b", 0, "x"), 3: (None, 0, "x"), 4: ("", 0, "x"), 5: ("q", 3, "x")}


def test_near_copies_leave_no_scraps(spark):
    # Made-up texts: one of ten lines, twenty copies with another second line, and short texts below a common heading.
    lines = [f"line {i} of a text that is told again and again in this corpus" for i in range(10)]
    copies = ["\n".join([lines[0], f"here copy {i} has got words of its own to say", *lines[2:]]) for i in range(20)]
    headed = [f"a heading that all pages of this site have in common\nnote {i}" for i in range(3)]
    texts = ["\n".join(lines), *copies, *headed, None, ""]
    docs = spark.createDataFrame([(i, x, len(x or "")) for i, x in enumerate(texts)], "doc_id long, text string, n_chars long").coalesce(1)
    kept = queries.without_repeated_lines(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 21, 22, 23, 24, 25]


def test_single_long_lines(spark):
    line = "The quick brown fox jumps over the lazy dog."
    texts = [f"a\n{line}\nb", f"c\n{line}\nd", line, f"x\n{line}\n}}", f"y\n{line}\n}}"]
    got = {r["doc_id"]: r["text"] for r in linededup.dedup_lines(documents(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "c\nd", 2: "", 3: "x\n}", 4: "y"}


def test_reparameterised_questions(spark):
    question = "If {} walks {} km in {} hours, how far does {} get from the old town in one day?"
    texts = [question.format("Tom", 5, 2, "Tom"), "Hm. " + question.format("Ann", 7, 3, "Ann"), question.format("Ann", 7, 3, "Bob"), *ODD, " ".join(words(60))]
    benchmark = spark.createDataFrame([(1, texts[0]), (2, None)], "item_id long, text string")
    got = decontaminate.leaks(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["same_values"]) for r in got} == {(0, 1, True), (1, 1, False)}
    assert decontaminate.drop_leaks(documents(spark, texts), benchmark).count() == len(texts) - 2


def test_questions_in_capitals(spark):
    question = "On Monday the baker Tom Miller sold 5 kg of bread to Ann Smith, who then gave half of it to Bob Jones."
    texts = [question.upper(), question.lower(), question.upper().replace(" ", "!! "), " ".join(words(60)).upper()]
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    assert {r["doc_id"] for r in decontaminate.leaks(documents(spark, texts), benchmark).collect()} == {0, 1, 2}


def test_equal_values_that_become_different(spark):
    numbers = "She bought {} red apples and {} green pears at the market before walking home again."
    names = "When {} had left the house in the morning the neighbours saw that a window stood open and they called for help until {} came back."
    texts = [numbers.format(3, 4), names.format("Tom", "Bob"), names.format("Ann", "Bob")]
    benchmark = spark.createDataFrame([(1, numbers.format(2, 2)), (2, names.format("Tom", "Tom"))], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["same_values"]) for r in decontaminate.leaks(documents(spark, texts), benchmark).collect()}
    assert got == {(0, 1, False), (1, 2, False), (2, 2, False)}


def test_fuzzy_passages(spark):
    passage = words(80)
    changed = passage[:30] + words(1) + passage[31:]
    texts = [" ".join(words(50) + p + words(50)) for p in (passage, changed, [], passage)] + ODD
    got = passages.shared_passages(documents(spark, texts)).collect()
    assert {(r["doc_id"], r["of_doc_id"]) for r in got} == {(1, 0), (3, 0)}


def test_passage_put_together_from_two_documents(spark):
    halves = words(40), words(40)
    texts = [" ".join(words(60) + p + words(60)) for p in (halves[0], halves[1], halves[0] + halves[1], halves[0] + halves[1])]
    got = passages.shared_passages(documents(spark, texts)).collect()
    assert {(r["doc_id"], r["of_doc_id"], r["end"] - r["start"], r["identity"]) for r in got} == {(3, 2, 80, 1.0)}


def test_unchanged_passage_whose_ends_stood_together_before(spark):
    """Both ends of the passage also stand in earlier texts, around other words, and its middle in one more."""
    start, middle, end = words(18), words(20), words(18)
    parts = [start + words(20) + end, words(18) + middle + words(18), start + words(20) + end, start + middle + end, start + words(20) + end, start + middle + end]
    got = passages.shared_passages(documents(spark, [" ".join(words(40) + p + words(40)) for p in parts])).collect()
    assert {(r["doc_id"], r["of_doc_id"], r["end"] - r["start"], r["identity"]) for r in got} == {(5, 3, 56, 1.0)}


def test_copies_with_changes_are_compared_with_few_texts(spark, monkeypatch):
    """Work grows with the number of near copies, not with its square."""
    base, compared, step = words(150), [], passages.in_ranges

    def counted(*args):
        done = step(*args)
        compared.append(done.count())
        return done

    monkeypatch.setattr(passages, "in_ranges", counted)
    texts = [" ".join(random.choice(VOCABULARY) if random.random() < 0.06 else w for w in base) for _ in range(200)]
    got = passages.shared_passages(documents(spark, texts)).collect()
    assert {r["doc_id"] for r in got} == set(range(1, 200)) and compared[0] < 200 * 8


def test_passages_with_many_changed_words(spark):
    texts = []
    for _ in range(40):
        passage = words(60)
        changed = [random.choice(VOCABULARY) if i % 6 == 3 else w for i, w in enumerate(passage)]
        texts += [" ".join(words(50) + p + words(50)) for p in (passage, changed)]
    got = {(r["doc_id"], r["of_doc_id"]) for r in passages.shared_passages(documents(spark, texts)).collect()}
    assert len(got & {(i + 1, i) for i in range(0, 80, 2)}) >= 36 and all(a == b + 1 for a, b in got)


def test_passage_of_one_repeated_word(spark):
    """The texts are made up; a word said again and again matches at each of its places."""
    texts = [" ".join(words(30) + ["again"] * 70 + words(30)) for _ in range(3)]
    got = passages.shared_passages(documents(spark, texts)).collect()
    assert {(r["doc_id"], r["end"] - r["start"], r["identity"]) for r in got} == {(1, 70, 1.0), (2, 70, 1.0)}


def test_nearest_equals_brute_force(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 8)).tolist()
    rows = list(enumerate(vectors + [vectors[0]] * 30)) + [(900, None), (920, [0.0] * 8), (940, [float("nan")] * 8), (960, [None] * 8)]
    got = nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    good = np.array(vectors + [vectors[0]] * 30)
    for q in range(0, 330, 20):
        score = (good * good[q]).sum(1)
        want = [i for i in np.lexsort((np.arange(330), -score)) if i != q][:20]
        assert [r["vec_id"] for r in sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])] == want
    assert len(got) == 17 * 20


def test_queries_are_not_broadcast_once_per_block(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 20)
    vectors = np.random.default_rng(2).normal(size=(100, 4)).tolist()
    found = nearest.nearest(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0)
    assert len(found.collect()) == 5 * 20
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_url_rules(spark):
    urls = ["http://A.example.org/es/1?x", "https://notexample.org/es/", "http://b.org", "no url", None, "http://bad-shop.net/en/9"]
    pages = spark.createDataFrame([*enumerate(urls), *((i, f"http://{'bad' if i % 2 else 'good'}-{i}.net/") for i in range(100, 200))], "page_id long, url string")
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(100, 200)], "doc_id long, quality int, toxic int")
    listed = [urlfilter.ListRule("allow", "org", "/"), urlfilter.ListRule("block", "example.org", "/es/")]
    got = {r["page_id"]: tuple(r)[1:] for r in urlfilter.judge(pages, labels, listed).collect()}
    assert [got[i] for i in range(6)] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("notexample.org", "/es/", "org/", "allow"), ("b.org", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("bad-shop.net", "/en/9", None, "block")]


def test_resampling_prefers_likeness(spark):
    good, other = VOCABULARY[:200], VOCABULARY[1000:]
    texts = [" ".join(random.choices(good if i % 2 else other, k=100)) for i in range(200)] + ODD[:3]
    table = documents(spark, texts)
    kept = {r["doc_id"] for r in resample.resample(table, table.where("doc_id % 2 = 1 and doc_id < 100"), 0.5).collect()}
    assert len(kept) == 100 and sum(i % 2 for i in kept) >= 98


def test_toxicity_catches_misspellings_and_held_out_texts(spark):
    insult = ["grumblewort", "snotfink", "muckbrain"]  # invented insults
    texts = [" ".join(words(20) + ([random.choice(insult)] if i % 2 else []) + words(20)) for i in range(300)]
    table, labels = documents(spark, texts + ["You grumblewart!", None, ""]), spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.train(table, labels)
    got = {r["doc_id"]: r["s"] for r in table.select("doc_id", toxicity.toxicity(F.col("text"), model)["score"].alias("s")).collect()}
    assert all((got[i] >= 0.5) == bool(i % 2) for i in range(200, 300))
    assert got[300] >= 0.5 > got[301] == got[302]


@pytest.mark.parametrize("labelled", [[], [(None, None)], [(i, 1) for i in range(40)]])
def test_no_text_is_toxic_without_usable_labels(spark, tmp_path, labelled):
    spark.createDataFrame(labelled, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    table = documents(spark, [" ".join(words(20)) for _ in range(40)] + ODD)
    assert queries.without_toxic(spark, table, str(tmp_path)).count() == table.count()


def test_plan_fills_sequences():
    counts = {n: random.randrange(1, 40) for n in random.sample(range(1, 101), 60)}
    room = Counter()
    for s in packing.plan_slots(counts, 100):
        for rank in range(s.rank, s.rank_end):
            sequence, place = divmod(rank - s.rank, s.each)
            assert room[s.sequence + sequence] == s.offset + place * s.length
            room[s.sequence + sequence] += s.length
    left = []  # best fit over single pieces
    for n in sorted(counts, reverse=True):
        for _ in range(counts[n]):
            i = min((i for i, x in enumerate(left) if x >= n), key=left.__getitem__, default=len(left))
            left[i:i + 1] = [left[i] - n] if i < len(left) else [100 - n]
    assert sum(room.values()) == sum(n * c for n, c in counts.items()) and max(room.values()) <= 100 and len(room) <= len(left)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_pieces_equal_whole_encoding(spark):
    from tokenizers import Tokenizer

    texts = ODD + [" ".join(words(900)), "Don't  stop\n\nnow ", "x <|endoftext|> y"]
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    got = packing.pack(documents(spark, texts), os.environ["TOKENIZER_DIR"]).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in got} == {i: len(encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}


def test_empty_tables(spark):
    none, labels = documents(spark, ["x"]).limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert toxicity.train(none, labels).terms == ()
    for result in (linededup.dedup_lines(none), similar.join_similar(none), similar.drop_similar(none), decontaminate.leaks(none, benchmark), repeats.cut_repeats(none),
                   passages.shared_passages(none), resample.resample(none, none), urlfilter.judge(spark.createDataFrame([], "page_id long, url string"), labels, []),
                   nearest.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))):
        assert result.count() == 0
