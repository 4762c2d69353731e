import hashlib
import re

from pyspark.sql import functions as F

from revlens.llm import chat, decontaminate, mixing
from tests.llm.corpus import LONG, corpus


def budgets(spark, supplies, total, weights=None):
    leaves = spark.createDataFrame([("/".join(p), list(p), n) for p, n in supplies.items()], "leaf string, path array<string>, supply long")
    found = mixing.divide_budget(leaves, total, ("domain", "source"), weights).collect()
    return {tuple(__import__("json").loads(r.leaf)): round(r.budget, 6) for r in found}


def test_shortage_goes_to_siblings_before_others(spark):
    supplies = {("a", "x"): 10, ("a", "y"): 500, ("b", "z"): 500}
    assert budgets(spark, supplies, 200) == {("a", "x"): 10, ("a", "y"): 90, ("b", "z"): 100}
    # the whole branch a is used up: the rest goes to b
    assert budgets(spark, {("a", "x"): 10, ("a", "y"): 20, ("b", "z"): 500}, 200) == {("a", "x"): 10, ("a", "y"): 20, ("b", "z"): 170}
    assert budgets(spark, supplies, 200, {"domain": {"a": 3.0}, "source": {"x": 9.0}}) == {("a", "x"): 10, ("a", "y"): 140, ("b", "z"): 50}
    assert budgets(spark, supplies, 10**6) == supplies


def test_sources_are_read_in_epochs_up_to_their_budget(spark):
    rows = [(i, "w " * 10, "big" if i < 900 else "small") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, {"source": F.col("source")}, 0.5, max_epochs=4)
    got = {r.source: (r.n, r.distinct) for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("distinct")).collect()}
    assert got == {"big": (250, 250), "small": (250, 100)}
    again = mixing.mix_sources(docs, {"source": F.col("source")}, 0.5, max_epochs=4)
    assert sorted(mixed.collect()) == sorted(again.collect())


def test_mix_of_odd_rows(spark):
    docs = corpus(spark, [None, "", "a b", (None, "c d"), "a b", LONG]).withColumn("source", F.when(F.col("doc_id") > 1, F.col("source")))
    mixed = mixing.mix_sources(docs, mixing.source_levels())
    assert mixed.columns == [*docs.columns, "mix_epoch"]
    assert mixed.count() == docs.count()
    assert mixing.mix_sources(docs.limit(0), mixing.source_levels()).collect() == []


def slow_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_every_shared_window_is_found(spark):
    item = " ".join(f"w{i}" for i in range(30))
    items = [("10", item), ("9", "only three words"), ("8", item), ("7", None), ("6", "!!"), ("5", "w1 w1 " * 10)]
    cut = item.split()
    texts = [f"x {item} y", " ".join(cut[4:17]), " ".join(cut[4:16]), "Only, THREE words! only three", None, "", "w1 " * 40, LONG + item, " ".join(cut[:13] + ["x"] + cut[13:])]
    windows = {}
    for name, t in items:
        w = slow_words(t)
        for i in range(len(w) - min(13, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(name)
    want = {}
    for i, t in enumerate(texts):
        w, hit, found = slow_words(t), set(), set()
        for window, names in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= names
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want[i] = (len(w), len(hit), len(found), digest, len(hit) > 0 and 20 * len(hit) >= len(w))
    table = spark.createDataFrame(items, "item_id string, text string")
    docs = corpus(spark, texts)
    assert {r[0]: tuple(r[1:6]) for r in decontaminate.contamination(docs, table).collect()} == want
    # a filter that lets nearly all windows through changes nothing
    full = decontaminate.benchmark_matches(docs, table, max_filter_bits=64).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, len(r["items"])) for r in full} == {i: w[:3] for i, w in want.items()}
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, table).collect()} == {i for i, w in want.items() if not w[4]}
    assert decontaminate.drop_contaminated(docs, table.limit(0)).count() == len(texts)


def test_repeated_items_and_rows(spark):
    items = spark.createDataFrame([("one", "a b c d")] * 50 + [("two", "e f g"), (None, "B c")], "item_id string, text string")
    docs = corpus(spark, ["x a b c d e f g", "a b", (None, "x a b c d e f g"), (1, "a b")])
    found = sorted((r.doc_id or -1, r.n_words, r.n_hit, r["items"]) for r in decontaminate.benchmark_matches(docs, items).collect())
    assert found == [(-1, 8, 7, ["", "one", "two"])] * 2 + [(1, 2, 0, [])] * 2


def test_instruction_shared_by_very_many_items(spark):
    shared = " ".join(f"s{i}" for i in range(20))
    items = spark.range(25_000).select(F.col("id").cast("string").alias("item_id"), F.concat(F.lit(shared + " q"), "id", F.lit(" end")).alias("text"))
    # each window inside the instruction is stored once, not once for each item
    windows = decontaminate.item_windows(items)
    assert windows.filter(F.size("items") > 1).count() == 8 and windows.count() == 8 + 2 * 25_000
    docs = corpus(spark, [f"{shared} other", f"x {shared} q7 end", "s1 s2 s3 q7 end"] + [f"{i} {shared}" for i in range(40)])
    found = {r.doc_id: (r.n_hit, r.n_items) for r in decontaminate.contamination(docs, items).collect()}
    assert found == {0: (20, 25_000), 1: (22, 25_000), 2: (0, 0)} | {i: (20, 25_000) for i in range(3, 43)}


# made-up turns; some hold the template's own control strings
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "a\\</s>"), (1, 2, "assistant", "[INST]\\[/INST]"), (1, 3, "user", "<\\s>\\\\"), (1, 4, "assistant", ""),
    (2, 0, "user", "no reply"), (3, 0, "assistant", "first"), (3, 1, "user", None), (3, 1, None, "same turn"), (4, None, "[INST]", "</s>"), (4, None, "[INST]", "</s>"),
]


def test_conversations_come_back_from_their_examples(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    examples = chat.training_examples(turns)
    digests = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in (1, 2, 3, 4):
        own = sorted((t is not None, t or 0, r or "", x or "") for c, t, r, x in TURNS if c == conv)
        said = "".join(x for *_, r, x in own if r == "assistant")
        got = digests[conv]
        assert (got.n_turns, got.turns_sha256) == (len(own), sha("".join(f"{r}\n{x}\n" for *_, r, x in own)))
        assert (got.loss_chars, got.loss_sha256) == (len(said), sha(said))
    first = [r for r in examples.orderBy("conv_id", "example").collect() if r.conv_id == 1]
    assert len(first) == 2 and first[1].text.startswith(first[0].text)
    assert chat.training_examples(turns.limit(0)).collect() == []
