import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarmac.llm import shingle_join
from tarmac.llm.components import components
from tarmac.llm.shingle_join import Keys, linked_documents, shingles
from tests.llm.texts import ODD, documents, prose


def plain(rows, percent, width):
    """Expected rows by comparing every pair."""
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (i, _), g in zip(rows, group):
        least[g] = min((x for x in (least.get(g), i) if x is not None), default=None)
    return sorted(((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group)), key=str)


def families():
    """Texts of many lengths, each with copies that differ by a few words."""
    texts = []
    for seed, size in enumerate([1, 2, 3, 4, 5, 6, 8, 9, 10, 11, 13, 15, 17, 18, 20, 24, 30, 45, 70, 120, 300]):
        base = prose(seed, size)
        texts += [" ".join(base), " ".join(base).upper(), " ".join(base + ["end"]), " ".join(base[1:])]
        for k in range(6):
            changed = list(base)
            for x in range(1 + k * size // 120):
                changed[(37 * x + 11 * k) % size] = f"new{k}"
            texts.append(" ".join(changed))
    return texts


@pytest.mark.parametrize(("percent", "width", "block"), [(85, 4, 256), (80, 5, 3)])
def test_equals_comparing_every_pair(spark, monkeypatch, percent, width, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    texts = families()
    docs = documents(spark, texts).withColumn("component_id", F.lit("clash"))
    got = sorted(map(tuple, linked_documents(docs, percent, width).collect()), key=str)
    assert got == plain(list(enumerate(texts)) + [r[:2] for r in ODD], percent, width)


def test_sets_that_link_share_a_key():
    texts = families()
    keys = Keys(85)
    sets = list(shingles(pa.array(texts), 4))
    found = [set(keys.of(s).tolist()) for s in sets]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(set(a.tolist()) & set(b.tolist()))
            if 100 * both >= 85 * (len(a) + len(b) - both):
                assert found[i] & found[j]


def test_a_large_family_is_split_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 8)
    base = prose(99, 200)
    texts = [" ".join(base[:i] + [f"x{i}"] + base[i + 1 :]) for i in range(0, 60)] + [" ".join(prose(100, 200))]
    got = linked_documents(documents(spark, texts, odd=False), 85, 4).collect()
    assert {r["component_id"] for r in got if r["doc_id"] < 60} == {0}
    assert {r["component_id"] for r in got if r["doc_id"] == 60} == {60}


def test_a_cluster_of_several_groups(spark, monkeypatch):
    """All texts share passages, and so meet, but only some link."""
    monkeypatch.setattr(shingle_join, "BLOCK", 4)
    monkeypatch.setattr(shingle_join, "components", lambda edges: one_cluster(components(edges)))
    texts = []
    for seed in range(9):
        base = prose(seed, 60)
        texts += [" ".join(base[:i] + [f"x{i}"] + base[i + 1 :]) for i in range(seed + 1)]
    got = sorted(map(tuple, linked_documents(documents(spark, texts, odd=False), 85, 4).collect()), key=str)
    assert got == plain(list(enumerate(texts)), 85, 4)


def one_cluster(found):
    """Puts all that meet into one cluster; later calls, on links between sets, stay as they are."""
    return found.withColumn("root", F.lit(0).cast("long")) if found.schema["root"].dataType.simpleString() == "bigint" else found


def test_empty_table(spark):
    assert linked_documents(documents(spark, [], odd=False)).count() == 0


def test_components_of_a_path_a_star_and_a_ring(spark):
    path = [(i, i + 1) for i in range(100, 140)]
    edges = path + [(7, i) for i in range(50, 60)] + [(3, 2), (2, 1), (1, 3), (5, 5)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(50, 60)]} | {1: 1, 2: 1, 3: 1}
