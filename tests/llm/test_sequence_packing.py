import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import sequence_packing
from tarmac.llm.byte_pairs import encoder
from tarmac.llm.sequence_packing import Capacity, best_fit, packed
from tarmac.llm.stores import reading_order, stored
from tests.llm.texts import ODD, documents, prose

FOLDER = os.environ["TOKENIZER_DIR"]


def library():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def test_ids_equal_the_tokenizer_library():
    texts = [
        "a  b", "a   b", " a", "\n a", "x\n  b", "x \n b  ", "a\n\n b", "  ", "", "a\x1c b", "a<|endoftext|>b c", "é ü  \t x",
        "don't  we'll 12 34", "ab¼, x", "z⁵. b", "日本, 語。 x", "ª, b", " ".join(prose(1, 500)), "It's fine... (Really?) Yes, it is!",
    ]
    reference = library()
    for text in texts * 2:  # the second time from memory
        assert np.frombuffer(encoder(FOLDER).ids(text), np.uint32).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_pieces_rebuild_every_document_and_fill_sequences(spark):
    texts = [" ".join(prose(i, 1 + 37 * i % 900)) for i in range(300)]
    got = packed(documents(spark, texts), FOLDER).collect()
    reference, by_doc = library(), {}
    for r in got:
        by_doc.setdefault(r["doc_id"], []).append(r)
    for doc_id, text in list(enumerate(texts)) + [r[:2] for r in ODD if r[0] not in (905, 906)]:
        ids = np.array(reference.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        pieces = sorted(by_doc[doc_id], key=lambda r: r["piece"])
        assert [r["start"] for r in pieces] == np.cumsum([0] + [r["length"] for r in pieces]).tolist()[:-1]
        assert sum(r["length"] for r in pieces) == len(ids) and all(r["length"] == 2048 for r in pieces[1:])
        for r in pieces:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
    sequences = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = [0] + [o + n for o, n in sorted(parts)]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048
    assert len(sequences) <= -(-sum(r["length"] for r in got) // 2048) + 2


def test_sequences_follow_the_order_of_documents(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "ORDERED_PIECES", 50)
    texts = [" ".join(prose(i, 1 + 37 * i % 900)) for i in range(400)]
    docs = stored(documents(spark, texts, odd=False).withColumn("place", F.lit("clash")).orderBy(-F.col("doc_id")), "docs")
    got = packed(docs, FOLDER, order=reading_order(docs)).collect()
    assert {r["doc_id"] for r in got} == set(range(400))
    first, last = {}, {}
    for r in got:
        first[r["sequence_id"]] = min(first.get(r["sequence_id"], 400), 399 - r["doc_id"])
        last[r["sequence_id"]] = max(last.get(r["sequence_id"], 0), 399 - r["doc_id"])
    assert all(last[s] - first[s] < 50 for s in first)
    numbers = sorted(first)
    assert all(first[b] > last[a] - 50 for a, b in zip(numbers, numbers[1:]))


def test_every_capacity_holds():
    lengths = np.sort(np.random.default_rng(1).integers(1, 60, 400))[::-1]
    capacity = Capacity(tokens=100, documents=4, attention=4000)
    bins, offsets = best_fit(lengths, capacity)
    for b in set(bins.tolist()):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 4 and (own**2).sum() <= 4000
        assert sorted(offsets[bins == b]) == np.cumsum([0, *own[np.argsort(offsets[bins == b])]])[:-1].tolist()


def test_empty_table(spark):
    assert packed(documents(spark, [], odd=False), FOLDER).count() == 0
