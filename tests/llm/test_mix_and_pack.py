"""Source mixing against its targets; packing as an exact round trip."""

import random
import re

import numpy as np
import pytest

from lampworks.llm import mixing, packing
from lampworks.llm.tokens import END_OF_DOCUMENT, WORD_TOKENIZER, WordTokenizer


def test_mix_meets_its_targets_and_repeats(spark):
    rnd = random.Random(1)
    rows = [(i, "w " * rnd.randint(0, 60), ["a", "b", "c", None][min(3, int(rnd.random() * 6))]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in mixing.mix_documents(docs).collect()}
    sizes = {i: len(re.findall(r"\S+", t)) for i, t, _ in rows}
    total = sum(sizes.values())
    words = {s: sum(sizes[i] for i, _, x in rows if x == s) for s in ("a", "b", "c", None)}
    open_, targets = dict(zip(words, (1, 2, 3, 1))), {}
    while True:  # share what is left until no source exceeds three times its size
        rate = (total - sum(targets.values())) / sum(open_.values())
        full = [s for s in open_ if open_[s] * rate > 3 * words[s]]
        if not full:
            break
        targets |= {s: 3 * words[s] for s in full}
        open_ = {s: w for s, w in open_.items() if s not in full}
    targets |= {s: w * rate for s, w in open_.items()}
    for source in words:
        mine = [got[i] for i, _, s in rows if s == source]
        assert {r.source_size for r in mine} == {words[source]}
        assert abs(mine[0].target - targets[source]) < 1e-6 * total
        assert abs(sum(r.taken for r in mine) - targets[source]) <= 60
        assert all(r.size == sizes[r.doc_id] and r.taken <= 3 * r.size for r in mine)
    assert {r.doc_id: r for r in mixing.mix_documents(docs).collect()} == got


def test_mixed_documents_keep_columns(odd_docs, no_docs):
    taken = mixing.mix_documents(odd_docs)
    assert mixing.mixed(odd_docs).schema == odd_docs.schema
    assert mixing.mixed(odd_docs).count() == taken.agg({"copies": "sum"}).first()[0]
    assert mixing.mix_documents(no_docs).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_fills_sequences_without_holes(seed):
    rnd = random.Random(seed)
    lengths = [rnd.choice([1, 3, 50, rnd.randint(1, 100)]) for _ in range(rnd.randint(1, 800))]
    counts = {n: lengths.count(n) for n in set(lengths)}
    plan, used = packing.best_fit(counts, 100), {}
    for rank, length in enumerate(sorted(lengths)):
        first, sequence, offset = plan[np.searchsorted(plan[:, 0], rank, side="right") - 1]
        used.setdefault(int(sequence + rank - first), []).append((int(offset), length))
    for parts in used.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 100
    assert len(used) <= -(-sum(lengths) // 100) * 11 / 9 + 1


def test_tokens_equal_the_tokenizers(tokenizer_dir):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(f"{tokenizer_dir}/{WORD_TOKENIZER}")
    rnd = random.Random(3)
    texts = ["".join(rnd.choice("abZ9 é́ 　\n\t'’s<|ΣςÅ語ß​\x1c🙂#,.") for _ in range(rnd.randrange(40)))
             for _ in range(3000)] + ["a<|endoftext|> b", "it's'll STRASSE!! a_b ÉÀx,, ×a"]
    own = WordTokenizer(f"{tokenizer_dir}/{WORD_TOKENIZER}")
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_packed_sequences_hold_every_document(odd_docs, no_docs, tokenizer_dir):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(f"{tokenizer_dir}/{WORD_TOKENIZER}")
    placed = packing.packed_documents(odd_docs, tokenizer_dir).collect()
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in
                 packing.packed_sequences(odd_docs, tokenizer_dir).collect()}
    assert sum(map(len, sequences.values())) == sum(r.length for r in placed)
    want = sorted(tuple(plain.encode(t or "", add_special_tokens=False).ids + [END_OF_DOCUMENT])
                  for t, in odd_docs.select("text").collect() if len(t or "") < 9000)
    short = [ids for s in sequences.values() for ids in _split(s)]
    assert all(w in short for w in want)
    assert packing.packed_documents(no_docs, tokenizer_dir).count() == 0


def _split(ids):
    ends = np.flatnonzero(ids == END_OF_DOCUMENT) + 1
    return [tuple(part.tolist()) for part in np.split(ids, ends) if len(part)]
