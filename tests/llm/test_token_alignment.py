"""The alignment of two tokenizers against a plain version over sets of token ends."""

from __future__ import annotations

import collections
import os
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from rechargeflow.llm import token_alignment as alignment

TEXTS = ["Plain words, and more words.", "日本語 é \U0001f600\U0001f600 ß", "<|endoftext|> </s> <0x41>", "  two\n\n\tspaces  ", "=" * 900 + "-" * 77,
         "mark ▁ is no space", "x", "\x00\x07", "Plain words, and fewer."]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, alignment.BYTE_VOCABULARY), encoding="utf-8") as a, open(os.path.join(folder, alignment.PIECE_VOCABULARY), "rb") as b:
        return a.read(), b.read()


def plain_alignment(texts, pair):
    """For each text (n_a, n_b, n_groups, n_links, n_best, count_sum, groups)."""
    groups, counts, best = [], collections.Counter(), collections.Counter()
    for text in texts:
        a, b = pair.encode([text])[0]
        ends = [list(accumulate(len(side.bytes[i]) for i in ids)) for side, ids in ((pair.a, a), (pair.b, b))]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        parts = [[tuple(i for i, e in zip(ids, found) if low < e <= high) for ids, found in zip((a, b), ends)]
                 for low, high in zip([0, *cuts], cuts)]
        groups.append(parts)
        counts.update({(i, j) for a, b in parts for i in a for j in b})
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    found = []
    for parts in groups:
        links = [(i, j) for a, b in parts for i in a for j in b]
        found.append((sum(len(a) for a, _ in parts), sum(len(b) for _, b in parts), len(parts), len(links), sum(counts[k] == best[k[0]] for k in links),
                      sum(counts[k] for k in links), ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in parts)))
    return found


@pytest.mark.parametrize("shared_pairs", [1_000_000, 12])
def test_alignment_matches_a_plain_version(frame, files, shared_pairs):
    pair = alignment.TokenizerPair(*files)
    sizes = len(pair.a.bytes), len(pair.b.bytes)
    docs = frame([*enumerate(TEXTS), (50, None), (51, ""), (2**60 + 1, TEXTS[0]), (None, TEXTS[1])])
    aligned = alignment.align_documents(docs, *files)
    weights = alignment.pair_weights(aligned, sizes[1])
    rows = alignment.with_rare_links(alignment.weighed_links(aligned, weights, sizes, shared_pairs), weights).collect()
    known = docs.select("doc_id", "text").collect()
    expected = [(r.doc_id, *found) for r, found in zip(known, plain_alignment([r.text for r in known], pair))]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    assert {r.doc_id for r in rows if r.n_a == 0} == {5, 50, 51}


def test_ids_are_those_of_the_tokenizer_file(files):
    plain = Tokenizer.from_str(files[0])
    plain.encode_special_tokens = True
    assert alignment.ByteTokens(files[0]).encode(TEXTS) == [e.ids for e in plain.encode_batch([" " + t for t in TEXTS], add_special_tokens=False)]


def test_lanes_do_not_change_the_cuts():
    draw = np.random.default_rng(3)
    ends = [np.append(np.flatnonzero(draw.random(4000) < p) + 1, 4001) for p in (0.3, 0.4)]
    shared = np.intersect1d(*ends)
    for lane in (1, 7, 10_000):
        found = alignment.common_ends(*ends, np.array([0, 100, 100]), lane)
        assert [e[c - 1].tolist() for e, c in zip(ends, found)] == [shared.tolist()] * 2


def test_empty_tables(frame, files):
    aligned = alignment.align_documents(frame([]), *files)
    assert aligned.count() == alignment.pair_weights(aligned, 32_000).count() == 0
