"""Fill-in-the-middle examples against a plain version that cuts Python strings."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from rechargeflow.llm import infilling
from rechargeflow.llm.infilling import InfillPlan


def plain_example(doc_id, text, plan):
    """(n, form, prefix_chars, middle_chars, output) of one text."""
    units = re.findall(r"[^\n]*\n|[^\n]+", text or "") if plan.unit == "lines" else list(text or "")
    first, second, chosen, order = infilling.draws(plan.seed, "" if doc_id is None else str(doc_id))
    low, high = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= plan.percent:
        return len(units), "plain", None, None, text or ""
    if order % 100 < plan.suffix_first_percent:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("plan", [InfillPlan(), InfillPlan("characters", 1, 60, 20)])
def test_examples_match_plain_ones_and_can_be_undone(frame, odd_documents, plan):
    draw = random.Random(4)
    texts = ["".join(draw.choices("ab é日\U0001f600\n\r<>", k=draw.randrange(60))) for _ in range(400)]
    docs = frame([*enumerate(texts), (900, "a<M>b\nc"), (901, "<S"), (902, "\n"), (903, "P>\n<")]).unionByName(odd_documents)
    rows = infilling.infilled(docs, plan).withColumn("again", infilling.restored(infilling.F.col("output"), infilling.F.col("form")))
    found = sorted((str(r.doc_id), *r[1:]) for r in rows.collect())
    expected = sorted((str(r.doc_id), *plain_example(r.doc_id, r.text, plan), r.text or "") for r in docs.select("doc_id", "text").collect())
    assert found == expected
    assert infilling.infilled(docs.limit(0), plan).count() == 0


def test_places_turn_into_offsets_and_back():
    text = "aé日b\U0001f600\U0001f600c" * 3
    offsets = np.cumsum([0] + [len(c.encode()) for c in text])
    wide = infilling.WideCharacters(np.frombuffer(text.encode(), np.uint8))
    assert wide.bytes(np.arange(len(text) + 1)).tolist() == offsets.tolist()
    assert wide.characters(offsets).tolist() == list(range(len(text) + 1))


def test_unknown_units_are_refused(frame):
    with pytest.raises(ValueError, match="unknown unit"):
        infilling.infilled(frame([(1, "a")]), InfillPlan("words"))
