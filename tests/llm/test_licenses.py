"""License scan against a comparison of every block with every template. Texts are made up for the tests."""

import random
import re

import pytest

from ledgerwatch.llm.licenses import BLOCK, CONTAINMENT, PHRASES, TEMPLATES, WORD, scan_licenses

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(text):
    words = re.findall(WORD, (text or "").translate(LOWER))
    places, base = [], set()
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        starts = [i for i in range(len(words)) if words[i : i + len(parts)] == parts]
        places += starts
        base |= {label for _ in starts}
    best, labels = 0.0, set(base)
    for start in range(0, max(1, len(words)), BLOCK // 2):
        block = set(words[start : start + BLOCK])
        for label, template in TEMPLATES:
            wanted = set(template.split())
            if 100 * len(block & wanted) >= CONTAINMENT * len(wanted):
                labels.add(label)
                best = max(best, len(block & wanted) / len(wanted))
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), best


def damaged(rng, text):
    """A notice with some words left out or replaced, wrapped and in mixed case."""
    words = [w for w in text.split() if rng.random() > 0.08]
    words = [f"zz{k}" if rng.random() < 0.05 else rng.choice([w, w.upper(), w.title()]) for k, w in enumerate(words)]
    return "".join(w + rng.choice([" ", " ", "\n", ", ", " - "]) for w in words)


def test_labels_equal_all_blocks_with_all_templates(spark):
    rng = random.Random(11)
    filler = [w for _, t in TEMPLATES for w in t.split()] + ["été", "Ünlü", "42", "x"] * 60
    texts = [None, "", "...", "MIT", "CC BY", "mit licensecc by", "The MIT License. The Apache  License\nCC-BY, CC_BY gnu general public license", "ab " * 50_000 + "MIT license"]
    for _ in range(250):
        before, after = (" ".join(rng.choices(filler, k=rng.randint(0, 90))) for _ in range(2))
        texts.append(f"{before} {damaged(rng, rng.choice(TEMPLATES)[1])} {after}")
    texts += texts[-3:]
    rows = [(k % 200, t, "clash", [1]) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, labels string, words array<int>").repartition(5)
    got = sorted(((r.doc_id, *r[1:8]) for r in scan_licenses(docs).collect()), key=str)
    assert got == sorted(((k % 200, *brute_force(t)) for k, t in enumerate(texts)), key=str)
    assert sum(r[6] != r[5] for r in got) > 100
    assert scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("label, text", TEMPLATES)
def test_a_template_is_no_notice_of_another_license(label, text):
    """Templates fit into half a block, and none is found in another label's notice."""
    assert len(text.split()) <= BLOCK // 2
    for other, notice in TEMPLATES:
        shared = len(set(text.split()) & set(notice.split()))
        assert other == label or 100 * shared < CONTAINMENT * len(set(text.split()))


def test_scan_runs_in_the_jvm_without_a_shuffle(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License.")], "doc_id bigint, text string")
    plan = scan_licenses(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan
