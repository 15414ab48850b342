"""Near words against a comparison of all pairs."""

import itertools
import random
from collections import Counter

import pytest

from slidekit.llm.spelling import Acceptor, group_variants, letter_runs


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def by_brute_force(counts: dict, ratio: int = 10) -> dict:
    out = {}
    for w, n in counts.items():
        near = sorted((-m, v) for v, m in counts.items() if one_edit(w, v))
        form = near[0][1] if near and -near[0][0] >= ratio * n else None
        out[w] = [n, len(near), form, counts[form] if form else None]
    for w in out:
        root = w
        while out[root][2]:
            root = out[root][2]
        out[w].append(root)
    return {w: tuple(v) for w, v in out.items()}


def test_acceptor_is_minimal_and_pairs_are_found_once():
    words = sorted({"".join(w) for n in range(5) for w in itertools.product("ab", repeat=n)})
    machine = Acceptor(words)
    assert len(machine.final) == 5
    pairs = [frozenset(p[:2]) for p in machine.one_edit_pairs()]
    assert Counter(pairs) == Counter(frozenset((a, b)) for a in words for b in words if a < b and one_edit(a, b))


@pytest.mark.parametrize("seed", [1, 2])
def test_variants_match_brute_force(spark, seed):
    rng = random.Random(seed)
    counts = {}
    for length in (7, 7, 8, 9, 12, 13, 33, 41, 90):
        word = "".join(rng.choices("abcé", k=length))
        for edits in range(14):
            for _ in range(min(edits, 4)):
                at = rng.randrange(len(word)) if word else 0
                word = word[:at] + rng.choice(["", "a", "é", word[at:at + 1] * 2]) + word[at + 1:]
            if len(word) >= 7:
                counts[word] = rng.choice([2, 2, 3, 20, 30, 250, 400, 3000])
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [("onlyonce",), ("short",), ("short",), (None,), ("",)]
    got = group_variants(spark.createDataFrame(rows, "word string"))
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in got.collect()} == by_brute_force(counts)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Straßen-ÉCOLE1abcdefg, ABCDEFGH\nx"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in letter_runs(docs).collect()] == [(1, "straßen"), (1, "abcdefg"), (1, "abcdefgh")]
    assert group_variants(letter_runs(docs.limit(0))).count() == 0
