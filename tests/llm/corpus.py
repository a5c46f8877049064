"""Documents made up for the tests, odd rows included."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n))


def edited(rng, text, edits):
    out = text.split(" ")
    for _ in range(edits):
        out[rng.randrange(len(out))] = "".join(rng.choices("xyz", k=7))
    return " ".join(out)


def documents(seed=1):
    """Rows with copies, near copies, shared passages, and null, empty, tiny and long texts."""
    rng = random.Random(seed)
    base = [prose(rng, rng.choice([4, 5, 7, 12, 40, 90, 300])) for _ in range(60)]
    passage = prose(rng, 60)
    texts = [None, "", "  \n\t ", "One", "one", "one two three", "ONE two  three", "é" * 150, "a " * 900, prose(rng, 9000)]
    texts += base + base[:12] + [t.replace(" ", "\n ", 3) for t in base[:6]] + [t.upper() for t in base[6:12]]
    texts += [edited(rng, t, k) for t in base[20:45] for k in (1, 2, 4)]
    texts += [f"{prose(rng, 30)} {passage} {prose(rng, 20)}" for _ in range(12)]
    hub = prose(rng, 120)
    texts += [edited(rng, hub, rng.randint(0, 9)) for _ in range(40)]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [
        (1000 + i, texts[k], rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", "c", None]), len(texts[k] or ""))
        for i, k in enumerate(order)
    ]


def clashing(frame):
    """The frame with extra columns named as operators name their own."""
    for name in ("id", "n", "keep", "size", "block", "row", "signature", "rank", "shard", "taken", "quality"):
        if name not in frame.columns:
            frame = frame.selectExpr("*", f"'x' AS {name}")
    return frame
