"""Small made-up documents for the tests, with odd rows among them."""

import random
import re

SCHEMA = ("doc_id long, text string, source string, n_chars int, "
          "_id string, _sum int, _text int, _words int, taken int, n_lines int, secrets int, kept int")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = " \t\n\x0b\x0c\r"
ITEMS = [("q1", "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"),
         ("q2", "short question"), ("q3", None), ("q4", ""), ("q5", "nowhere to be found"),
         (None, "an item without a name")]


def texts() -> list[tuple]:
    """``doc_id``, ``text``, ``source``: shared lines, passages and near copies."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["Über", "naïve", "日本語", "a,b", "#x", "!"]
    line = " ".join(rng.choices(words, k=12))
    passage = " ".join(rng.choices(words, k=70))
    out = []
    for i in range(60):
        own = [" ".join(rng.choices(words, k=rng.randint(3, 30))) for _ in range(rng.randint(4, 8))]
        if i % 3 == 0:
            own.insert(rng.randint(0, 3), rng.choice(["", "  ", "\t"]) + line.upper() + " ")
        if i % 7 == 0:
            own.append(passage)
        if i % 11 == 0:
            own.append("So: ALPHA beta-gamma delta epsilon zeta eta theta iota kappa lambda, then a short question.")
        out.append((i, "\n".join(own), ["a", "b", "c", None][min(i % 10, 3)]))
    base = out[1][1].split(" ")
    for i in range(60, 68):  # near copies: one word differs
        copy = list(base)
        copy[i - 55] = f"new{i}"
        out.append((i, " ".join(copy), "a"))
    long = " ".join(rng.choices(words, k=40_000))
    return [*out, out[2], out[2], (70, out[2][1], "b"), (71, None, "a"), (72, "", None), (73, " \n\t ", "a"),
            (74, None, None), (75, "one", "c"), (None, line + "\n" + passage, "b"), (3, "another text for the id 3", "a"),
            (76, long, "b"), (77, "w1 " * 80, "a"), (77, "w1 " * 80, "a")]


def documents(spark, rows=None):
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, t, s, len(t or ""), "x", 1, 2, 3, 4, 5, 6, 7) for i, t, s in rows], SCHEMA).repartition(3)


def rank(doc_id):
    """The order of ids; a missing one comes first."""
    return -(2 ** 63) if doc_id is None else doc_id


def tally(rows) -> list:
    return sorted(rows, key=repr)
