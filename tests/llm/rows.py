"""Small made-up documents for the corpus tests, odd rows included."""

import random

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, kept string, score double, "
    "dropped string, repeats long, epoch long, label string"
)

WORDS = "river stone walks under bright évening clouds while the old baker counts nine silver coins at noon".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def documents() -> list[tuple]:
    """Copies, near copies, shared lines, nulls, empty and repeated rows, a
    very long text, and columns named like the operators' own."""
    base, passage = prose(1, 120), prose(2, 60)
    texts = [
        None, "", "", " \n\t\n ", "one", "one two", "ONE two", "É", "é",
        base, base, base + " tail", base.upper(), base.replace("river", "brook", 1),
        f"{prose(3, 30)} {passage} {prose(4, 30)}", f"{prose(5, 10)}\n{passage}\n{prose(6, 50)}",
        passage, prose(7, 6000), "ab" * 400, "\U0001f600 " * 30, "x\ny\r\nz\n",
    ]
    texts += [f"{prose(100 + i, 12)}\n  Shared Footer \n{prose(200 + i, 5)}" for i in range(12)]
    texts += [f"SHARED FOOTER\nrare line {i // 9}\n\n" for i in range(18)]
    clash = ("clash", 0.5, "x", 3, 4, "y")
    rows = [(i, t, "en", None if i % 7 == 3 else f"s{i % 3}", None, *clash) for i, t in enumerate(texts)]
    return [*rows, rows[9], rows[9], (None, "no id", *[None] * 9), (9, "same id", "en", "s0", 3, *[None] * 6)]
