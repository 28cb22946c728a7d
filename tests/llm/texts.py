"""Small invented texts in which a seed decides every word."""

from __future__ import annotations

import random

SYLLABLES = {"en": "th er on an re he in ed nd ha at en es of or nt ea ti to it".split(), "fr": "ou ai eu é è que le la oi re en an ment des tion ch ê ç au il".split()}

#: Rows that every operator has to take: no text, no words, one word, marks only, a repeated row, a long text.
ODD = [(901, None), (902, ""), (903, " \n\t "), (904, "word"), (905, "!?."), (905, "!?."), (None, "text without an id"), (906, "long words " * 20_000), (907, "naïve 東京 🙂 x")]


def words(n: int, seed: int, lang: str = "en") -> str:
    rng = random.Random(f"{lang} {seed}")
    common = ["".join(random.Random(f"{lang} {k}").choices(SYLLABLES[lang], k=2)) for k in range(30)]
    return " ".join(rng.choice(common) if rng.random() < 0.5 else "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(n))
