"""Small made-up documents that several tests of text operators read."""

import random

WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll larch mesa north ochre pine".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 60)) for _ in range(n))
