import pytest

from tests.conftest import data_root, spark


@pytest.fixture(scope="session")
def texts(spark):
    """Invented documents with copies, near copies, shared lines, and odd rows."""
    import random

    rng = random.Random(7)
    syllables = ["ba", "ko", "ri", "tu", "men", "sol", "ver", "ja", "lin", "dor"]
    vocabulary = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(400)]
    rows: list[tuple[int, str | None]] = []
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.choice([3, 12, 60, 200]))
        rows.append((i, " ".join(words).capitalize() + ".\nThis line stands in many texts.\n" + " ".join(words[:9])))
    for i in range(60, 120):
        words = rows[rng.randrange(60)][1].split(" ")
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, ""), (202, " \n\t "), (203, "é😀"), (204, "word " * 30_000), (205, "WORD " * 30_000)]
    return rows
