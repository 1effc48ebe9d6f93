"""Fingerprints of short texts."""

import random

from ledgerline.llm.winnowing import likeness, pack, unpack, winnow


def test_short_texts_show_what_they_share_with_an_edited_version():
    rng = random.Random(8)
    for size in (15, 20, 30, 50, 70, 100):
        for _ in range(50):
            text, other = ("".join(rng.choices("abcdefghij klmnop", k=size)) for _ in range(2))
            edited = text[: size - size // 3] + other[: size // 3]
            assert likeness(winnow(text)[0], winnow(edited)[0]) > 0


def test_fingerprints_are_short_and_keep_hashes_and_positions():
    rng = random.Random(9)
    for size in (0, 1, 5, 6, 7, 9, 10, 100, 3000):
        for window in (1, 4, 20, 300):
            hashes, positions = winnow("".join(rng.choices("abcdefghij klmnop", k=size)), window=window)
            found = unpack(pack(hashes, positions))
            assert [f.tolist() for f in found] == [hashes.tolist(), positions.tolist()]
    hashes, positions = winnow("".join(rng.choices("abcdefghij klmnop", k=3000)))
    assert len(pack(hashes, positions)) < 6 * len(hashes)
