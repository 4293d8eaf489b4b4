import random

import numpy as np
import pytest

from storyrank.llm.suffixes import common_prefixes, suffix_array


@pytest.mark.parametrize("letters", [b"a", b"ab", b"abc\xff", bytes(range(256))])
def test_against_sorting(letters):
    r = random.Random(len(letters))
    for turn in range(150):
        data = bytes(r.choice(letters) for _ in range(r.randint(0, 80)))
        if turn % 3 == 0:
            data = data * 3 + b"ab"
        text = np.frombuffer(data, np.uint8)
        found = suffix_array(text)
        want = sorted(range(len(data)), key=lambda i: data[i:])
        assert found.tolist() == want
        shared = common_prefixes(text, found)
        for a, b in zip(want, want[1:]):
            n = 0
            while max(a, b) + n < len(data) and data[a + n] == data[b + n]:
                n += 1
            assert shared[b] == n, (data, a, b)
