"""Records found in byte ranges equal those found in one go, for any text and range length (made-up text)."""

import io

from hypothesis import given, settings
from hypothesis import strategies as st

from grantlake.sources import records

PIECES = ["a", '"', '""', "\n", "\t", "\r\n", '"x"', '\t"', '"\t', '"\n', '\n"', "é"]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=30).map("".join), st.integers(1, 20))
def test_ranges_equal_the_whole(text, length):
    data = text.encode()
    whole = list(records.read_range(io.BytesIO(data), 0, None, False, False))
    ranges = [(i, i + length) for i in range(0, len(data), length)]
    states = records.resolve(records.summarize(io.BytesIO(data), a, b) for a, b in ranges)
    parts = [p for (a, b), s in zip(ranges, states) for p in records.read_range(io.BytesIO(data), a, b, *s)]
    assert parts == whole
    # No line is lost or repeated.
    assert "\n".join(t for _, t in whole) == text.removesuffix("\n")


def test_fields():
    assert records.split_fields('a\t"b\t""c"""\t\t"d\r\ne"\r') == ["a", 'b\t"c"', "", "d\r\ne"]
    assert records.split_fields('"a"\t') == ["a", ""]
