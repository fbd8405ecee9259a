import numpy as np
import pytest

from clicksift.llm.token_counts import token_counts

END = 999


@pytest.mark.parametrize("block", [4_000_000, 7, 1])
def test_documents_are_counted_across_blocks(spark, tmp_path, block):
    rng = np.random.default_rng(0)
    expected = set()
    for number, lengths in enumerate([[3, 0, 25, 1, 0], [40], [0], [], rng.integers(0, 9, 60).tolist()]):
        held, name = [], tmp_path / f"part {number}.bin"
        for i, n in enumerate(lengths):
            expected.add((number * 1000 + i, len(held) + 2, n))
            held += [i + number * 1000 - (i + number * 1000) // 500 * 500, (i + number * 1000) // 500, *rng.integers(0, END, n).tolist(), END]
        np.array(held[:-1] if number == 1 else held, "<u2").tofile(name)  # one file without a last end
    found = token_counts(spark, str(tmp_path), END, "<u2", key_tokens=2, key_base=500, block_tokens=block).collect()
    assert {(r.key, r.start, r.n_tokens) for r in found} == expected and len(found) == len(expected)
    plain = token_counts(spark, str(tmp_path), END, "<u2", block_tokens=block).collect()
    assert sorted(r.n_tokens for r in plain) == sorted(n + 2 for _, _, n in expected) and {r.key for r in plain} == {None}
